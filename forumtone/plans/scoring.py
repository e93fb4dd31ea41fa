"""The scoring job: current comments joined to their threads, filtered,
scored by both heads and written as the ten-column scored table."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone import schemas
from forumtone.operators import prepare, scoring, versions
from forumtone.sources import files, storage, tables

SCORED_STAGE = "scored"


def scored_rows(
    current_comments: DataFrame,
    current_threads: DataFrame,
    weights: DataFrame,
    heads: list[scoring.Head],
    fraction: float = 1.0,
    filters: bool = True,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Scored comments with the stand-in (weight table) heads.

    Comments are sampled and filtered first, scored while still partitioned
    by comment id, and only then joined to their threads, so the one
    shuffle on the thread key carries the small scored rows.
    """
    base = ["id", "body", "created_utc", "author_flair_text", "link_id", "score"]
    c = current_comments.select(*base, *[x for x in extra if x not in base])
    c = prepare.sample_comments(c, fraction)
    if filters:
        c = prepare.scorable(c)
    c = scoring.with_predictions(c, weights, heads)
    return project_scored(prepare.join_comment_thread(c, current_threads), extra)


def project_scored(joined: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The ten scored columns, comment score renamed, features dropped;
    ``extra`` comment columns follow them."""
    return joined.select(
        "id", "body", "created_utc", "author_flair_text", "title",
        F.col("score").alias("comment_score"), "story_score",
        F.col("pos").cast("double").alias("pos"), "pinned",
        F.col("neg").cast("double").alias("neg"),
        *extra,
    )


def scored_from_tables(
    comment_dump: DataFrame,
    thread_dump: DataFrame,
    term_weights: DataFrame,
    model_heads: DataFrame,
    fraction: float = 1.0,
    filters: bool = True,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    heads = scoring.read_heads(model_heads)
    return scored_rows(
        versions.current_comments(comment_dump),
        versions.current_threads(thread_dump),
        term_weights, heads, fraction, filters, extra,
    )


def scored_tables(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """All scored comments of a tables folder, with ``extra`` comment columns."""
    return scored_from_tables(
        tables.comment_dump(spark, tables_dir), tables.thread_dump(spark, tables_dir),
        tables.term_weights(spark, tables_dir), tables.model_heads(spark, tables_dir), extra=extra)


def write_scored_stage(
    spark: SparkSession,
    scored: Callable[[], DataFrame],
    out_dir: str,
    inputs: Mapping[str, str] | None = None,
    on_stage: Callable[[str, storage.Commit], None] | None = None,
) -> tuple[storage.Commit, bool]:
    """Writes the scored table once into ``<out_dir>/scored``; a finished
    table built from the same inputs is reused, not recomputed."""
    stage_dir = os.path.join(out_dir, SCORED_STAGE)

    def build(path: str) -> None:
        files.write_scored(scored(), path)

    done, built = storage.materialize_once(spark, stage_dir, build, inputs)
    if on_stage is not None:
        on_stage(SCORED_STAGE, done)
    return done, built


def read_scored(spark: SparkSession, done: storage.Commit) -> DataFrame:
    return files.read_scored(spark, done.path)


def run_weighted_scoring(
    spark: SparkSession,
    comment_dump: DataFrame,
    thread_dump: DataFrame,
    term_weights: DataFrame,
    model_heads: DataFrame,
    out_dir: str,
    fraction: float = 1.0,
    on_stage: Callable[[str, storage.Commit], None] | None = None,
) -> tuple[DataFrame, storage.Commit]:
    """Scores with the stand-in heads, writes the table, reads it back."""
    done, _ = write_scored_stage(
        spark,
        lambda: scored_from_tables(comment_dump, thread_dump, term_weights, model_heads, fraction),
        out_dir,
        {"model": "weights", "fraction": repr(float(fraction))},
        on_stage,
    )
    return read_scored(spark, done), done


def scored_schema_columns() -> list[str]:
    return list(schemas.SCORED_COLUMNS)
