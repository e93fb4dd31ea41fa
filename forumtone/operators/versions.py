"""Current versions of re-fetched rows.

Dumps hold the same id several times: later re-fetches and exact copies.
The current row of an id is the one with the greatest ``retrieved_on``;
ties are broken by further columns, each greatest first, NULL lowest.

This is a ``groupBy(id)`` with ``max(struct(...))``: Spark compares structs
field by field with NULL lowest, strings by code point (UTF-8 byte order)
and ``false`` below ``true``. The aggregate is split into a partial step
before the shuffle and a final step after it, so an id with a huge number
of copies is reduced inside each map task instead of landing whole in one
reducer, as a window with ``row_number`` would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone import schemas

# Tie order of comment versions after retrieved_on.
COMMENT_TIE_ORDER = ("retrieved_on", "score", "edited", "body")
# Tie order of thread versions after retrieved_on.
THREAD_TIE_ORDER = ("retrieved_on", "score", "num_comments")


def latest_by_key(
    df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per ``key``: the row that is greatest on ``order`` then the
    remaining ``columns`` in table order."""
    rest = [c for c in columns if c != key and c not in order]
    ranked = list(order) + rest
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best")
    # keys are never NULL; saying so keeps every branch of a plan that reads
    # the current versions identical, so their shuffle is computed once
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return out.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in columns])


def current_comments(comment_dump: DataFrame) -> DataFrame:
    """One current row per comment id, with all twelve columns."""
    return latest_by_key(
        comment_dump.select(*schemas.COMMENT_COLUMNS), "id", COMMENT_TIE_ORDER,
        schemas.COMMENT_COLUMNS,
    )


def current_bodies(comment_dump: DataFrame) -> DataFrame:
    """``id`` and ``body`` of the current comments. Columns that come after the
    body in the tie order can't change it, so they are not shuffled."""
    return latest_by_key(
        comment_dump, "id", COMMENT_TIE_ORDER, ("id", *COMMENT_TIE_ORDER)).select("id", "body")


def current_labelled(comment_dump: DataFrame, labels: DataFrame) -> DataFrame:
    """Current versions of the comments that have a label row. Other comments
    leave before the versions are compared, so only a few are shuffled."""
    wanted = labels.select(F.col("Input_id").alias("id"))
    return current_comments(comment_dump.join(wanted, "id", "left_semi"))


def current_threads(thread_dump: DataFrame) -> DataFrame:
    """One current row per thread id, with all ten columns."""
    return latest_by_key(
        thread_dump.select(*schemas.THREAD_COLUMNS), "id", THREAD_TIE_ORDER,
        schemas.THREAD_COLUMNS,
    )


def merge_current(current: DataFrame, *updates: DataFrame) -> DataFrame:
    """Upsert comment rows into a current table.

    The result is the current version of every id over the union, so it is
    idempotent (merging the same rows twice changes nothing) and does not
    depend on how the updates are split into batches or ordered.
    """
    merged = current.select(*schemas.COMMENT_COLUMNS)
    for u in updates:
        merged = merged.unionByName(u.select(*schemas.COMMENT_COLUMNS))
    return current_comments(merged)
