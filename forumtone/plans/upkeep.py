"""Keeping stored tables up to date: a new feed is merged into the scored table
without scoring everything again, and deleted comments are erased.

Tables that must change together are written as the parts of one version. A
version is committed by one marker, so a reader sees the old tables or the new
ones, never a mixture, and a stopped run leaves the old version in force.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone import schemas
from forumtone.operators import scoring, versions
from forumtone.plans import reporting
from forumtone.plans import scoring as scoring_plan
from forumtone.sources import feed, storage, tables

#: What stands in the place of a deleted comment's body and author.
DELETED = "[deleted]"
CURRENT, SCORED, DUMP = "current", "scored", "dump"


def write_version(spark: SparkSession, stage_dir: str, parts: Mapping[str, DataFrame | Callable[[str], DataFrame]],
                  inputs: Mapping[str, str]) -> storage.Commit:
    """Writes all parts in turn and commits them together. A part that is built
    from those before it is a function of the version's folder."""

    def build(path: str) -> None:
        for name, rows in parts.items():
            found = rows(path) if callable(rows) else rows
            found.write.mode("errorifexists").parquet(os.path.join(path, name))

    return storage.materialize_once(spark, stage_dir, build, inputs)[0]


def part(version: storage.Commit, name: str) -> storage.Commit:
    """One table of a version."""
    return storage.Commit(version.stage_dir, os.path.join(version.attempt, name), version.inputs)


def _read_comments(spark: SparkSession, done: storage.Commit) -> DataFrame:
    return spark.read.schema(schemas.COMMENT_DUMP).parquet(done.path)


def feed_comments(lines: DataFrame) -> DataFrame:
    """The latest version of each comment in a feed of raw lines."""
    return versions.current_comments(feed.parsed_rows(feed.classify_lines(lines)))


# -- refreshing the scored table ---------------------------------------------

class ScoredComments:
    """The current comments of a folder and their scored table, kept in step."""

    def __init__(self, spark: SparkSession, out_dir: str, thread_dump: DataFrame, weights: DataFrame,
                 model_heads: DataFrame):
        self.spark, self.out_dir = spark, out_dir
        self.stage_dir = os.path.join(out_dir, "scored_comments")
        self.threads, self.weights, self.heads = thread_dump, weights, model_heads

    def version(self) -> storage.Commit:
        found = storage.latest_commit(self.spark, self.stage_dir)
        if found is None:
            raise FileNotFoundError(f"no scored comments in {self.out_dir}")
        return found

    def _score(self, current: DataFrame) -> DataFrame:
        return scoring_plan.scored_rows(
            current, versions.current_threads(self.threads), self.weights, scoring.read_heads(self.heads))

    def start(self, comment_dump: DataFrame, sources: Mapping[str, str] | None = None) -> storage.Commit:
        """Scores all comments of a dump, unless the folder holds them already."""
        score = lambda path: self._score(
            self.spark.read.schema(schemas.COMMENT_DUMP).parquet(os.path.join(path, CURRENT)))
        return write_version(self.spark, self.stage_dir, {
            CURRENT: versions.current_comments(comment_dump), SCORED: score}, {"base": "", **(sources or {})})

    def apply(self, lines: DataFrame) -> storage.Commit:
        """Merges a feed of raw lines, scoring only comments that it changes.

        Older fetches, rejected lines and a feed that was applied before change
        nothing; feeds may come in any order.
        """
        before = self.version()
        current, scored = (_read_comments(self.spark, part(before, CURRENT)),
                           scoring_plan.read_scored(self.spark, part(before, SCORED)))
        updates = storage.stage(feed_comments(lines), "updates")
        known = current.join(updates.select("id"), "id", "left_semi").select(*schemas.COMMENT_COLUMNS)
        changed = storage.stage(versions.merge_current(known, updates).subtract(known), "changed")
        if changed.isEmpty():
            return before
        ids = changed.select("id")
        parts = {
            CURRENT: current.join(ids, "id", "left_anti").unionByName(changed),
            SCORED: scored.join(ids, "id", "left_anti").unionByName(self._score(changed)),
        }
        return write_version(self.spark, self.stage_dir, parts,
                             {"base": before.token, "changed": changed.inputFiles()[0]})

    def scored(self) -> DataFrame:
        return scoring_plan.read_scored(self.spark, part(self.version(), SCORED))

    def write_reports(self) -> dict[str, storage.Commit]:
        """The five report folders of the newest version."""
        return reporting.write_reports(self.spark, part(self.version(), SCORED), self.out_dir)


def scored_comments(spark: SparkSession, tables_dir: str, out_dir: str) -> ScoredComments:
    """The scored comments of ``out_dir``, with threads and weights of a tables folder."""
    return ScoredComments(spark, out_dir, tables.thread_dump(spark, tables_dir),
                          tables.term_weights(spark, tables_dir), tables.model_heads(spark, tables_dir))


def refresh_after_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Brings the scored table and the reports of the comment dump up to date
    with the feed. If ``out_dir`` holds them already, only the feed is applied."""
    stored = scored_comments(spark, tables_dir, storage.job_dir(spark, "refresh", out_dir))
    if storage.latest_commit(spark, stored.stage_dir) is None:
        stored.start(tables.comment_dump(spark, tables_dir))
        stored.write_reports()
    stored.apply(tables.comment_lines(spark, tables_dir))
    stored.write_reports()
    return stored.scored()


# -- erasing deleted comments --------------------------------------------------

def deleted_ids(comment_dump: DataFrame, updates: DataFrame) -> DataFrame:
    """Ids of comments whose latest version in dump and feed says they were
    deleted. Only comments with such a version at all are compared."""
    rows = comment_dump.select(*schemas.COMMENT_COLUMNS).unionByName(updates.select(*schemas.COMMENT_COLUMNS))
    suspects = rows.where(F.col("body") == DELETED).select("id").distinct()
    return versions.current_comments(rows.join(suspects, "id", "left_semi")).where(
        F.col("body") == DELETED).select("id")


def erase(rows: DataFrame, ids: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the rows with one of these ids say that they were deleted."""
    marked = rows.join(ids.select("id", F.lit(True).alias("_gone")), "id", "left")
    return marked.select(*[
        F.when(F.col("_gone"), DELETED).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in rows.columns])


def erase_deleted(spark: SparkSession, out_dir: str, lines: DataFrame) -> storage.Commit:
    """Erases the comments that a feed shows as deleted from the stored dump, in
    every version, and from the stored scored table.

    The cleaned tables replace the stored ones together. Files of the replaced
    version are emptied if this run wrote them. Those of earlier runs are left to
    their owner; ``storage.superseded`` lists them.
    """
    stage_dir = os.path.join(out_dir, "comment_store")
    before = storage.latest_commit(spark, stage_dir)
    if before is None:
        raise FileNotFoundError(f"no stored comments in {out_dir}")
    dump = _read_comments(spark, part(before, DUMP))
    scored = scoring_plan.read_scored(spark, part(before, SCORED))
    ids = storage.stage(deleted_ids(dump, feed_comments(lines)), "deleted")
    text = F.coalesce("body", F.lit("")), F.coalesce("author", F.lit(""))
    if dump.where((text[0] != DELETED) | (text[1] != DELETED)).join(ids, "id", "left_semi").isEmpty():
        return before
    parts = {DUMP: erase(dump, ids, "body", "author"), SCORED: erase(scored, ids, "body")}
    done = write_version(spark, stage_dir, parts, {"base": before.token})
    for name in parts:
        storage.empty_own(spark, part(before, name))
    return done


def erase_deleted_comments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores dump and scored table, erases what the feed shows as deleted, and
    returns the cleaned dump. If ``out_dir`` holds both tables already, only the
    erasing is done."""
    out = storage.job_dir(spark, "erase", out_dir)
    stage_dir = os.path.join(out, "comment_store")
    if storage.latest_commit(spark, stage_dir) is None:
        write_version(spark, stage_dir, {
            DUMP: tables.comment_dump(spark, tables_dir), SCORED: scoring_plan.scored_tables(spark, tables_dir)},
            {"base": ""})
    return _read_comments(spark, part(erase_deleted(spark, out, tables.comment_lines(spark, tables_dir)), DUMP))
