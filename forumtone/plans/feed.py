"""Batch jobs over the raw comment feed: ingest with a quarantine, and
upsert into the current comment table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forumtone import schemas
from forumtone.operators import versions
from forumtone.sources import feed, files, storage, tables

FEED_STAGE = "feed"
CURRENT_STAGE = "current_comments"


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> storage.Commit:
    """Parses the feed once, writing the parsed table and the quarantine."""

    def build(path: str) -> None:
        feed.write_classified(feed.classify_lines(lines), path)

    done, _ = storage.materialize_once(spark, os.path.join(out_dir, FEED_STAGE), build)
    return done


def write_current(
    spark: SparkSession, rows: DataFrame, out_dir: str, inputs: dict[str, str]
) -> storage.Commit:
    """A version of the current comment table; a version built from the
    same inputs is reused."""

    def build(path: str) -> None:
        rows.select(*schemas.COMMENT_COLUMNS).write.mode("errorifexists").parquet(path)

    done, _ = storage.materialize_once(spark, os.path.join(out_dir, CURRENT_STAGE), build, inputs)
    return done


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest committed version of the current comment table."""
    done = storage.latest_commit(spark, os.path.join(out_dir, CURRENT_STAGE))
    if done is None:
        raise FileNotFoundError(f"no current comment table under {out_dir}")
    return spark.read.schema(schemas.COMMENT_DUMP).parquet(done.path)


def merge_feed(
    spark: SparkSession, base: storage.Commit, ingested: storage.Commit, out_dir: str
) -> storage.Commit:
    """Upserts the parsed feed into a version of the current table and
    commits the result as the newest version.

    Per id the latest fetch wins (the tie order of current versions), so a
    replay of the same feed yields the same rows, and the committed version
    is recorded against its inputs so a replay does not even recompute.
    """
    base_rows = spark.read.schema(schemas.COMMENT_DUMP).parquet(base.path)
    updates = feed.comment_fields(feed.read_parsed(spark, ingested.path))
    merged = versions.merge_current(base_rows, updates)
    return write_current(spark, merged, out_dir, {"base": base.token, "feed": ingested.token})


def ingest_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed lines as typed rows; rejected lines go to the quarantine."""
    out = storage.fresh_dir(spark, "ingest")
    done = ingest_lines(spark, tables.comment_lines(spark, tables_dir), out)
    return feed.read_parsed(spark, done.path)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines with the reason, read from the quarantine table."""
    out = storage.fresh_dir(spark, "quarantine")
    done = ingest_lines(spark, tables.comment_lines(spark, tables_dir), out)
    return feed.read_quarantine(spark, done.path)


def merge_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current comments after upserting the parsed feed."""
    out = storage.fresh_dir(spark, "merge")
    base = write_current(
        spark, versions.current_comments(tables.comment_dump(spark, tables_dir)), out,
        {"source": "comment_dump"},
    )
    ingested = ingest_lines(spark, tables.comment_lines(spark, tables_dir), out)
    merge_feed(spark, base, ingested, out)
    return read_current(spark, out)


def scan_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Comment dump rows read back from bzip2 JSON lines."""
    return files.scan_comment_json(spark, folder)


def scan_labels_file(spark: SparkSession, folder: str) -> DataFrame:
    """Stance labels read back from a CSV folder."""
    return files.scan_labels_csv(spark, folder)
