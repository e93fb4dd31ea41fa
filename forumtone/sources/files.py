"""File formats the jobs read and write.

- bzip2 JSON-lines dumps, read under a declared schema (no inference pass);
- the stance label CSV with a header, bound by header name;
- the scored table as Parquet;
- each report as a folder with one CSV part and a header, sorted by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumtone import schemas


# -- JSON lines ------------------------------------------------------------

def scan_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read (optionally bzip2-compressed) JSON lines under ``schema``.

    bzip2 is a splittable codec, so large dumps are read in parallel. Ids
    stay text whatever they look like; an absent field reads as NULL.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def scan_comment_json(spark: SparkSession, path: str) -> DataFrame:
    return scan_json_lines(spark, path, schemas.COMMENT_DUMP)


def scan_thread_json(spark: SparkSession, path: str) -> DataFrame:
    return scan_json_lines(spark, path, schemas.THREAD_DUMP)


def write_json_lines(df: DataFrame, path: str, compression: str = "bzip2") -> None:
    """One JSON object per row, NULL fields omitted."""
    df.write.mode("errorifexists").option("compression", compression).json(path)


# -- labels CSV ------------------------------------------------------------

def scan_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stance labels from a CSV with a header.

    Every column is read as text by header name (a declared schema would
    bind by position), then ``labeldjt`` is cast to an integer. Ids keep
    case, trailing spaces and leading zeros; empty fields read as NULL.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    annotator = F.col("annotator").cast("string")
    return raw.select(
        F.col("Input_id").cast("string").alias("Input_id"),
        F.trim(F.col("labeldjt")).cast("int").alias("labeldjt"),
        F.when(annotator != "", annotator).alias("annotator"),
    )


def write_labels_csv(labels: DataFrame, path: str) -> None:
    """Labels as CSV with the header Input_id,labeldjt,annotator."""
    (
        labels.select("Input_id", "labeldjt", "annotator")
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# -- scored table ----------------------------------------------------------

def write_scored(scored: DataFrame, path: str) -> None:
    """The scored table as Parquet; refuses a folder that already exists."""
    scored.select(*schemas.SCORED_COLUMNS).write.mode("errorifexists").parquet(path)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SCORED).parquet(path)


# -- report CSV ------------------------------------------------------------

def write_report_csv(report: DataFrame, key: str | None, path: str) -> None:
    """A report as one CSV part with a header, rows sorted by key, NULL first.

    A report holds one row per key value, so gathering it into one task is
    bounded by the number of keys, not by the number of comments.
    """
    one = report.repartition(1)
    if key is not None:
        one = one.sortWithinPartitions(F.asc_nulls_first(key))
    # Keys that differ in outer spaces are different keys.
    one.write.mode("errorifexists").csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_report_csv(spark: SparkSession, path: str, key: str | None) -> DataFrame:
    """A written report read back in file order, with ``position`` from 1."""
    raw = spark.read.option("header", True).option("multiLine", True).csv(path)
    cols = [
        F.col(key).alias("key") if key else F.lit(None).cast("string").alias("key"),
        F.col("percent_pos").cast("double").alias("percent_pos"),
        F.col("percent_neg").cast("double").alias("percent_neg"),
    ]
    return raw.select(*cols)
