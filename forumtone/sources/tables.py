"""Reading the input tables from a folder of Parquet tables.

Each table is read under its declared schema, so no inference job runs and
the scan only reads the columns a plan asks for (Catalyst prunes the
``ReadSchema`` and pushes filters into the Parquet reader).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forumtone import schemas
from forumtone.sources import storage


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, under its declared schema when it has one."""
    reader = spark.read
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    Large inputs are already split into many file splits and pass
    unchanged; a small table stored as a single row group would otherwise
    leave its per-row text work to one task.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


#: Parts into which ``finely`` cuts what a task reads.
FINE = 16


def finely(df: DataFrame, source: DataFrame) -> DataFrame:
    """``df`` in many more parts than its ``source`` is read in, for work that
    makes rows many times larger: each task's share then fits its memory."""
    return df.repartition(max(FINE * source.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism))


def comment_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_dump")


def thread_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "thread_dump")


def comment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_labels")


def comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_lines")


def term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "term_weights")


def model_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_heads")


def review_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_labels")


def fingerprints(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, str]:
    """What each input table consists of now, for stages that are reused only
    while their input is the same."""
    return {name: storage.fingerprint(spark, table_path(tables_dir, name)) for name in names}
