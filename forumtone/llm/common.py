"""Helpers shared by the document operators: reading tables, writing stage
tables to the shared folder, and finding vocabulary files."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forumtone.sources import storage


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stage(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a result to a new Parquet table in the session's shared folder
    and read it back. This cuts the lineage: lost executors cost no rebuild."""
    path = storage.fresh_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def utf8_batch(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls as one array, and where each
    value begins in it, with the end of the last one."""
    places = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[places[0]:places[-1]], places.astype(np.int64) - places[0]
