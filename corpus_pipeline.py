"""Prepare documents for training, stage by stage.

Toxic documents go, then those of poor quality, then all but one of each
group of near duplicates. Personal data is masked, and what is left is packed
into training sequences. Each stage works on all that the one before kept,
and is written as Parquet. In a folder that the caller names, a stopped run
goes on after the last finished stage.

Null and empty texts have no words and go with the poor documents. Very long
texts are read whole. Rows that repeat, with or without a doc_id, are near
duplicates of each other. An empty table gives no rows. Further columns of the
documents stay as they are, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.llm import packing, private_data, quality, simhash, toxicity
from forumtone.llm.common import read_table, tokenizer_file
from forumtone.sources import storage, tables


def _aside(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns, and all others in one, where no result can replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*names, (F.struct(*others) if others else F.lit(0)).alias("_others"))


def _restored(rows: DataFrame, docs: DataFrame, *names: str) -> DataFrame:
    """The columns of ``docs`` from rows made of ``_aside(docs, *names)``."""
    return rows.select(*(c if c in names else F.col("_others")[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    rows = _aside(docs, "doc_id", "text")
    chain = toxicity.train(rows, read_table(spark, sf_dir, "labels"))
    kept = toxicity.predict(rows, chain, keep=True).where("not is_toxic")
    return _restored(kept, docs, "doc_id", "text")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their source."""
    kept = quality.judge(spark, _aside(docs, "text", "source"), "source").where("kept")
    return _restored(kept, docs, "text", "source")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest doc_id,
    and among rows with the same id the one whose hash is smallest. Rows
    without an id are kept only if no other row of the group has one."""
    keyed = _aside(docs, "doc_id", "text").withColumn("_key", F.xxhash64("doc_id", "text"))
    rows = keyed.groupBy("_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("_rows"))
    groups = simhash.near_duplicates(
        spark, keyed.select(F.col("_key").alias("doc_id"), "text"), shingle=3, radius=2
    ).select(F.col("doc_id").alias("_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key", "_rows"))
    chosen = rows.join(groups, "_key").groupBy("component_id").agg(first.alias("first")).select(
        "first._key", "first._rows")
    kept = keyed.join(chosen, "_key")
    # Only equal rows share a key, so few texts are moved to drop them.
    repeated = kept.where("_rows > 1").dropDuplicates(["_key"])
    return _restored(kept.where("_rows = 1").unionByName(repeated), docs, "doc_id", "text")


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind, and their new length."""
    found = private_data.find_private_data(spark, _aside(docs, "doc_id", "text"))
    text = private_data.redact(F.col("text"), F.col("spans"))
    masked = _restored(found.withColumn("text", text), docs, "doc_id", "text")
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("private data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents table of a folder.

    With the same ``out_dir`` again, finished stages are reused as long as the
    files of both input tables are the same.
    """
    folder = storage.job_dir(spark, "corpus", out_dir)
    sources = tables.fingerprints(spark, sf_dir, "documents", "labels") if out_dir else {}
    docs, before = read_table(spark, sf_dir, "documents"), {}
    for name, function in STAGES:
        done, _ = storage.materialize_once(
            spark, os.path.join(folder, name.replace(" ", "-")),
            lambda path: function(spark, docs, sf_dir).write.parquet(path), sources | before)
        docs, before = spark.read.parquet(done.path), {"documents kept": done.token}
    return docs
