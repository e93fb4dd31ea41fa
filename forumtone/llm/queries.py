"""The document operators as named queries: functions of (spark, tables_dir)
that apply an operator to the whole documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.llm import (
    byte_bpe, fill_in_middle, language, licences, packing, ppm, private_data, quality, runs, simhash, syncmers,
    token_files, toxicity,
)
from forumtone.llm.common import read_table, tokenizer_file
from forumtone.sources import storage


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families that each document names in its notices."""
    return licences.licences_by_document(spark, _documents(spark, tables_dir))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document by a model of six in seven documents,
    chosen by a checksum of the id; the rest show how it does on unseen text."""
    docs = _documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = ppm.score_documents(spark, docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by kind and as a verdict."""
    docs = _documents(spark, tables_dir)
    chain = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.predict(docs, chain)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document and whether to keep it; the host is the
    document's source."""
    docs = _documents(spark, tables_dir).select("doc_id", "source", "text")
    judged = quality.judge(spark, docs, "source", keep_text=False)
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "host_failure_rate")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024."""
    return packing.pack_documents(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(spark, _documents(spark, tables_dir), shingle=3, radius=2)


def byte_pair_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return byte_bpe.encode_digests(
        _documents(spark, tables_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts and places."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    found = private_data.find_private_data(spark, docs, keep_text=False)
    certain = F.filter("spans", lambda s: s["certain"])
    count = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == private_data.KINDS.index(kind)))
    return found.select(
        "doc_id", *(count(k).cast("long").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")),
        F.sha2(private_data.span_list(certain), 256).alias("base_sha256"),
        private_data.span_list(F.col("spans")).alias("spans"))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to compressed token files and read them back."""
    path = storage.fresh_dir(spark, "token-files")
    token_files.write_token_files(
        _documents(spark, tables_dir), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, compared with
    each other and with the next document's."""
    pairs = syncmers.fingerprint_pairs(_documents(spark, tables_dir))
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", "near_edited", "near_next")


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with
    digests of the new text and of the text restored from it."""
    found = fill_in_middle.fill_in_middle(_documents(spark, tables_dir))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document by a model of three in four documents."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs, ~held_out)
    return language.identify(docs.withColumn("held_out", held_out), model, "doc_id", "held_out")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The number of periodic runs in each document, the one that repeats most,
    and digests of all runs and of the collapsed text."""
    best = runs.strongest(F.col("runs"))
    found = runs.periodic_runs(docs).withColumn("best", best)
    length, period = F.col("best.length"), F.col("best.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(runs.run_list(F.col("runs")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
