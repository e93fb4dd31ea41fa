"""Reading the scored comments like a survey: one voice for each author, and
shares corrected for what the heads are known to get wrong."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.operators import prepare, reports
from forumtone.plans import scoring
from forumtone.sources import files, storage, tables

DELETED_AUTHOR = "[deleted]"
#: Results within this distance of 0 come from rounding.
ROUNDING = 1e-9


def place_name(flair: Column) -> Column:
    """The place in an author's flair: without a leading ``:name:``, outer spaces,
    repeated spaces and capitals, so that variants of a place are one."""
    text = F.regexp_replace(F.trim(F.regexp_replace(flair, "^:[^ :]+:", "")), " +", " ")
    return F.nullif(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def voices_by_place(scored: DataFrame) -> DataFrame:
    """Shares by place with one voice for each author, and their standard errors.

    An author belongs to the place that most of their comments name (the first in
    order among equals). Comments are summed by author and place first, so an
    author with a million comments is a few rows.
    """
    known = scored.where(F.col("author") != DELETED_AUTHOR)
    each = known.groupBy("author", place_name(F.col("author_flair_text")).alias("place")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    most_named = F.min(F.when(F.col("place").isNotNull(), F.struct(-F.col("n"), "place")))["place"]
    authors = each.groupBy("author").agg(
        most_named.alias("place"), *[(100.0 * F.sum(h) / F.sum("n")).alias(h) for h in ("pos", "neg")])
    error = lambda h: F.stddev_samp(h) / F.sqrt(F.count(F.lit(1)))
    return authors.groupBy("place").agg(
        F.count(F.lit(1)).alias("authors"), F.avg("pos").alias("percent_pos"), F.avg("neg").alias("percent_neg"),
        *[F.when(error(h) < ROUNDING, 0.0).otherwise(error(h)).alias(f"error_{h}") for h in ("pos", "neg")])


def opinion_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment by place, with one voice for each author."""
    return voices_by_place(scoring.scored_tables(spark, tables_dir, extra=("author",)))


def error_rates(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: for each head the share flagged among labelled comments with
    target 1 (``pos_true``) and with target 0 (``pos_false``), NULL without any."""
    rows = scored.join(prepare.derive_binary_labels(labels), F.col("id") == F.col("Input_id"))
    share = lambda h, target: F.avg(F.when(F.col(f"{h}_label") == target, F.col(h)))
    return rows.agg(*[share(h, target).alias(f"{h}_{name}") for h in ("pos", "neg")
                      for target, name in ((1, "true"), (0, "false"))])


def correct(percent: Column, true: Column, false: Column) -> Column:
    """How many percent must really be positive for so many to be flagged."""
    real = 100.0 * (percent / 100.0 - false) / (true - false)
    return F.when(true > false, F.when(real < ROUNDING, 0.0).when(real > 100.0, 100.0).otherwise(real))


def corrected_reports(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """The five reports in long form with corrected shares; all groups share the
    same error rates."""
    rates = F.broadcast(error_rates(scored, labels))  # one row
    return reports.counted_reports(scored).crossJoin(rates).select(
        "report", "key", "comments", "percent_pos", "percent_neg",
        *[correct(F.col(f"percent_{h}"), F.col(f"{h}_true"), F.col(f"{h}_false")).alias(f"corrected_{h}")
          for h in ("pos", "neg")])


def corrected_sentiment_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the five reports with corrected shares as CSV and returns them."""
    out = storage.job_dir(spark, "corrected", out_dir)
    scored = storage.stage(scoring.scored_tables(spark, tables_dir), "scored")
    rows = storage.stage(corrected_reports(scored, tables.review_labels(spark, tables_dir)), "corrected")
    for name, folder, _ in reports.REPORTS:
        path = os.path.join(out, folder, storage.new_attempt())
        files.write_report_csv(rows.where(F.col("report") == name).drop("report"), "key", path)
    return rows
