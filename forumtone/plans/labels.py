"""From raw hand labels to one trusted label for each comment, and which
comments to label next."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumtone.functions import text
from forumtone.operators import training, versions
from forumtone.plans import training as models
from forumtone.sources import storage, tables

UNKNOWN_COMMENT, BAD_VALUE, TIED = "unknown_comment", "bad_value", "tied"
VALUES = (-1, 0, 1)


def tidy_id(label_id: Column) -> Column:
    """An id as typed by hand, without outer spaces and in lower case."""
    return F.translate(F.trim(label_id), string.ascii_uppercase, string.ascii_lowercase)


def match_comments(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Adds ``id``: the comment whose id equals Input_id exactly or, failing
    that, in its tidy form; NULL if there is none. The comments are cut down to
    the ids that labels ask for before they are shuffled."""
    asked = labels.select(F.explode(F.array("Input_id", tidy_id(F.col("Input_id")))).alias("id")).distinct()
    known = storage.stage(comments.select("id").join(asked, "id", "left_semi").distinct(), "known-ids")
    exact = known.select(F.col("id").alias("Input_id"), F.col("id").alias("_exact"))
    tidy = known.select(F.col("id").alias("_tidied"), F.col("id").alias("_tidy"))
    return (
        labels.join(exact, "Input_id", "left").join(tidy, tidy_id(F.col("Input_id")) == F.col("_tidied"), "left")
        .select(*labels.columns, F.coalesce("_exact", "_tidy").alias("id")))


def judge_labels(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Every label row with its comment's ``id``, and either the label that the
    comment gets, with ``votes`` and ``agreeing``, or the ``reason`` why the row is
    set aside.

    Rows that agree in comment, value and annotator are one vote. The votes of a
    comment are counted by value first, so the window that compares the values
    has three rows for each comment at most.
    """
    bad = F.when(F.col("id").isNull(), UNKNOWN_COMMENT).when(
        ~F.coalesce(F.col("labeldjt").isin(*VALUES), F.lit(False)), BAD_VALUE)
    rows = storage.stage(match_comments(labels, comments).withColumn("_bad", bad), "matched-labels")
    votes = rows.where("_bad is null").select("id", "labeldjt", "annotator").distinct().groupBy(
        "id", "labeldjt").agg(F.count(F.lit(1)).alias("_votes"))
    of_comment = Window.partitionBy("id")
    counted = votes.withColumn("_most", F.max("_votes").over(of_comment))
    best = counted.groupBy("id").agg(
        F.sum("_votes").alias("votes"), F.max("_most").alias("agreeing"),
        F.count_if(F.col("_votes") == F.col("_most")).alias("_winners"),
        F.max_by("labeldjt", "_votes").alias("label"))
    reason = F.coalesce(F.col("_bad"), F.when(F.col("_winners") > 1, TIED))
    return rows.join(best, "id", "left").select(*labels.columns, "id", reason.alias("reason"), "label", "votes", "agreeing")


def clean_labels(spark: SparkSession, labels: DataFrame, comments: DataFrame, out_dir: str) -> str:
    """Writes ``clean`` (one label for each comment) and ``set_aside`` (the other
    label rows with their reasons) and returns their folder."""

    def build(path: str) -> None:
        judged = storage.stage(judge_labels(labels, comments), "judged-labels")
        kept = judged.where("reason is null").select(
            "id", F.col("label").alias("labeldjt"), "votes", "agreeing").distinct()
        kept.write.mode("errorifexists").parquet(os.path.join(path, "clean"))
        judged.where("reason is not null").select(*labels.columns, "id", "reason").write.mode(
            "errorifexists").parquet(os.path.join(path, "set_aside"))

    return storage.materialize_once(spark, os.path.join(out_dir, "labels"), build)[0].path


def clean_label_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trusted label for each comment that raters agree on."""
    written = clean_labels(spark, tables.comment_labels(spark, tables_dir), tables.comment_dump(spark, tables_dir),
                           storage.fresh_dir(spark, "labels"))
    return spark.read.parquet(os.path.join(written, "clean"))


# -- what to label next ------------------------------------------------------

def least_sure(scored: DataFrame, labelled: DataFrame, k: int) -> DataFrame:
    """The ``k`` comments with the smallest distance of a head's probability to its
    cut-off, no text twice and none that was labelled before.

    scored: ``id``, ``body`` and both probabilities; labelled: ``body``. Equal texts
    are reduced to their smallest id within each task first, so a text that was
    posted a million times costs one row for each.
    """
    clean = text.clean_text(text.tokens("body"))
    distances = [F.abs(F.col(f"{h}_probability") - cut) for h, cut in training.THRESHOLDS.items()]
    texts = scored.where(~F.col("body").isin("[deleted]", "[removed]")).withColumn("_text", clean).where("_text <> ''")
    best = F.min(F.struct("id", "body", "pos_probability", "neg_probability", F.least(*distances).alias("gap")))
    known = labelled.select(clean.alias("_text")).distinct()
    chosen = texts.groupBy("_text").agg(best.alias("c")).join(known, "_text", "left_anti").select("c.*").orderBy(
        "gap", "id").limit(k)
    place = F.row_number().over(Window.orderBy("gap", "id"))  # over k rows
    return chosen.select(place.alias("position"), *chosen.columns)


def next_comments_to_label(spark: SparkSession, tables_dir: str, k: int = 1000,
                           models_dir: str | None = None) -> DataFrame:
    """The comments about which the trained heads are least sure. Heads come from
    ``models_dir`` or are trained."""
    comments, labels = tables.comment_dump(spark, tables_dir), tables.comment_labels(spark, tables_dir)
    if models_dir is None:
        models_dir = storage.fresh_dir(spark, "label-models")
        models.train_models(spark, comments, labels, models_dir)
    probabilities = tuple(f"{h}_probability" for h in training.HEADS)
    scored = models.scored_with_trained(comments, tables.thread_dump(spark, tables_dir),
                                        *models.load_models(models.saved_models(spark, models_dir)), extra=probabilities)
    return least_sure(scored.select("id", "body", *probabilities), versions.current_labelled(comments, labels), k)
