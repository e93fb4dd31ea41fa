"""Jobs that start from what others left: raw dump files instead of tables, or
the models of an earlier run instead of labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forumtone.operators import reports
from forumtone.plans import reporting, scoring, training, upkeep
from forumtone.sources import files, storage, tables


def report_from_files(spark: SparkSession, comments: str, threads: str, labels: str, out_dir: str) -> DataFrame:
    """The whole job from raw files: trains both heads, scores all comments and
    writes the five reports into ``out_dir``.

    comments and threads are JSON lines, compressed or not, in one file or many;
    labels is a CSV with a header. Stages that are finished in ``out_dir`` are
    reused as long as the files they came from are the same.
    """
    sources = {"comment_dump": storage.fingerprint(spark, comments), "thread_dump": storage.fingerprint(spark, threads),
               "comment_labels": storage.fingerprint(spark, labels)}
    scored = training.run_training_and_scoring(
        spark, files.scan_comment_json(spark, comments), files.scan_thread_json(spark, threads),
        files.scan_labels_csv(spark, labels), out_dir, sources=sources)
    reporting.write_reports(spark, scored, out_dir)
    return reports.counted_reports(scoring.read_scored(spark, scored))


def score_feed(spark: SparkSession, lines: DataFrame, thread_dump: DataFrame, models_dir: str, out_dir: str) -> DataFrame:
    """Scores newly arrived comments with the vocabulary and heads that an
    earlier run saved in ``models_dir``. Nothing is trained, no labels are read."""
    models = training.load_models(training.saved_models(spark, models_dir))
    path = os.path.join(out_dir, "scored_feed")
    files.write_scored(training.scored_with_trained(upkeep.feed_comments(lines), thread_dump, *models), path)
    return files.read_scored(spark, path)


def score_feed_with_saved_models(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Scores the feed with saved models: those of ``models_dir``, or those of a
    training run over the tables."""
    out = storage.fresh_dir(spark, "feed-scores")
    if models_dir is None:
        models_dir = os.path.join(out, "models")
        training.train_models(spark, tables.comment_dump(spark, tables_dir),
                              tables.comment_labels(spark, tables_dir), models_dir)
    return score_feed(spark, tables.comment_lines(spark, tables_dir), tables.thread_dump(spark, tables_dir),
                      models_dir, out)
