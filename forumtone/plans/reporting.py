"""The reporting job: five percentage reports over the scored table, each
written as a CSV folder, each its own stage so a rerun after a stop redoes
only what did not finish."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forumtone.operators import reports
from forumtone.plans import scoring as scoring_plan
from forumtone.sources import files, storage

StageHook = Callable[[str, storage.Commit], None]


def write_reports(
    spark: SparkSession,
    scored_commit: storage.Commit,
    out_dir: str,
    on_stage: StageHook | None = None,
) -> dict[str, storage.Commit]:
    """Writes each report once per scored table; returns their commits.

    Each report stage records the scored table it was built from, so a
    rebuilt scored table makes every report rebuild too.
    """
    scored = scoring_plan.read_scored(spark, scored_commit)
    built = reports.all_reports(scored)
    commits = {}
    for name, folder, key in reports.REPORTS:
        report = built[name]

        def build(path: str, report: DataFrame = report, key: str | None = key) -> None:
            files.write_report_csv(report, key, path)

        done, _ = storage.materialize_once(
            spark, os.path.join(out_dir, folder), build, {"scored": scored_commit.token}
        )
        commits[name] = done
        if on_stage is not None:
            on_stage(folder, done)
    return commits


def report_rows(spark: SparkSession, scored_commit: storage.Commit) -> DataFrame:
    """The five reports in long form, from the committed scored table."""
    scored = scoring_plan.read_scored(spark, scored_commit)
    return reports.long_form(reports.all_reports(scored))


def run_reports_job(
    spark: SparkSession,
    comment_dump: DataFrame,
    thread_dump: DataFrame,
    term_weights: DataFrame,
    model_heads: DataFrame,
    out_dir: str,
    on_stage: StageHook | None = None,
) -> DataFrame:
    """Scores with the stand-in heads and writes the five reports.

    Finished stages are reused; unfinished ones and everything built on a
    rebuilt stage are redone. Returns the reports in long form.
    """
    _, scored_commit = scoring_plan.run_weighted_scoring(
        spark, comment_dump, thread_dump, term_weights, model_heads, out_dir, 1.0, on_stage
    )
    write_reports(spark, scored_commit, out_dir, on_stage)
    return report_rows(spark, scored_commit)
