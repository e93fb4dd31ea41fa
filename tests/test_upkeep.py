"""Refreshing after a feed equals scoring everything again; erased comments
leave no text behind."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from forumtone.operators import scoring, versions
from forumtone.plans import reporting, upkeep
from forumtone.plans import scoring as scoring_plan
from forumtone.sources import storage, tables


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def folder(odd):
    return odd


@pytest.fixture(scope="module")
def rescored(spark, folder):
    """The scored table when dump and feed are scored together from the start."""
    merged = versions.merge_current(
        tables.comment_dump(spark, folder), upkeep.feed_comments(tables.comment_lines(spark, folder)))
    return rows_of(scoring_plan.scored_rows(
        merged, versions.current_threads(tables.thread_dump(spark, folder)), tables.term_weights(spark, folder),
        scoring.read_heads(tables.model_heads(spark, folder))))


def test_a_refresh_equals_a_full_rescoring(spark, folder, rescored, tmp_path):
    out = str(tmp_path)
    assert rows_of(upkeep.refresh_after_feed(spark, folder, out)) == rescored
    stored = upkeep.scored_comments(spark, folder, out)
    before = stored.version()
    assert stored.apply(tables.comment_lines(spark, folder)) == before
    written = stored.write_reports()
    assert written["day"].inputs == {"scored": upkeep.part(before, upkeep.SCORED).token}
    assert rows_of(reporting.report_rows(spark, upkeep.part(before, upkeep.SCORED)))
    assert len(storage.superseded(spark, stored.stage_dir)) == 1


def test_feeds_in_parts_and_any_order(spark, folder, rescored, tmp_path):
    stored = upkeep.scored_comments(spark, folder, str(tmp_path))
    stored.start(tables.comment_dump(spark, folder))
    lines = tables.comment_lines(spark, folder)
    for k in (1, 0, 1):
        stored.apply(lines.where(F.pmod(F.xxhash64("line"), F.lit(2)) == k))
    assert rows_of(stored.scored()) == rescored


def test_unchanged_comments_are_not_scored_again(spark, folder, tmp_path):
    """With other weights after the first run, only changed comments change."""
    stored = upkeep.scored_comments(spark, folder, str(tmp_path))
    stored.start(tables.comment_dump(spark, folder))
    old = {r.id: r for r in stored.scored().collect()}
    stored.heads = stored.heads.withColumn("intercept", F.lit(99.0))
    stored.apply(tables.comment_lines(spark, folder))
    fed = {r.id for r in upkeep.feed_comments(tables.comment_lines(spark, folder)).select("id").collect()}
    new = {r.id: r for r in stored.scored().collect()}
    assert all(new[i] == r for i, r in old.items() if i not in fed)
    added = [r for i, r in new.items() if i not in old]
    assert added and all(r.pos == r.neg == 1.0 for r in added)


def test_deleted_comments_leave_no_text(spark, folder, tmp_path):
    out = str(tmp_path)
    cleaned = upkeep.erase_deleted_comments(spark, folder, out)
    dump, feed = tables.comment_dump(spark, folder), upkeep.feed_comments(tables.comment_lines(spark, folder))
    gone = {r.id for r in versions.merge_current(dump, feed).where("body = '[deleted]'").collect()}
    assert gone
    wanted = [r.asDict() | ({"body": "[deleted]", "author": "[deleted]"} if r.id in gone else {}) for r in dump.collect()]
    assert sorted(repr(r.asDict()) for r in cleaned.collect()) == sorted(map(repr, wanted))

    done = storage.latest_commit(spark, os.path.join(out, "comment_store"))
    scored = {r.id: r for r in scoring_plan.read_scored(spark, upkeep.part(done, upkeep.SCORED)).collect()}
    for r in scoring_plan.scored_tables(spark, folder).collect():
        assert scored[r.id].asDict() == r.asDict() | ({"body": "[deleted]"} if r.id in gone else {})
    assert upkeep.erase_deleted(spark, out, tables.comment_lines(spark, folder)) == done
    # The replaced tables, written by this run, hold no rows any more.
    for old in storage.superseded(spark, done.stage_dir):
        assert all(spark.read.parquet(os.path.join(old, part)).count() == 0 for part in (upkeep.DUMP, upkeep.SCORED))


def test_tables_of_other_runs_are_left_alone(spark, tmp_path):
    path = str(tmp_path / "attempt-other")
    spark.range(3).write.parquet(path)
    assert not storage.empty_own(spark, storage.Commit(str(tmp_path), "attempt-other", {}))
    assert spark.read.parquet(path).count() == 3


def test_a_part_can_be_built_from_the_one_before_it(spark, tmp_path):
    done = upkeep.write_version(spark, str(tmp_path), {
        "first": spark.range(3), "second": lambda path: spark.read.parquet(f"{path}/first").where("id > 0")}, {})
    assert sorted(r.id for r in spark.read.parquet(upkeep.part(done, "second").path).collect()) == [1, 2]
