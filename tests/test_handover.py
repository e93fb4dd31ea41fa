"""Runs that build on earlier ones: stages reused in a named folder, jobs from
raw files, saved models applied to a feed and checked on other labels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import brute
from forumtone import schemas
from forumtone.operators import features, prepare, training, versions
from forumtone.plans import handover, training as plan, upkeep
from forumtone.sources import files, tables


@pytest.fixture(scope="module")
def earlier(spark, sf001, tmp_path_factory):
    """The folder and reports of one whole run over the tables."""
    out = str(tmp_path_factory.mktemp("job"))
    return out, {(r.report, r.key): r for r in plan.sentiment_end_to_end(spark, sf001, out).collect()}


@pytest.fixture(scope="module")
def predict(earlier, spark):
    """Predictions from the saved coefficients, term by term."""
    vectorizer, heads = plan.load_models(plan.saved_models(spark, earlier[0]))
    terms = features.vocabulary_terms(vectorizer)
    weights = {}
    for head, model in heads.items():
        *pairs, (_, intercept) = training.coefficients(model, terms)
        weights[head] = dict(pairs), intercept

    def probability(head, body):
        return brute.probability(brute.margin(body, *weights[head]))

    return probability


def attempts(folder):
    return sorted(os.path.join(at, name) for at, names, _ in os.walk(folder) for name in names
                  if name.startswith("attempt-"))


def test_a_second_run_rebuilds_nothing(spark, sf001, earlier):
    out, reports = earlier
    before = attempts(out)
    assert len(before) == 10  # labelled rows, vocabulary, two heads, scored table, five reports
    again = plan.sentiment_end_to_end(spark, sf001, out).collect()
    assert attempts(out) == before
    assert {(r.report, r.key): r for r in again} == reports


def test_other_labels_rebuild_what_depends_on_them(spark, sf001, earlier):
    """With other labels, rows and models are made anew; nothing is mixed up."""
    labels = tables.comment_labels(spark, sf001).limit(20)
    done = plan.write_labelled(spark, tables.comment_dump(spark, sf001), labels, earlier[0],
                               sources={"comment_dump": "same", "comment_labels": "other"})
    assert plan.read_labelled(spark, done).count() <= 40


def test_raw_files_give_the_same_shares(spark, sf001, earlier, tmp_path):
    comments, threads, labels, out = (str(tmp_path / n) for n in ("comments", "threads", "labels", "job"))
    files.write_json_lines(tables.comment_dump(spark, sf001).repartition(3), comments)
    files.write_json_lines(tables.thread_dump(spark, sf001), threads)
    files.write_labels_csv(tables.comment_labels(spark, sf001), labels)
    rows = handover.report_from_files(spark, comments, threads, labels, out).collect()
    assert {(r.report, r.key) for r in rows} == set(earlier[1])
    sizes = {}
    for r in rows:
        same = earlier[1][r.report, r.key]
        assert abs(r.percent_pos - same.percent_pos) < 1e-6 and abs(r.percent_neg - same.percent_neg) < 1e-6
        sizes[r.report] = sizes.get(r.report, 0) + r.comments
    assert len(set(sizes.values())) == 1
    before = attempts(out)
    handover.report_from_files(spark, comments, threads, labels, out)
    assert attempts(out) == before


def test_a_feed_is_scored_by_saved_models(spark, sf001, earlier, predict, tmp_path):
    lines, threads = tables.comment_lines(spark, sf001), tables.thread_dump(spark, sf001)
    got = {r.id: r for r in handover.score_feed(spark, lines, threads, earlier[0], str(tmp_path)).collect()}
    known = versions.current_threads(threads)
    wanted = prepare.join_comment_thread(prepare.scorable(upkeep.feed_comments(lines)), known).collect()
    assert got and set(got) == {r.id for r in wanted}
    for r in wanted:
        assert got[r.id].pos == float(predict("pos", r.body) > training.THRESHOLDS["pos"])
        assert got[r.id].neg == float(predict("neg", r.body) > training.THRESHOLDS["neg"])


def test_missing_models_are_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="vocabulary"):
        plan.saved_models(spark, str(tmp_path))


def test_accuracy_on_labels_that_training_never_saw(spark, sf001, earlier, predict):
    trained = {r.Input_id for r in tables.comment_labels(spark, sf001).collect()}
    bodies = {r.id: r.body for r in versions.current_comments(tables.comment_dump(spark, sf001)).collect()}
    rows = [(bodies[r.Input_id], r.labeldjt) for r in tables.review_labels(spark, sf001).collect()
            if r.Input_id in bodies and r.Input_id not in trained]
    got = {r["head"]: r for r in plan.accuracy_on_review_labels(spark, sf001, earlier[0]).collect()}
    assert set(got) == {"pos", "neg"}
    for head, value in (("pos", 1), ("neg", -1)):
        scored = [(predict(head, body), int(label == value)) for body, label in rows]
        flagged = [y for p, y in scored if p > training.THRESHOLDS[head]]
        r = got[head]
        assert (r.test_rows, r.positives, r.flagged, r.hits) == (
            len(rows), sum(y for _, y in scored), len(flagged), sum(flagged))
        area = brute.auc([(round(p, 12), y) for p, y in scored])
        assert r.auc == area or abs(r.auc - area) < 1e-6
        assert r.precision == (sum(flagged) / len(flagged) if flagged else None)


def test_an_empty_vocabulary_is_saved_and_used(spark, tmp_path):
    """Made-up comments in which no term comes five times."""
    comments = spark.createDataFrame([(str(i), f"word{i}") for i in range(12)], "id string, body string")
    dump = comments
    for field in schemas.COMMENT_DUMP.fields:
        if field.name not in dump.columns:
            dump = dump.withColumn(field.name, F.lit(None).cast(field.dataType))
    labels = spark.createDataFrame([(str(i), i % 3 - 1, "x") for i in range(12)],
                                   "Input_id string, labeldjt int, annotator string")
    commits = plan.train_models(spark, dump, labels, str(tmp_path))
    vectorizer, heads = plan.load_models(commits)
    assert features.vocabulary_table(spark, vectorizer).count() == 0
    assert {r.vocabulary_size for r in plan.training_summary(spark, commits).collect()} == {0}
    scored = plan.score_with_heads(comments, vectorizer, heads).collect()
    assert len({r.pos_probability for r in scored}) == 1
