"""Stand-in scoring against plain-Python arithmetic, and the scoring job's
shape."""

from __future__ import annotations

import brute
from forumtone.functions import text
from forumtone.operators import scoring, versions
from forumtone.plans import queries, scoring as scoring_plan
from forumtone.sources import tables


def test_margins_match_plain_python(spark, odd):
    heads = scoring.read_heads(tables.model_heads(spark, odd))
    weights = tables.term_weights(spark, odd)
    w = {h.name: {r.term: r[h.weight_column] for r in weights.collect()} for h in heads}
    current = versions.current_comments(tables.comment_dump(spark, odd)).select("id", "body")
    got = scoring.with_margins(current, weights, heads).collect()
    assert got
    for r in got:
        matched = len({t for t in brute.terms(r.body) if t in w["pos"]})
        assert r.matched_terms == matched
        for h in heads:
            # weights are multiples of 0.125, so sums are exact
            assert r[f"{h.name}_margin"] == brute.margin(r.body, w[h.name], h.intercept)


def test_predictions_and_threshold_law(spark, sf001):
    rows = queries.predict_threshold(spark, sf001).collect()
    heads = {h.name: h for h in scoring.read_heads(tables.model_heads(spark, sf001))}
    for r in rows:
        assert r.prediction == (1.0 if r.probability > heads[r.head].threshold else 0.0)
    two = queries.score_two_heads(spark, sf001)
    assert two.count() == len(rows) // 2


def test_null_body_gets_intercepts(spark):
    heads = [scoring.Head("pos", -2.0, 0.2), scoring.Head("neg", -2.25, 0.25)]
    weights = spark.createDataFrame([("the", 1.0, 1.0)], "term string, pos_weight double, neg_weight double")
    df = spark.createDataFrame([("a", None), ("b", ""), ("c", "The the THE")], "id string, body string")
    got = {r.id: r for r in scoring.with_margins(df, weights, heads).collect()}
    assert (got["a"].pos_margin, got["a"].neg_margin, got["a"].matched_terms) == (-2.0, -2.25, 0)
    assert (got["b"].pos_margin, got["b"].matched_terms) == (-2.0, 0)
    assert (got["c"].pos_margin, got["c"].matched_terms) == (-1.0, 1)


def test_terms_are_weighed_where_they_are_built(spark, capsys):
    """Scoring adds no row for each term and no shuffle. Terms that come twice in the
    weight table count twice, as in the joined form for tables of any size."""
    heads = [scoring.Head("pos", -2.0, 0.2), scoring.Head("neg", -2.25, 0.25)]
    weights = spark.createDataFrame(
        [("a_b", 1.0, 0.5), ("a_b", 1.0, 0.5), ("b", 0.25, None), (None, 4.0, 4.0), (".", 8.0, 8.0), ("c_a_b", 2.0, 0.0)],
        "term string, pos_weight double, neg_weight double")
    rows = [("1", "a b a b"), ("2", "a. b"), ("3", "c a_b"), ("4", None), ("5", "c a b")]
    comments = spark.createDataFrame(rows, "id string, body string")
    scored = scoring.with_margins(comments, weights, heads)
    scored.explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and "Exchange" not in plan
    joined = scoring.with_margins(text.with_terms(comments), weights, heads, terms_col="terms").drop("terms")
    assert sorted(map(tuple, scored.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)
    assert {r.id: r.matched_terms for r in scored.collect()} == {"1": 3, "2": 1, "3": 3, "4": 0, "5": 4}


def test_scored_table_shape(spark, sf001):
    scored = queries.project_scored(spark, sf001)
    assert scored.columns == scoring_plan.scored_schema_columns()
    filtered = queries._scored(spark, sf001)
    assert filtered.where("body like '%/s%' or body like '&gt%' or body is null").count() == 0
    assert filtered.count() <= scored.count()
    assert scored.groupBy("id").count().where("count > 1").count() == 0
