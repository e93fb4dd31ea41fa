"""Estimates within their error bounds against the exact figures."""

from __future__ import annotations

import math

from forumtone.plans import quality, queries


def test_distinct_terms_within_five_percent(spark, sf01):
    est = quality.approx_distinct_terms(spark, sf01).first()
    exact_terms = queries.term_document_frequency(spark, sf01).count()
    exact_comments = queries.current_comment_versions(spark, sf01).count()
    assert est.comments == exact_comments
    assert abs(est.distinct_terms - exact_terms) <= 0.05 * exact_terms


def test_sampled_daily_shares_within_bound(spark, sf01):
    exact = {r.date: r for r in queries.share_by_day(spark, sf01).collect()}
    sampled = quality.approx_share_from_sample(spark, sf01).collect()
    assert sampled
    for r in sampled:
        e = exact[r.date]
        n = r.sampled
        for got, want in ((r.percent_pos, e.percent_pos), (r.percent_neg, e.percent_neg)):
            p = want / 100.0
            bound = 100.0 * 4.0 * math.sqrt(p * (1.0 - p) / n) + 100.0 / n
            assert abs(got - want) <= bound + 1e-9


def test_top_terms_are_the_most_frequent(spark, sf01):
    top = quality.approx_top_terms(spark, sf01, k=20).collect()
    freq = {r.term: r.doc_freq for r in queries.term_document_frequency(spark, sf01).collect()}
    assert len(top) == 20
    kth = sorted(freq.values(), reverse=True)[19]
    for r in top:
        assert r.est_doc_freq == freq[r.term] and r.est_doc_freq >= kth
