"""The whole weighted scoring job and its daily report against a plain-Python
version of every step: current versions, the six-character thread join, the
body filters, margins over distinct terms and the strict cut-offs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import brute
from forumtone import schemas
from forumtone.operators import scoring
from forumtone.plans import queries
from forumtone.sources import tables

COMMENT_ORDER = ("retrieved_on", "score", "edited", "body", "parent_id", "link_id", "forum",
                 "author", "author_flair_text", "controversiality", "created_utc")
THREAD_ORDER = ("retrieved_on", "score", "num_comments", "forum", "author", "title", "pinned",
                "over_18", "created_utc")


def _rank(row, order):
    return tuple((0,) if row[c] is None else (1, row[c]) for c in order)


def _current(rows, order):
    best = {}
    for r in rows:
        if r["id"] not in best or _rank(r, order) > _rank(best[r["id"]], order):
            best[r["id"]] = r
    return best


def _plain_scored(spark, tables_dir):
    comments = _current([r.asDict() for r in tables.comment_dump(spark, tables_dir).collect()],
                        COMMENT_ORDER)
    threads = _current([r.asDict() for r in tables.thread_dump(spark, tables_dir).collect()],
                       THREAD_ORDER)
    heads = scoring.read_heads(tables.model_heads(spark, tables_dir))
    weight_rows = tables.term_weights(spark, tables_dir).collect()
    weights = {h.name: {r.term: r[h.weight_column] for r in weight_rows} for h in heads}
    out = {}
    for c in comments.values():
        link, body = c["link_id"], c["body"]
        if link is None or body is None or "/s" in body or body.startswith("&gt"):
            continue
        t = threads.get(link[-6:])
        if t is None or len(t["id"]) != 6:
            continue
        preds = {}
        for h in heads:
            p = brute.probability(brute.margin(body, weights[h.name], h.intercept))
            preds[h.name] = 1.0 if p > h.threshold else 0.0
        out[c["id"]] = (c["id"], body, c["created_utc"], c["author_flair_text"], t["title"],
                        c["score"], t["score"], preds["pos"], t["pinned"], preds["neg"])
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_scored_table_matches_plain_python(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want = _plain_scored(spark, tables_dir)
    got = queries.score_comments_weighted(spark, tables_dir)
    assert got.columns == list(schemas.SCORED_COLUMNS)
    rows = {r.id: tuple(r) for r in got.collect()}
    assert rows == want


def test_daily_shares_match_plain_python(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    per_day = {}
    for r in _plain_scored(spark, tables_dir).values():
        day = dt.datetime.fromtimestamp(r[2], dt.timezone.utc).date()
        n, pos, neg = per_day.get(day, (0, 0.0, 0.0))
        per_day[day] = (n + 1, pos + r[7], neg + r[9])
    got = {r.date: (r.percent_pos, r.percent_neg)
           for r in queries.share_by_day(spark, tables_dir).collect()}
    assert got.keys() == per_day.keys()
    for day, (n, pos, neg) in per_day.items():
        assert got[day][0] == pytest.approx(100.0 * pos / n, abs=1e-9)
        assert got[day][1] == pytest.approx(100.0 * neg / n, abs=1e-9)


def test_head_agreement_by_day_matches_plain_python(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    want = {}
    for r in _plain_scored(spark, tables_dir).values():
        day = dt.datetime.fromtimestamp(r[2], dt.timezone.utc).date()
        cell = {(1.0, 1.0): 0, (1.0, 0.0): 1, (0.0, 1.0): 2, (0.0, 0.0): 3}[(r[7], r[9])]
        counts = want.setdefault(day, [0, 0, 0, 0])
        counts[cell] += 1
    got = {r.date: [r.both, r.pos_only, r.neg_only, r.neither]
           for r in queries.head_agreement_by_day(spark, tables_dir).collect()}
    assert got == want


def test_label_coverage_by_day_matches_plain_python(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    comments = _current([r.asDict() for r in tables.comment_dump(spark, tables_dir).collect()],
                        COMMENT_ORDER)
    label_rows = {}
    for r in tables.comment_labels(spark, tables_dir).collect():
        label_rows[r.Input_id] = label_rows.get(r.Input_id, 0) + 1
    want = {}
    for c in comments.values():
        day = dt.datetime.fromtimestamp(c["created_utc"], dt.timezone.utc).date()
        n, labelled, rows = want.get(day, (0, 0, 0))
        k = label_rows.get(c["id"], 0)
        want[day] = (n + 1, labelled + (k > 0), rows + k)
    got = {r.date: (r.comments, r.labelled, r.label_rows)
           for r in queries.label_coverage_by_day(spark, tables_dir).collect()}
    assert got == want
