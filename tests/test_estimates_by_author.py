"""Voices by place and corrected shares against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from statistics import mean, stdev

import pytest

from forumtone.plans import estimates, scoring
from forumtone.sources import tables


def close(a, b):
    return a == b or (a is not None and b is not None and abs(a - b) < 1e-9 * max(1, abs(a)))


@pytest.fixture(scope="module")
def scored(spark, odd):
    return scoring.scored_tables(spark, odd, extra=("author",)).cache()


def plain_place(flair):
    if flair is None:
        return None
    text = re.sub(r"\A:[^ :]+:", "", flair).strip(" ")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in re.sub(" +", " ", text)) or None


def test_one_voice_for_each_author(spark, scored):
    authors = defaultdict(list)
    for r in scored.collect():
        if r.author not in (None, "[deleted]"):
            authors[r.author].append(r)
    places = defaultdict(list)
    for rows in authors.values():
        named = Counter(p for p in map(plain_place, (r.author_flair_text for r in rows)) if p)
        place = min(named, key=lambda p: (-named[p], p), default=None)
        places[place].append([100 * sum(getattr(r, h) for r in rows) / len(rows) for h in ("pos", "neg")])
    got = {r.place: r for r in estimates.voices_by_place(scored).collect()}
    assert {p: r.authors for p, r in got.items()} == {p: len(v) for p, v in places.items()}
    for place, voices in places.items():
        for head, values in zip(("pos", "neg"), zip(*voices)):
            assert close(got[place][f"percent_{head}"], mean(values))
            assert close(got[place][f"error_{head}"], stdev(values) / len(values) ** 0.5 if len(values) > 1 else None)


def test_variants_of_a_place_are_one(spark):
    flairs = [":flag: Old  Town ", "old town", "OLD TOWN", ":flag:", "  ", "::x", ":a b: c", None]
    df = spark.createDataFrame([(f,) for f in flairs], "flair string")
    assert [r[0] for r in df.select(estimates.place_name(df.flair)).collect()] == [
        "old town", "old town", "old town", None, None, "::x", ":a b: c", None] == [plain_place(f) for f in flairs]


def test_corrected_shares(spark, odd, scored):
    rows, labels = {r.id: r for r in scored.collect()}, tables.review_labels(spark, odd).collect()
    got = estimates.corrected_reports(scored, tables.review_labels(spark, odd)).collect()
    assert len({(r.report, r.key) for r in got}) == len(got)
    for head, value in (("pos", 1), ("neg", -1)):
        flags = defaultdict(list)
        for label in labels:
            if label.Input_id in rows:
                flags[label.labeldjt == value].append(rows[label.Input_id][head])
        known = flags[True] and flags[False] and mean(flags[True]) > mean(flags[False])
        for r in got:
            share = r[f"percent_{head}"]
            real = 100 * (share / 100 - mean(flags[False])) / (mean(flags[True]) - mean(flags[False])) if known else None
            assert close(r[f"corrected_{head}"], None if real is None else 0.0 if real < 1e-9 else min(real, 100.0))
