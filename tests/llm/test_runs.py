"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from forumtone.llm import runs


def plain_runs(words):
    """Every stretch with each period, by comparing words one period apart."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + period - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, length, p) for (s, length), p in found.items())


def made_up_texts(count):
    """Random words with parts of them repeated, made up for the test."""
    draw = random.Random(3)
    for _ in range(count):
        words, most = [], draw.choice([0, 30, 150, 500])
        while len(words) < most:
            part = draw.choices("abcdefghijk"[:draw.choice([2, 3, 11])], k=draw.randint(1, 60))
            words += (part * 7)[:draw.randint(1, 7 * len(part))] if draw.random() < 0.6 else part
        yield words


def collapsed(words, found):
    gone = {i for s, length, p in found for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_those_of_a_plain_search(spark):
    texts = list(made_up_texts(250))
    docs = spark.createDataFrame([(i, "\n ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = runs.periodic_runs(docs.repartition(4)).withColumn("best", runs.strongest(F.col("runs"))).withColumn(
        "list", runs.run_list(F.col("runs"))).collect()
    assert sum(len(r.runs) for r in rows) > 100
    for r in rows:
        found = plain_runs(texts[r.doc_id])
        assert [tuple(x) for x in r.runs] == found
        assert r.n_words == len(texts[r.doc_id])
        assert r.collapsed == collapsed(texts[r.doc_id], found)
        assert r.list == "".join(f"{s},{length},{p}\n" for s, length, p in found)
        best = max(found, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=None)
        assert (r.best and tuple(r.best)) == best


@pytest.mark.parametrize("period", [1, 17, 4097, 70_001])
def test_runs_of_every_size_are_found(period):
    """The longest periods need more distances than one transform has."""
    words = [b"%d" % (i % period) for i in range(3 * period + 30)]
    text = [b"before", *words, b"after"]
    assert runs._search([text, [b"x"] * 23])[0] == [(1, len(words), period)]


def test_one_period_less_is_no_run():
    words = [b"%d" % (i % 40) for i in range(119)]
    assert runs._search([words, words + [b"39"]]) == [[], [(0, 120, 40)]]


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    rows = {r.doc_id: r for r in runs.periodic_runs(odd_docs).collect()}
    assert runs.periodic_runs(odd_docs).count() == odd_docs.count()
    assert (rows[0].n_words, rows[0].runs, rows[0].collapsed) == (0, [], "")
    assert [tuple(r) for r in rows[9].runs] == [(0, 3000, 1)] and rows[9].collapsed == "w"
    assert runs.periodic_runs(no_docs).count() == 0
