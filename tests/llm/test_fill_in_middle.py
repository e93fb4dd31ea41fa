"""Rearranged texts against a version that works on characters, text by text."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumtone.llm import fill_in_middle as fim

UNITS = {"words": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "characters": r"(?s)."}


def expected(doc_id, text, percent, suffix_first, seed, unit):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, whether, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in fim.MARKS) or whether % 100 >= percent:
        return len(units), "plain", None, None, text
    if order % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["words", "characters"])
def test_texts_are_cut_like_the_plain_version(spark, noise, unit):
    texts = noise([" ", "\n", "a", "Z", "é", "漢", "😀", "\x85", "<", "P", ">"], 400, 30)
    texts += [None, "", "<P>", "a <M> b", "<<S", " ", "long 漢 " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = fim.fill_in_middle(docs, 90, 50, 7, unit).withColumn("back", fim.restore(F.col("output"), F.col("form")))
    rows = found.collect()
    assert len(rows) == len(texts)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id]
        assert tuple(r[1:6]) == expected(r.doc_id, text, 90, 50, 7, unit)
        assert r.back == (text or "")


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    rows = fim.fill_in_middle(odd_docs).collect()
    texts = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    key = lambda r: (r[0] is None, r[0] or 0)
    wanted = [(i, *expected(i, t, 50, 80, 42, "words")) for i, t in texts]
    assert sorted(map(tuple, rows), key=key) == sorted(wanted, key=key)
    assert fim.fill_in_middle(no_docs).count() == 0


def test_an_unknown_unit_is_refused(odd_docs):
    with pytest.raises(ValueError):
        fim.fill_in_middle(odd_docs, unit="lines")


def test_places_convert_both_ways():
    text = "aé漢😀b" * 3 + "plain"
    index = fim.CharIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    places = np.array([len(text[:i].encode()) for i in chars])
    assert index.to_bytes(chars).tolist() == places.tolist()
    assert index.to_chars(places).tolist() == chars.tolist()
