"""Trained operators: licence notices, toxicity and language-model scores."""

from __future__ import annotations

import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumtone.llm import licences, ppm, toxicity


def test_licence_families(spark, odd_docs, no_docs):
    rows = {
        "Some text.\nReleased under the MIT License.\nMore text.": ["MIT"],
        "Licensed under the Apache License, Version 2.0": ["Apache-2.0"],
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License.": ["GPL"],
        "This article is licensed under CC BY 4.0.\nCode: SPDX-License-Identifier: BSD-3-Clause": ["BSD", "CC-BY"],
        "He renewed his driving license and went home by car.": [],
        "All rights reserved by the copyright owner of this text.": [],
        "Nothing of the kind.": [],
    }
    docs = spark.createDataFrame(enumerate(rows), "doc_id long, text string")
    got = {r.doc_id: r for r in licences.licences_by_document(spark, docs).collect()}
    assert {i: r.families for i, r in got.items()} == dict(enumerate(rows.values()))
    assert got[4].n_unknown == 1 and got[6].n_notices == 0
    assert licences.licences_by_document(spark, odd_docs).count() == odd_docs.select("doc_id").distinct().count()
    assert licences.licences_by_document(spark, no_docs).count() == 0


def test_no_licence_line_is_skipped(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    lines = {
        "All rights reserved.", "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.",
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
    }
    expected = Counter((d, line) for d, text in documents.select("doc_id", "text").collect()
                       for line in (text or "").split("\n") if line in lines)
    assert {line for _, line in expected} == lines
    found = Counter((r.doc_id, r.paragraph) for r in licences.find_licences(spark, documents).collect())
    assert all(found[key] == n for key, n in expected.items())
    others = ["All rights reserved.", "This text is in the public domain.", "CC-BY 4.0", "CC0 1.0", "© 2020 A. Author",
              "LGPLv3 or later"]
    docs = spark.createDataFrame(enumerate(others), "doc_id long, text string")
    assert licences.find_licences(spark, docs).count() == len(others)


def test_licence_notices_within_longer_paragraphs(spark):
    """The standard texts on one line, and made-up paragraphs around a notice."""
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions:")
    rows = {
        mit: ["MIT"],
        f"{mit} The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.": ["MIT"],
        "Tidepool reads tide tables and draws them as small charts for the web. Install it with the usual tools and "
        "open the example folder to begin. Released under the MIT License. Questions are welcome.": ["MIT"],
        "Our garden notes are written by volunteers every spring and printed in small numbers. This work is licensed "
        "under a Creative Commons Attribution 4.0 International License. Thanks to all who helped.": ["CC-BY"],
        "The museum grants a licence for each picture on request, and the fee depends on its size.": [],
        "The software is released under the terms of a private license that the company wrote itself.": [],
    }
    docs = spark.createDataFrame(enumerate(rows), "doc_id long, text string")
    got = {r.doc_id: r.families for r in licences.licences_by_document(spark, docs).collect()}
    assert got == dict(enumerate(rows.values()))


def test_toxicity_on_unseen_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    chain = toxicity.train(docs, labels.where("doc_id % 2 = 0"))
    found = toxicity.predict(docs, chain).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = found.groupBy("toxic").agg(F.avg((F.col("is_toxic") == (F.col("toxic") == 1)).cast("int"))).collect()
    assert dict(right)[0] > 0.99 and dict(right)[1] > 0.8


def test_toxicity_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1), (4, 0), (None, 1), (5, None), (3, 1)], "doc_id long, toxic int")
    chain = toxicity.train(odd_docs, labels)
    assert toxicity.predict(odd_docs, chain, keep=True).count() == odd_docs.count()
    assert toxicity.predict(no_docs, chain).count() == 0
    nothing_learned = toxicity.train(no_docs, labels)
    assert toxicity.predict(odd_docs, nothing_learned).where("is_toxic").count() == 0


def test_scores(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    learn = F.col("doc_id") % 7 != 2
    got = {r.doc_id: r for r in ppm.score_documents(spark, docs, learn).collect()}
    tokens = {d: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
              for d, t in docs.collect()}
    counts = Counter(t for d, words in tokens.items() if d % 7 != 2 for t in words)
    n, v = sum(counts.values()), len(counts)
    # The plainest model that can say any word: an unknown one is spelled by even bytes.
    plain = lambda t: log10((counts[t] or 1 / 256 ** len(t.encode() + b" ")) / (n + v))
    unseen = spelled = 0
    for doc, words in tokens.items():
        row = got[doc]
        base = sum(log10((counts[t] + 1) / (n + 1 * (v + 1))) for t in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(t in counts for t in words), n)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score < 0
        if doc % 7 == 2:
            unseen, spelled = unseen + row.score, spelled + sum(map(plain, words))
    assert unseen > 0.9 * spelled


def test_predictor_shares_sum_to_one():
    text = ppm.LEAD + b"the then there other bother the a an "
    seen = Counter(ppm.windows_of(text).tolist())
    contexts = [b"\n\n\n\n ", b"then ", b"  the", b"zzzzz", b" both", b"r the"]
    asked = {c: [int(ppm.windows_of(c + bytes([b]))[0]) for b in range(256)] for c in contexts}
    windows = np.array(sorted(seen.keys() | {w for ws in asked.values() for w in ws}))
    counts = np.array([seen[w] for w in windows.tolist()])
    even = np.full(len(windows), 1 / 256)
    p = dict(zip(windows.tolist(), ppm.predict(windows, counts, even, range(ppm.ORDER + 1), np.zeros((2, 70, 13)))))
    for context, following in asked.items():
        shares = [p[w] for w in following]
        assert sum(shares) == pytest.approx(1) and min(shares) > 0, context
    assert p[asked[b" both"][ord("e")]] > 0.4


def test_rare_contexts_are_kept_and_run_over_word_ends(spark):
    """Made-up texts: a phrase that stands once in over a million bytes."""
    filler = [(i, "plain filler words again and again " * 1000) for i in range(40)]
    asked = [(100, "zyq vuk"), (101, "vuk zyq")]
    docs = spark.createDataFrame([*filler, (50, "zyq vuk"), *asked], "doc_id long, text string")
    rows = ppm.score_documents(spark, docs, F.col("doc_id") < 100).collect()
    score = {r.doc_id: r.score for r in rows}
    assert score[100] > -10  # four bytes of each word would cost more if spelled
    assert score[100] > score[101] + 1


def test_scores_do_not_depend_on_what_is_common(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    score = lambda: {r.doc_id: r.score for r in ppm.score_documents(spark, docs, F.col("doc_id") % 7 != 2).collect()}
    looked_up = score()
    monkeypatch.setattr(ppm, "COMMON", 100)
    monkeypatch.setattr(ppm, "COMMON_WINDOWS", 1000)
    assert score() == pytest.approx(looked_up, rel=1e-9)


def test_scores_odd_rows(spark, odd_docs, no_docs):
    got = ppm.score_documents(spark, odd_docs, F.lit(True)).collect()
    assert len(got) == odd_docs.select("doc_id").distinct().count()
    unlearned = ppm.score_documents(spark, odd_docs, F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.score < 0 for r in unlearned)
    assert ppm.score_documents(spark, no_docs, F.lit(True)).count() == 0
