"""Fingerprints by syncmers: edited texts exactly, likeness by its properties."""

from __future__ import annotations

from forumtone.llm import syncmers


def test_edited_texts_and_likeness(spark, documents):
    rows = sorted((r.doc_id, r.text or "") for r in documents.collect())
    got = {r.doc_id: r for r in syncmers.fingerprint_pairs(documents).collect()}
    same = {}
    for i, (doc, text) in enumerate(rows):
        following, cut = rows[(i + 1) % len(rows)][1], len(text) // 4
        row = got[doc]
        assert row.n_chars == len(text)
        assert row.edited == text[:len(text) - cut] + following[:cut]
        assert same.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        if following == text:
            assert row.near_next == 1
    long_texts = [r for r in got.values() if r.n_chars > 2000]
    mean = lambda name: sum(r[name] for r in long_texts) / len(long_texts)
    assert mean("near_edited") > 0.5 > 0.2 > mean("near_next")


def test_neighbours_of_ids_that_are_equal_as_doubles(spark):
    ids = [2**60 + i * (i % 5 + 1) for i in range(1500)]
    docs = spark.createDataFrame([(i, f"{i % 1000:03} text number {i} ends so") for i in set(ids)], "doc_id long, text string")
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    got = {r.doc_id: r.edited for r in syncmers.fingerprint_pairs(docs.repartition(7)).collect()}
    for i, (doc, text) in enumerate(rows):
        cut = len(text) // 4
        assert got[doc] == text[:len(text) - cut] + rows[(i + 1) % len(rows)][1][:cut]


def test_anchors_do_not_depend_on_their_surroundings(spark):
    passage = " ".join(f"w{i * i % 97}" for i in range(60))
    docs = spark.createDataFrame([(0, passage), (1, f"some words before {passage} and after")],
                                 "doc_id long, text string")
    rows = {r.doc_id: r.anchors for r in syncmers.with_anchors(docs, "text", "anchors").collect()}
    moved = {(a.place + 3, a.code) for a in rows[0]}
    assert moved and moved <= {(a.place, a.code) for a in rows[1]}


def test_long_texts_are_compared_as_a_whole(spark):
    """Made-up texts of 20,000 words: one passage changed, the same words
    repeated more often, and the passages in another order."""
    words = [f"w{i * i % 9973}x{i % 89}" for i in range(20_000)]
    changed = [*words[:9000], *(f"new{i}" for i in range(60)), *words[9060:]]
    texts = [words, changed, words, words + words, [w for i in range(0, 20_000, 4) for w in words[i:i + 4][::-1]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in syncmers.fingerprint_pairs(docs).collect()}
    anchors = {r.doc_id: r.anchors for r in syncmers.with_anchors(docs, "text", "anchors").collect()}
    assert rows[0].fingerprint == "".join(f"{a.place:08x}{a.code & 0xFFFFFFFF:08x}" for a in anchors[0])
    assert rows[0].fingerprint == rows[2].fingerprint != rows[1].fingerprint
    assert 0.99 < rows[0].near_next < 1 and rows[0].near_next == rows[1].near_next
    assert 0.49 < rows[2].near_next < 0.51
    assert rows[3].near_next < 0.01


def test_odd_rows(odd_docs, no_docs):
    got = syncmers.fingerprint_pairs(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.fingerprint for r in got if r.doc_id in (0, 1, 2)} == {""}
    assert len({r.fingerprint for r in got if r.doc_id == 6}) == 1
    assert syncmers.fingerprint_pairs(no_docs).count() == 0
