"""Languages of texts that the model has not seen."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from forumtone.llm import language


def test_held_out_languages_are_found(documents):
    learn = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    model = language.train(documents, learn)
    found = language.identify(documents, model, "doc_id", "lang").where(~learn)
    rows = found.collect()
    assert len(rows) > 20
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_parts_lie_within_words():
    """Against a plain version: parts of two to four bytes, with at most the
    spaces beside their word."""
    text = b" ab  c-d1efgh \xc3\xa9 "
    plain = bytes(c if chr(c).islower() and c < 128 or c > 127 else 32 for c in text)
    for (places, buckets), length in zip(language.word_parts(np.frombuffer(text, np.uint8)), language.PARTS):
        parts = {i: plain[i:i + length] for i in range(len(text) - length + 1)}
        wanted = {i: p for i, p in parts.items() if p.strip() and b" " not in p.strip() and b"  " not in p
                  and p[1:-1].count(b" ") == 0}
        assert places.tolist() == list(wanted)
        same = {}
        for place, bucket in zip(places.tolist(), buckets.tolist()):
            assert same.setdefault(wanted[place], bucket) == bucket


def test_scores_do_not_depend_on_the_tiles(monkeypatch):
    model = language.fit([(i % 2, np.arange(i, i + 50), np.full(50, 0.02, np.float32)) for i in range(8)], ["a", "b"])
    texts = [" " + t + " " for t in ("the cat " * 50, "x", "le chat é " * 80, "", "ab " * 20)]
    batch = pa.RecordBatch.from_arrays([pa.array([t.encode() for t in texts])], names=["text"])
    whole, = language._identify(SimpleNamespace(value=model))([batch])
    monkeypatch.setattr(language, "TILE", 64)
    tiled, = language._identify(SimpleNamespace(value=model))([batch])
    for text, one, other in zip(texts, whole["score"].to_pylist(), tiled["score"].to_pylist()):
        parts = np.concatenate([b for _, b in language.word_parts(np.frombuffer(text.encode(), np.uint8))])
        mean = model.weights[parts].mean(axis=0) if len(parts) else np.zeros(2)
        assert abs(one - other) < 1e-9 and abs(one - model.probabilities(mean).max()) < 1e-5


def test_odd_rows_and_nothing_to_learn(odd_docs, no_docs, documents):
    model = language.train(documents, F.lit(True), per_language=20)
    found = {r.doc_id: r for r in language.identify(odd_docs, model, "doc_id", "word").collect()}
    assert language.identify(odd_docs, model, "doc_id").count() == odd_docs.count()
    for i in (0, 1, 2, 10):
        assert (found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0.0, False)
    assert found[4].lang_pred in model.languages
    assert language.identify(no_docs, model, "doc_id").count() == 0
    empty = documents.where("false")
    assert language.train(empty, F.lit(True)) is None
    assert {r.lang_pred for r in language.identify(odd_docs, None, "doc_id").collect()} == {"und"}
