"""The stages of the corpus pipeline on the small tables and on odd rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_pass_documents_on(spark, sf001, documents):
    docs, counts = documents, [documents.count()]
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, sf001).cache()
        assert docs.columns == documents.columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    assert counts[-1] == counts[-2]  # masking keeps every document
    packed = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_one_row_of_each_group_of_copies_stays(spark, sf001):
    """Made-up texts: rows repeated under one id, copies without an id, and two
    texts under one id, of which one is a copy."""
    text = lambda word: " ".join(f"{word}{i * i % 61}" for i in range(80))
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (2, text("c")), (3, text("c")),
            (3, text("d")), (None, text("c"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001)
    assert sorted(((r.text[0], r.doc_id) for r in kept.collect())) == [("a", 1), ("b", None), ("c", 2), ("d", 3)]


def test_odd_and_missing_rows(spark, sf001, odd_docs, no_docs):
    """Columns named like the operators' own results come back unchanged."""
    plain = odd_docs.where("doc_id = 3").withColumns({
        "doc_id": F.lit(99).cast("long"), "text": F.lit(" ".join(f"word{i}" for i in range(40)))})
    odd_docs = odd_docs.union(plain).withColumn("_rows", F.lit(7)).withColumn("_key", F.lit("mine"))
    extra = [c for c in odd_docs.columns if c not in ("text", "n_chars")]
    given = Counter(map(tuple, odd_docs.select(extra).collect()))
    for name, function in corpus_pipeline.STAGES[:-1]:
        found = function(spark, odd_docs, sf001)
        assert found.schema.names == odd_docs.columns and [t for _, t in found.dtypes] == [
            t for _, t in odd_docs.dtypes], name
        rows = Counter(map(tuple, found.select(extra).collect()))
        assert rows and rows <= given, name
        assert function(spark, no_docs, sf001).count() == 0, name
    packed = corpus_pipeline.pack_sequences(spark, odd_docs, sf001)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in odd_docs.collect()}
    assert corpus_pipeline.pack_sequences(spark, no_docs, sf001).count() == 0


def test_stopped_run_goes_on(spark, sf001, tmp_path, monkeypatch):
    """The run is stopped on purpose in its last stage, then started again."""

    def stop(*_):
        raise RuntimeError("stopped")

    stages, used = corpus_pipeline.STAGES, []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:-1], (stages[-1][0], stop)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, sf001, str(tmp_path))

    def noted(name, function):
        return name, lambda *args: used.append(name) or function(*args)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in stages])
    first = corpus_pipeline.run(spark, sf001, str(tmp_path))
    again = corpus_pipeline.run(spark, sf001, str(tmp_path))
    assert used == ["packing"] and again.inputFiles() == first.inputFiles()
