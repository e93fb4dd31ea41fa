"""Tokens and n-grams of whole batches, also of parts of an Arrow array."""

import numpy as np
import pyarrow as pa

import brute
from forumtone.functions import ngrams

TEXTS = ["left out", None, "", "no way! a.b c", "...x-1?! é.", " ; ", "one\rtwo three four"]


def test_batches_match_plain_python():
    for start in range(len(TEXTS) + 1):
        tokens = ngrams.tokens(pa.array(TEXTS, pa.string())[start:])
        assert tokens.to_pylist() == [brute.tokens(t) for t in TEXTS[start:]]
        terms = ngrams.ngrams(tokens, (1, 2, 3))
        assert terms.to_pylist() == [brute.terms(t) for t in TEXTS[start:]]


def test_null_list_stays_null():
    lists = pa.array([["a"], None, ["a", "b", ".", "c"]], pa.list_(pa.string()))[1:]
    assert ngrams.ngrams(lists, (2,)).to_pylist() == [None, ["a_b"]]


def test_known_terms_are_weighed_once():
    """Terms are found by their text, also where a word holds '_' itself."""
    texts = ["a b a b", "a_b", "a_b c", "a b_c", "a. b c", None, "", "c b a"]
    terms = ["c", "a_b", "a_b_c", "b_c", "_", "."]
    weights = np.array([[1.0] * 6, [0.1, 0.2, 0.4, 0.8, 1.6, 3.2]])
    tokens = ngrams.tokens(pa.array(["cut off", *texts], pa.string())[1:])
    present = [[i for i, term in enumerate(terms) if term in brute.terms(text)] for text in texts]
    assert present[2] == [0, 1, 2]
    assert ngrams.weigh(tokens, ngrams.known_terms(terms), weights).to_pylist() == [
        [len(found), sum(weights[1][i] for i in found)] for found in present]


def test_weighing_builds_no_text(monkeypatch):
    monkeypatch.setattr(ngrams, "_runs", None)
    tokens = ngrams.tokens(pa.array(["one two three"]))
    assert ngrams.weigh(tokens, ngrams.known_terms(["two_three"]), np.array([[2.0]])).to_pylist() == [[2.0]]
