"""Toxic texts by a classifier chain.

Linear models predict the kinds of toxicity one after the other. Each model
sees which telling words a text uses and the probabilities of the kinds
before it. In training those probabilities come from models that haven't seen
the text (out of fold), so a later model learns to trust them as far as they
deserve. The last link of the chain is toxicity as such.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts give only one flag. A toxic text that uses a word of one of
#: these lists is taken as an example of that kind.
KINDS = {
    "insult": ["idiot", "moron", "stupid", "clown", "loser"],
    "contempt": ["pathetic", "worthless"],
    "disgust": ["disgusting", "scum", "trash"],
}
#: Labelled texts that a model is fitted to, at most.
SAMPLE = 12_000
#: Words that the models may use, in how many texts each must occur, and the
#: penalty on squared weights.
TERMS, LEAST_TEXTS, PENALTY, FOLDS = 200, 5, 0.1, 5
#: A text is toxic above this probability.
CUT_OFF = 0.5

find_words = re.compile(r"[^\W\d_]+").findall


@dataclass(frozen=True)
class Chain:
    terms: dict[str, int]
    kinds: list[str]
    weights: list[np.ndarray]  # of each kind: the terms, the kinds before it, the constant

    def features(self, texts: list[str | None]) -> np.ndarray:
        found = np.zeros((len(texts), len(self.terms)), np.float32)
        for row, text in enumerate(texts):
            for word in self.terms.keys() & set(find_words((text or "").lower())):
                found[row, self.terms[word]] = 1
        return found

    def predict(self, found: np.ndarray) -> np.ndarray:
        """Probability of each kind, in the order of the chain."""
        inputs = found
        for weights in self.weights:
            inputs = np.column_stack([inputs, _probability(inputs, weights)])
        return inputs[:, found.shape[1]:]


def _probability(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(inputs @ weights[:-1] + weights[-1], -30, 30)))


def _fit(inputs: np.ndarray, target: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; counts weigh the rows."""
    rows = np.column_stack([inputs, np.ones(len(inputs))]).astype(np.float64)
    penalty = np.full(rows.shape[1], PENALTY)
    penalty[-1] = 1e-3
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (counts * (p - target)) + penalty * weights
        bend = (rows * (counts * p * (1 - p))[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_chain(
    rows: np.ndarray, codes: np.ndarray, words: pa.Array, groups: np.ndarray, kinds: dict[str, np.ndarray]
) -> Chain:
    """Fit the chain to texts given by (row, code) pairs: the text in that row
    uses the word of that code. Each text has a group of copies, which counts
    as one text, and a 0/1 target of each kind."""
    _, group, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    counts = 1 / sizes[group]
    targets = np.column_stack(list(kinds.values())).astype(bool)
    shares = counts[:, None] * np.column_stack([np.ones(len(groups)), targets])
    total, hits = counts.sum(), shares[:, 1:].sum(axis=0)
    table = np.column_stack([np.bincount(codes, s[rows], len(words)) for s in shares.T])
    with np.errstate(divide="ignore", invalid="ignore"):
        expected = table[:, :1] * hits / total
        gain = np.nan_to_num((table[:, 1:] - expected) ** 2 / expected / (1 - hits / total)).max(axis=1)
    gain[table[:, 0] < LEAST_TEXTS] = 0
    best = [i for i in np.argsort(-gain, kind="stable")[:TERMS] if gain[i] > 0]
    chain = Chain({words[i].as_py(): k for k, i in enumerate(best)}, list(kinds), [])
    column = np.full(len(words), -1)
    column[best] = np.arange(len(best))
    known = column[codes] >= 0
    inputs = np.zeros((len(groups), len(best)), np.float32)
    inputs[rows[known], column[codes[known]]] = 1
    fold = groups % FOLDS
    for target in targets.T.astype(float):
        chain.weights.append(_fit(inputs, target, counts))
        unseen = np.zeros(len(groups))
        for f in range(FOLDS):
            if (fold == f).any():
                rest = fold != f
                unseen[~rest] = _probability(inputs[~rest], _fit(inputs[rest], target[rest], counts[rest]))
        inputs = np.column_stack([inputs, unseen])
    return chain


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text, and a hash that near copies share."""
    for batch in batches:
        words, groups = [], []
        for text in batch.column("text").to_pylist():
            row = find_words((text or "").lower())
            words.append(sorted(set(row)))
            groups.append(min((xxhash.xxh64_intdigest(" ".join(row[i:i + 8])) >> 1
                               for i in range(max(1, len(row) - 7)))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.array(groups, pa.int64()), pa.array(words, pa.list_(pa.string()))],
            names=["toxic", "copies", "words"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Chain:
    """Fit the chain to at most ``sample`` labelled texts, drawn by a hash of
    doc_id. Rows without an id or a 0/1 label are left out. Without any
    labelled text the chain finds nothing toxic."""
    drawn = (
        labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    )
    found = (
        docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
        .select("toxic", "text").mapInArrow(_word_sets, "toxic int, copies long, words array<string>")
        .toArrow().combine_chunks()
    )
    toxic, copies = (found.column(c).to_numpy() for c in ("toxic", "copies"))
    # Words stay in Arrow and are numbered: millions of Python strings would fill the driver.
    rows = np.repeat(np.arange(len(toxic)), pc.list_value_length(found.column("words")).to_numpy())
    words = pa.chunked_array([pa.array([], pa.string()), *(
        c.flatten() for c in found.column("words").chunks)]).combine_chunks()
    kinds = {}
    for kind, terms in KINDS.items():
        uses = pc.is_in(words, pa.array(terms, words.type)).to_numpy(zero_copy_only=False)
        kinds[kind] = (toxic == 1) & (np.bincount(rows[uses], minlength=len(toxic)) > 0)
    numbered = words.dictionary_encode()
    return fit_chain(rows, numbered.indices.to_numpy(), numbered.dictionary, copies,
                     kinds | {"toxic": toxic == 1})


def predict(docs: DataFrame, chain: Chain, keep: bool = False) -> DataFrame:
    """Probability of each kind (``p_<kind>``) and ``is_toxic`` for every row.

    docs: doc_id and text. With ``keep``, all columns of docs stay; those
    named like a result are replaced. A null or empty text uses no words.
    Repeated rows and null doc_ids are kept; an empty table gives no rows.
    """
    results = [f"p_{k}" for k in chain.kinds] + ["is_toxic"]
    source = docs.drop(*results) if keep else docs.select("doc_id", "text")
    kept = source.columns if keep else ["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = source_names.index("text")
        for batch in batches:
            p = chain.predict(chain.features(batch.column(at).to_pylist()))
            columns = [batch.column(source_names.index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(c, pa.float64()) for c in p.T), pa.array(p[:, -1] > CUT_OFF)],
                names=[*kept, *results])

    source_names = source.columns
    kinds = dict(source.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in kept),
                        *(f"{c} double" for c in results[:-1]), "is_toxic boolean"])
    return source.mapInArrow(run, schema)
