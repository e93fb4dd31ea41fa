"""Tell the language of texts by averaged subword embeddings.

The parts of a text's words, of two to four bytes, are hashed to buckets. Each
bucket has a small vector; their mean over the text goes through a linear layer
and a softmax. Vectors and layer are trained together by stochastic gradient
descent. Rows that took no part in the training then tell how sure the model may
be: they set the temperature of the softmax, and the score below which a
language is not accepted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.llm.common import utf8_batch

#: What is returned for texts without a letter.
UNDETERMINED = "und"
#: Lengths of word parts in bytes, and how many buckets each length has.
PARTS, BUCKETS = (2, 3, 4), 1 << 15
#: Numbers in a vector, steps of the training with one text each, and the size
#: of the first one.
WIDTH, STEPS, RATE = 16, 10_000, 2.0
#: One in so many sampled texts is kept from the training, to calibrate by.
CALIBRATE = 4
#: Share of accepted languages that must be right on the calibration texts.
PRECISION = 0.99
#: Bytes that are looked up at a time.
TILE = 1 << 18

_LETTERS = np.full(256, 0x20, np.uint32)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, what each bucket adds to their scores, the constant part of
    the scores, the temperature, and the least score that is accepted."""

    languages: list[str]
    weights: np.ndarray
    constant: np.ndarray
    temperature: float
    least: float

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        return _softmax((means + self.constant) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _spaced(text: Column) -> Column:
    """Lower case with a space at both ends, so that the first and last parts of
    words are known as such."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")).cast("binary")


def word_parts(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places where a part of a word begins and its bucket.
    A part may begin or end with the space beside its word."""
    letters = _LETTERS[data]
    inside = letters != 0x20
    for number, length in enumerate(PARTS):
        count = max(len(data) - length + 1, 0)
        code, whole = np.zeros(count, np.uint32), np.ones(count, bool)
        for k in range(length):
            code = code << np.uint32(8) | letters[k:k + count]
            if 0 < k < length - 1:
                whole &= inside[k:k + count]
        if length == 2:
            whole = inside[:count] | inside[1:1 + count]
        places = np.flatnonzero(whole)
        mixed = code[places] * np.uint32(2654435769)
        yield places, (mixed >> np.uint32(17)).astype(np.int64) + number * BUCKETS


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The buckets of each text of (lang, spaced text), and the share of each."""
    for batch in batches:
        buckets, shares = [], []
        for text in batch.column(1):
            all_parts = np.concatenate([b for _, b in word_parts(np.frombuffer(text.as_py(), np.uint8))])
            found, counts = np.unique(all_parts, return_counts=True)
            buckets.append(found.astype(np.int32))
            shares.append((counts / max(len(all_parts), 1)).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            names=["lang", "buckets", "shares"])


def _descend(texts: list[tuple[int, np.ndarray, np.ndarray]], languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Train by one text at a time; returns what each bucket adds to the score
    of each language, and the constant part."""
    draw = np.random.default_rng(0)
    vectors = draw.uniform(-1 / WIDTH, 1 / WIDTH, (len(PARTS) * BUCKETS, WIDTH)).astype(np.float32)
    layer, constant = np.zeros((languages, WIDTH), np.float32), np.zeros(languages, np.float32)
    passes = -(-STEPS // len(texts))
    order = np.concatenate([draw.permutation(len(texts)) for _ in range(passes)]).tolist()
    for step, i in enumerate(order):
        language, buckets, shares = texts[i]
        rate = np.float32(RATE * (1 - step / len(order)))
        mean = shares @ vectors[buckets]
        error = _softmax(layer @ mean + constant)
        error[language] -= 1
        back = error @ layer
        layer -= rate * np.outer(error, mean)
        constant -= rate * np.float32(0.1) * error
        vectors[buckets] -= rate * np.outer(shares, back)
    return vectors @ layer.T, constant


def train(docs: DataFrame, learn: Column, per_language: int = 800) -> LanguageModel | None:
    """Learn from the texts where ``learn`` is true and lang isn't null.

    Of each language about ``per_language`` texts are drawn by a hash of the row,
    all if there are fewer; only these reach Spark's driver, as bucket numbers.
    Texts are used whole. Returns None if there is nothing to learn from.
    """
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.get(F.from_json(F.lit("[]"), "array<double>"), F.lit(0))
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, per_language / count).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    table = known.where(drawn < share).select("lang", _spaced(F.col("text")).alias("text")).mapInArrow(
        _count_parts, "lang string, buckets array<int>, shares array<float>").toArrow()
    languages = sorted(counts)
    texts = [(languages.index(lang.as_py()), buckets.values.to_numpy(), shares.values.to_numpy())
             for lang, buckets, shares in zip(*(table[c] for c in ("lang", "buckets", "shares"))) if len(buckets)]
    return fit(texts, languages)


def fit(texts: list[tuple[int, np.ndarray, np.ndarray]], languages: list[str]) -> LanguageModel:
    """Train and calibrate on (language number, buckets, shares) of each text."""
    kept = [t for i, t in enumerate(texts) if i % CALIBRATE == CALIBRATE - 1]
    weights, constant = _descend([t for i, t in enumerate(texts) if i % CALIBRATE != CALIBRATE - 1], len(languages))
    if not kept:
        return LanguageModel(languages, weights, constant, 1.0, 0.0)
    scores = np.array([shares @ weights[buckets] for _, buckets, shares in kept]) + constant
    truth = np.array([t[0] for t in kept])
    rows = np.arange(len(kept))
    doubt = 1 / (len(kept) + 2)  # So that a few right answers don't make the model certain.

    def loss(temperature: float) -> float:
        logs = np.log(np.maximum(_softmax(scores / temperature), 1e-12))
        right = logs[rows, truth]
        return -((1 - doubt) * right + doubt * (logs.sum(axis=1) - right) / max(len(languages) - 1, 1)).mean()

    temperature = min(np.geomspace(0.05, 20, 60).tolist(), key=loss)
    sure = _softmax(scores / temperature)
    order = np.argsort(-sure.max(axis=1), kind="stable")
    right = np.cumsum(sure.argmax(axis=1)[order] == truth[order]) / (rows + 1)
    good = np.flatnonzero(right >= PRECISION)
    least = float(sure.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, weights, constant, temperature, 0.0 if len(good) and good[-1] == rows[-1] else least)


def _identify(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        columns = np.ascontiguousarray(model.weights.T.astype(np.float64))
        for batch in batches:
            data, begins = utf8_batch(batch.column(batch.num_columns - 1))
            sums, counts = np.zeros((len(columns), batch.num_rows)), np.zeros(batch.num_rows)
            for at in range(0, len(data), TILE):
                # Parts that begin in this tile may end in the next one.
                tile = data[at:at + TILE + max(PARTS) - 1]
                first = int(np.searchsorted(begins, at, "right")) - 1
                for (places, buckets), length in zip(word_parts(tile), PARTS):
                    end = int(np.searchsorted(places, TILE))
                    text = np.searchsorted(begins, places[:end] + at, "right") - 1 - first
                    own = slice(first, first + int(text[-1]) + 1 if end else first)
                    counts[own] += np.bincount(text)
                    for total, column in zip(sums, columns):
                        total[own] += np.bincount(text, column[buckets[:end]])
            chances = model.probabilities((sums / np.maximum(counts, 1)).T)
            best = chances.argmax(axis=1)
            score = chances[np.arange(len(best)), best]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([model.languages[i] for i in best], pa.string()), pa.array(score),
                 pa.array(score >= model.least)], names=[*batch.schema.names[:-1], "lang_pred", "score", "accepted"])

    return run


def identify(docs: DataFrame, model: LanguageModel | None, *keep: str) -> DataFrame:
    """Tell the language of each text; only the text is looked at.

    Returns the columns ``keep`` of docs, lang_pred (the most likely of the
    languages learned), score (its calibrated probability) and accepted: whether
    languages with such a score are right often enough. A null text, or one
    without a letter, gives ``und`` with score 0, not accepted; so does every text
    if there was nothing to learn from. Texts of any length are read whole.
    Repeated rows are handled one by one; an empty table gives no rows.
    """
    unknown = F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted")
    if model is None:
        return docs.select(*keep, *unknown)
    kept = docs.select(*keep)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = docs.select(*keep, lettered.alias("_lettered"), _spaced(F.col("text")).alias("_text")).mapInArrow(
        _identify(shared), f"{fields}, _lettered boolean, lang_pred string, score double, accepted boolean")
    sure = F.col("_lettered")
    return found.select(
        *keep, F.when(sure, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(sure, F.col("score")).otherwise(0.0).alias("score"), (sure & F.col("accepted")).alias("accepted"))
