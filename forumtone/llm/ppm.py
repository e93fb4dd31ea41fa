"""Score texts by prediction by partial matching (PPM) over bytes.

The training texts tell which bytes followed a context, and how often. A byte
is predicted from its longest context. If it never followed there, the model
escapes to a shorter context, where the bytes that the longer one has ruled
out no longer take a share. How likely an escape is, is estimated from the
counts: taking one occurrence away at a time tells how often the next byte
after such a context was new.

The contexts of a byte are the word up to it, if that is longer than ORDER
bytes with the space before it, then the last ORDER bytes and fewer. The last
bytes run on over word ends, so a word is more likely after the words it
usually follows.

Every context is kept, however rare. A window, the ORDER bytes before a byte
and the byte itself, is a row of a table that is spread over the tasks by the
last bytes of the context; only contexts of up to SHORT bytes, whose number the
alphabet bounds, are known to all tasks. Texts look up frequent windows and
words in each task and join the others, with the same result.

On top of that the model adapts to each text: its words so far are the first
context, and a word is predicted partly by them, partly by the trained ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.llm.common import stage

#: The text's end, counted as a word. No word holds white space, so it is free.
END = b"\n"
#: Bytes of the longest context that runs over word ends, and of the longest
#: one that all tasks know.
ORDER, SHORT = 5, 2
#: The bits of a window that hold a context of SHORT bytes and the next byte.
_SHORT_BITS = ((1 << 8 * SHORT) - 1) << 8 * (ORDER - SHORT + 1) | 255
#: What stands before a text: the end of another one.
LEAD = END * (ORDER - 1) + b" "
#: The most frequent words and windows, so many at most, are looked up in each
#: task, the others by a join.
COMMON, COMMON_WINDOWS = 1 << 18, 1 << 19
#: Share of the next word that a text's own words take in the end, and after how
#: many words they take half of it.
OWN_SHARE, OWN_HALF = 0.25, 50
#: Distinct words or windows that a task counts before it passes the counts on,
#: and bytes that it counts at a time.
HELD_WORDS, HELD_WINDOWS, BLOCK = 400_000, 2_000_000, 1 << 22
#: Rows that are predicted at a time, if no context has more.
GROUPED = 1 << 19


def _tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def windows_of(text: bytes) -> np.ndarray:
    """A number for each byte from the one at ORDER on: the ORDER bytes before
    it, the last one first, then the byte itself."""
    data = np.frombuffer(text, np.uint8)
    count = max(len(data) - ORDER, 0)
    codes = np.zeros(count, np.int64)
    for at in (*range(ORDER - 1, -1, -1), ORDER):
        codes <<= 8
        codes |= data[at:at + count]
    return codes


def _sort_of(total: Column, distinct: Column) -> list[Column]:
    """Contexts that were seen about as often, with about as many next bytes,
    share an escape estimate."""
    return [F.when(total > 3, F.length(F.bin(total))).otherwise(total - 4).cast("int").alias("total"),
            F.least(distinct, F.lit(12)).cast("int").alias("distinct")]


def count_escapes(windows: DataFrame) -> np.ndarray:
    """Take each occurrence away in turn and note if its byte is then new.
    Returns how many were new, and all, by sort of context."""
    contexts = windows.where("learned > 0").groupBy(F.shiftright("window", 8)).agg(
        F.sum("learned").alias("t"), F.count("*").alias("d"), F.count_if(F.col("learned") == 1).alias("single"))
    t, d, single = F.col("t"), F.col("d"), F.col("single")
    cases = contexts.where("t > 1").select(F.inline(F.array(
        F.struct(*_sort_of(t - 1, d - 1), single.alias("new"), single.alias("seen")),
        F.struct(*_sort_of(t - 1, d), F.lit(0).cast("long").alias("new"), (t - single).alias("seen")))))
    escapes = np.zeros((2, 70, 13))
    for row in cases.groupBy("total", "distinct").agg(F.sum("new").alias("new"), F.sum("seen").alias("seen")).collect():
        escapes[:, row["total"], row["distinct"]] = row["new"], row["seen"]
    return escapes


def blend(contexts: np.ndarray, following: np.ndarray, counts: np.ndarray, lower: np.ndarray,
          escapes: np.ndarray) -> np.ndarray:
    """Probability of the byte that follows each context. All rows of a context
    must be there; ``lower`` is the probability by the next shorter one."""
    _, contexts = np.unique(contexts, return_inverse=True)
    nodes, first, node = np.unique(contexts << 8 | following, return_index=True, return_inverse=True)
    context, lower = nodes >> 8, lower[first]
    n = np.bincount(node, counts)
    total, distinct = np.bincount(context, n), np.bincount(context, n > 0)
    taken = np.bincount(context, np.where(n > 0, lower, 0))
    often = np.maximum(total, 1)
    sort = np.where(often > 3, np.frexp(often)[1], often - 4).astype(int), np.minimum(distinct, 12).astype(int)
    new = (escapes[0][sort] + distinct / often) / (escapes[1][sort] + 1 + distinct / often)
    new[distinct == 256] = 0
    seen = (1 - new[context]) * n / often[context]
    unseen = new[context] * lower / np.maximum(1 - taken[context], lower)
    return np.where(total[context] == 0, lower, np.where(n > 0, seen, unseen))[node]


def predict(windows: np.ndarray, counts: np.ndarray, lower: np.ndarray, orders: range,
            escapes: np.ndarray) -> np.ndarray:
    """Probability of each window's last byte by contexts of these lengths."""
    for order in orders:
        lower = blend(windows >> 8 * (ORDER - order + 1), windows & 255, counts, lower, escapes)
    return lower


def _common_from(counts: DataFrame, most: int) -> int:
    """The count from which on at most ``most`` rows are common. Counts are looked
    at in eight steps for each doubling."""
    seen = F.col("learned") + F.col("other")
    steps = counts.groupBy(F.floor(8 * F.log2(seen)).alias("step")).agg(
        F.min(seen).alias("least"), F.count("*").alias("rows")).orderBy(F.desc("step")).collect()
    least = 1 << 62
    for step in steps:
        most -= step["rows"]
        if most < 0:
            break
        least = step["least"]
    return least


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each batch of (learn, text), counted over the task. A word of
    other texts comes with 0 in ``learned``."""
    learned, other = Counter(), Counter()

    def passed() -> pa.RecordBatch:
        words = list(learned.keys() | other.keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array([learned[w] for w in words], pa.int64()),
             pa.array([other[w] for w in words], pa.int64())], names=["word", "learned", "other"])

    for batch in batches:
        for learn, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            (learned if learn else other).update(_tokens(text))
            if len(learned) + len(other) > HELD_WORDS:
                yield passed()
                learned.clear()
                other.clear()
    yield passed()


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of each batch of (learn, text), counted over the task."""
    names, none = ["window", "learned", "other"], np.zeros(0, np.int64)
    held, fresh, size = (none, none, none), {True: [], False: []}, 0

    def merged() -> tuple[np.ndarray, ...]:
        parts = [held]
        for learn, texts in fresh.items():
            codes, counts = np.unique(np.concatenate([none, *texts]), return_counts=True)
            parts.append((codes, counts, 0 * counts) if learn else (codes, 0 * counts, counts))
            texts.clear()
        codes, learned, other = map(np.concatenate, zip(*parts))
        codes, at = np.unique(codes, return_inverse=True)
        return codes, *(np.bincount(at, c, len(codes)).astype(np.int64) for c in (learned, other))

    for batch in batches:
        for learn, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            fresh[learn].append(windows_of(LEAD + b" ".join(_tokens(text)) + b" "))
            size += len(fresh[learn][-1])
            if size > BLOCK:
                held, size = merged(), 0
                if len(held[0]) > HELD_WINDOWS:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held)], names=names)
                    held = none, none, none
    yield pa.RecordBatch.from_arrays([*map(pa.array, merged())], names=names)


def _whole_groups(batches: Iterator[pa.RecordBatch], shift: int) -> Iterator[list[np.ndarray]]:
    """The columns of many rows at a time. Rows are sorted by the first column;
    those where it is the same without its last ``shift`` bits stay together."""
    held, size, enough = [], 0, GROUPED
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            size += batch.num_rows
            if size < enough:
                continue
        if size:
            columns = [np.concatenate(c) for c in zip(*held)]
            keys = columns[0] >> shift
            end = size if batch is None else int(np.searchsorted(keys, keys[-1]))
            if end:
                yield [c[:end] for c in columns]
            held, size = [[c[end:] for c in columns]], size - end
            enough = max(GROUPED, 2 * size)


def _predict_windows(shared) -> Callable:
    """Adds each window's probability to (window, learned, other)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, lower, escapes = shared.value
        for columns in _whole_groups(batches, 8 * (ORDER - SHORT)):
            windows, learned, _ = columns
            known = lower[np.searchsorted(short, windows & _SHORT_BITS)]
            p = predict(windows, learned, known, range(SHORT + 1, ORDER + 1), escapes)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(p)], names=["window", "learned", "other", "p"])

    return run


def score_windows(spark: SparkSession, texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The windows of (learn, text) with their counts and probability ``p``,
    and the escape counts."""
    windows = stage(
        spark,
        texts.mapInArrow(_count_windows, "window long, learned long, other long")
        .groupBy("window").agg(F.sum("learned").alias("learned"), F.sum("other").alias("other")),
        "ppm-windows",
    )
    escapes = count_escapes(windows)
    short = windows.groupBy(F.col("window").bitwiseAND(F.lit(_SHORT_BITS)).alias("window")).agg(
        F.sum("learned").alias("learned")).orderBy("window").toArrow()
    codes, counts = (short[c].to_numpy() for c in ("window", "learned"))
    lower = predict(codes, counts, np.full(len(codes), 1 / 256), range(SHORT + 1), escapes)
    shared = spark.sparkContext.broadcast((codes, lower, escapes))
    context = F.shiftright("window", 8 * (ORDER - SHORT))
    scored = windows.repartition(context).sortWithinPartitions("window").mapInArrow(
        _predict_windows(shared), "window long, learned long, other long, p double")
    return stage(spark, scored, "ppm-scored-windows"), escapes


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (code, word, learned) the bytes after more than ORDER bytes of the
    word and its space: what the word begins with up to there, as a running
    hash, so very long words stay cheap, and the byte's window."""
    for batch in batches:
        beginnings, lengths, windows = [], [], [np.zeros(0, np.int64)]
        codes, words, learned = (c.to_pylist() for c in batch.columns)
        for word in words:
            beginning = int.from_bytes(word[:ORDER])
            for byte in (word + b" ")[ORDER:]:
                beginnings.append(beginning)
                beginning = hash((beginning, byte))
            windows.append(windows_of(word + b" "))
            lengths.append(len(windows[-1]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(beginnings, pa.int64()), pa.array(np.repeat(np.array(codes, np.int64), lengths)),
             pa.array(np.repeat(np.array(learned, np.int64), lengths)), pa.array(np.concatenate(windows))],
            names=["beginning", "code", "learned", "window"])


def _predict_endings(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for beginnings, codes, learned, windows, lower in _whole_groups(batches, 0):
            p = blend(beginnings, windows & 255, learned, lower, shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(np.log10(p))], names=["code", "score"])

    return run


def score_endings(spark: SparkSession, words: DataFrame, windows: DataFrame, escapes: np.ndarray) -> DataFrame:
    """Adds to words ``score``: the log10 probability of their bytes, and of the
    space after them, from the one on that has a longer context in the word
    than ORDER bytes."""
    words = words.withColumn("code", F.xxhash64("word"))
    endings = (
        words.where(F.length("word") >= ORDER).select("code", "word", "learned")
        .mapInArrow(_spell, "beginning long, code long, learned long, window long")
        .join(windows.select("window", "p"), "window")
        .select("beginning", "code", "learned", "window", "p")
        .repartition("beginning").sortWithinPartitions("beginning")
        .mapInArrow(_predict_endings(spark.sparkContext.broadcast(escapes)), "code long, score double")
        .groupBy("code").agg(F.sum("score").alias("score"))
    )
    return words.join(endings, "code", "left").drop("code").fillna(0.0, ["score"])


PARTS = ("doc_id long, part long, word binary, window long, n long, known long, base double, "
         "score double, trained double, own double")


def _score_documents(shared) -> Callable:
    """For each document the sums that need only common words and windows, and
    a row for each other word and window. A word that comes again is predicted
    by the text too. If something of it is missing, it is a ``part`` of its own,
    with the shares of the trained contexts and of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, keys, scores = shared.value
        part = TaskContext.get().partitionId() << 40
        names, kinds = zip(*(f.split() for f in PARTS.split(", ")))
        kinds = [{"long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}[k] for k in kinds]
        missing_word = (np.nan,) * 3

        def passed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(kinds), kinds)], names=names)

        rows = []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens, index = _tokens(text), {}
                ids = np.array([index.setdefault(t, len(index)) for t in tokens])
                words, times, at = list(index), np.bincount(ids), np.arange(len(ids))
                facts = np.array([common.get(w, missing_word) for w in words])
                order = np.argsort(ids, kind="stable")
                before = np.empty(len(ids), np.int64)
                before[order] = at - np.repeat(np.cumsum(times) - times, times)
                # The first ORDER bytes of each word depend on the words before it.
                lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
                heads = np.minimum(lengths, ORDER)
                owner = np.repeat(at, heads)
                place = np.arange(len(owner)) + np.repeat(np.cumsum(lengths - heads) - (lengths - heads), heads)
                windows = windows_of(LEAD + b" ".join(tokens) + b" ")[place]
                found = np.minimum(np.searchsorted(keys, windows), len(keys) - 1)
                absent = keys[found] != windows
                score = np.bincount(owner, np.where(absent, 0, scores[found])) + np.nan_to_num(facts[ids, 2])
                own = OWN_SHARE * at / (at + OWN_HALF)
                trained, own = 1 - own, own * before / np.maximum(at, 1)
                lacks = np.isnan(facts[ids, 2])
                lacks[owner[absent]] = True
                later = lacks & (before > 0)
                mixed = np.where(before > 0, np.log10(trained * 10 ** score + np.maximum(own, 1e-300)),
                                 np.log10(trained) + score)
                rows.append((doc, None, None, None, len(tokens), int(np.nansum(times * facts[:, 0])),
                             float(np.nansum(times * facts[:, 1])), float(mixed[~later].sum()), None, None))
                for i in np.flatnonzero(np.isnan(facts[:, 0])).tolist():
                    rows.append((doc, None, words[i], None, int(times[i]), None, None, None, None, None))
                parts = {}
                for i in np.flatnonzero(later).tolist():
                    part += 1
                    parts[i] = part
                    rows.append((doc, part, None, None, 0, 0, 0.0, float(score[i]), float(trained[i]), float(own[i])))
                    if tokens[i] not in common:
                        rows.append((doc, part, tokens[i], None, 0, None, None, None, None, None))
                for i, window in zip(owner[absent].tolist(), windows[absent].tolist()):
                    rows.append((doc, parts.get(i), None, window, 0, None, None, None, None, None))
                if len(rows) > 50_000:
                    yield passed()
                    rows = []
        yield passed()

    return run


def score_documents(spark: SparkSession, docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text with a model of the texts where ``learn`` is true.

    docs: doc_id and text; other columns are ignored. Tokens are words (runs
    without ASCII white space, A-Z in lower case) and one end for each text.
    Returns doc_id, n_tokens, n_known (tokens that the training texts have),
    train_tokens, base_score (log10 probability by word counts with one added
    to each) and score (log10 probability by PPM). A null text counts as
    empty. Rows with the same doc_id are scored as parts of one document, a
    null doc_id included. If no text is learned from, every byte is equally
    likely. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(learn, F.lit(False)).alias("learn"), F.col("doc_id").cast("long"),
                        F.col("text").cast("binary"))
    words = stage(
        spark,
        texts.select("learn", "text")
        .mapInArrow(_count_words, "word binary, learned long, other long")
        .groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("other").alias("other")),
        "ppm-words",
    )
    count = F.col("learned") + F.col("other")
    total, distinct = words.agg(
        F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    windows, escapes = score_windows(spark, texts.select("learn", "text"))
    scored = stage(
        spark,
        score_endings(spark, words, windows, escapes)
        .select("word", (F.col("learned") > 0).cast("int").alias("known"),
                F.log10(F.col("learned") + 1).alias("base"), "score",
                (count >= _common_from(words, COMMON)).alias("common")),
        "ppm-scored-words",
    )
    is_common = count >= _common_from(windows, COMMON_WINDOWS)
    frequent = windows.where(is_common).select("window", F.log10("p").alias("score")).orderBy("window").toArrow()
    common = spark.sparkContext.broadcast((
        {bytes(r.word): (r.known, r.base, r.score) for r in scored.where("common").toLocalIterator()},
        np.concatenate([[-1], frequent["window"].to_numpy()]).astype(np.int64),
        np.concatenate([[0.0], frequent["score"].to_numpy()])))
    parts = stage(spark, texts.select("doc_id", "text").mapInArrow(_score_documents(common), PARTS), "ppm-documents")
    none = {"trained": F.lit(None).cast("double"), "own": F.lit(None).cast("double")}
    rare_words = (
        parts.where("word is not null").select("doc_id", "part", "word", "n")
        .join(scored.where("not common").select("word", "known", "base", "score"), "word")
        .select("doc_id", "part", F.lit(0).cast("long").alias("n"), (F.col("n") * F.col("known")).alias("known"),
                (F.col("n") * F.col("base")).alias("base"), "score").withColumns(none)
    )
    rare_windows = (
        parts.where("window is not null").select("doc_id", "part", "window")
        .join(windows.where(~is_common).select("window", F.log10("p").alias("score")), "window")
        .select("doc_id", "part", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("known"),
                F.lit(0.0).alias("base"), "score").withColumns(none)
    )
    sums = [F.sum(c).alias(c) for c in ("n", "known", "base", "score")]
    mixed = F.log10(F.col("trained") * F.pow(F.lit(10.0), "score") + F.col("own"))
    share = log10(total + distinct + 1)
    return (
        parts.where("word is null and window is null").drop("word", "window")
        .unionByName(rare_words).unionByName(rare_windows)
        .groupBy("doc_id", "part").agg(*sums, F.max("trained").alias("trained"), F.max("own").alias("own"))
        .withColumn("score", F.when(F.col("part").isNull(), F.col("score")).otherwise(mixed))
        .groupBy("doc_id").agg(*sums)
        .select("doc_id", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"),
                F.lit(total).cast("long").alias("train_tokens"),
                (F.col("base") - F.col("n") * share).alias("base_score"), "score")
    )
