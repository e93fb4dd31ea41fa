"""Find and collapse periodic runs: stretches of text that repeat themselves.

A run is a stretch of words with a smallest period, repeated three times or
more, that can't be made longer. Generated or broken pages are full of them.

Texts are compared as numbers, one for each distinct word. If a run has a
period between b and 2b, some block of b words, of those that begin at
multiples of b, comes again one period later. So for b = 8, 16, 32 and so on,
each block is compared with all places of the 2b words that follow, by the sum
of squared differences: it is zero where the block stands again. The sums for
all places come from one convolution, computed in whole numbers by a number
theoretic transform. Each match is then checked and extended word by word to
the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sums are taken modulo this prime, which has roots of unity for transforms of
#: up to MOST numbers. Matches that aren't real are found when they are checked.
PRIME, ROOT, MOST = 65537, 3, 1 << 16
#: Words of the shortest block, and of the shortest run.
BLOCK, SHORTEST = 8, 24
#: A run holds its period so many times at least.
TIMES = 3
#: Numbers that are transformed at a time, and words that are searched at a time,
#: unless one text has more.
TILE, CHUNK = 1 << 15, 1 << 18

RESULT = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
          "collapsed binary")


def _powers(root: int, count: int) -> np.ndarray:
    out = np.ones(1, np.int64)
    while len(out) < count:
        out = np.concatenate([out, out * pow(root, len(out), PRIME) % PRIME])
    return out[:count, None]


class Transform:
    """The number theoretic transform of columns of ``size`` numbers, in place.
    The results come in bit-reversed order, which the inverse expects."""

    def __init__(self, size: int):
        root = pow(ROOT, (PRIME - 1) // size, PRIME)
        halves = [size >> k for k in range(1, size.bit_length())]
        self.levels = [(h, _powers(pow(root, size // (2 * h), PRIME), h),
                        _powers(pow(root, -size // (2 * h), PRIME), h)) for h in halves]
        self.scale = pow(size, -1, PRIME)
        # Where the result for the negative of each frequency stands.
        self.negative = np.concatenate([[0], *(np.arange(2 * h, h, -1) - 1 for h in halves[::-1])])

    def forward(self, x: np.ndarray) -> np.ndarray:
        for half, powers, _ in self.levels:
            pairs = x.reshape(-1, 2, half, x.shape[1])
            low, high = pairs[:, 0], pairs[:, 1]
            less = low - high
            low += high
            np.multiply(less, powers, out=high)
            high %= PRIME
        x %= PRIME
        return x

    def inverse(self, x: np.ndarray) -> np.ndarray:
        for half, _, powers in reversed(self.levels):
            pairs = x.reshape(-1, 2, half, x.shape[1])
            low, high = pairs[:, 0], pairs[:, 1]
            high *= powers
            high %= PRIME
            less = low - high
            low += high
            high[:] = less
        return x


def find_matches(words: np.ndarray, block: int, ahead: int, transform: Transform) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of words seem to come again ``ahead`` blocks later or up to
    one block more: the places of the blocks and the distances."""
    count = len(words) // block - ahead
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    values = np.concatenate([words % PRIME, np.zeros(2 * block, np.int64)])
    squares = np.concatenate([[0], np.cumsum(values * values)])
    windows = np.lib.stride_tricks.sliding_window_view(values, 2 * block)[::block]
    sums = np.lib.stride_tricks.sliding_window_view(squares[block:] - squares[:-block], block)[::block]
    places, distances = [], []
    step = max(TILE // (2 * block), 1)
    for at in range(0, count, step):
        size = min(step, count - at)
        blocks = np.zeros((2 * block, size), np.int64)
        blocks[:block] = windows[at:at + size, :block].T
        following = windows[at + ahead:at + ahead + size].T.copy()
        product = transform.forward(blocks)[transform.negative]
        product *= transform.forward(following)
        product %= PRIME
        product = transform.inverse(product)[:block]
        product *= -2 * transform.scale
        product += sums[at + ahead:at + ahead + size].T
        product += sums[at:at + size, 0]
        product %= PRIME
        shift, which = np.nonzero(product == 0)
        places.append((at + which) * block)
        distances.append(shift + ahead * block)
    places, distances = np.concatenate(places), np.concatenate(distances)
    real = (distances > 0) & (places + distances + block <= len(words))
    return places[real], distances[real]


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many numbers two arrays have in common before they differ."""
    done, size, most = 0, 64, min(len(a), len(b))
    while done < most:
        differ = a[done:min(done + size, most)] != b[done:min(done + size, most)]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + len(differ), 2 * size
    return most


def find_runs(words: np.ndarray, longest: list[int]) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) of texts that follow each other, the
    longest first. ``longest`` has their lengths; no two texts share a number."""
    found: dict[tuple[int, int], int] = {}
    ends, block = np.cumsum(longest), BLOCK
    lengths = -np.array(longest)
    while True:
        # Only texts with room for three periods of this scale are searched.
        texts = int(np.searchsorted(lengths, -(SHORTEST if block == BLOCK else TIMES * block), "right"))
        if not texts:
            return sorted((start, end - start, period) for (start, end), period in found.items())
        part, transform = words[:ends[texts - 1]], Transform(2 * block)
        known = np.array(sorted(found), np.int64).reshape(-1, 2)
        reach = np.maximum.accumulate(np.append(0, known[:, 1]))
        last = 2 * block == MOST
        for ahead in range(block > BLOCK, longest[0] // (TIMES * block) + 1 if last else 2):
            places, distances = find_matches(part, block, ahead, transform)
            # Within a run of a shorter period, a match tells nothing new.
            new = reach[np.searchsorted(known[:, 0], places, "right")] < places + distances + block
            order = np.lexsort((places[new], distances[new]))
            checked = (0, 0)
            for distance, place in zip(distances[new][order].tolist(), places[new][order].tolist()):
                if checked[0] == distance and place < checked[1]:
                    continue
                right = _common(part[place:], part[place + distance:])
                if right < block:
                    continue
                left = _common(part[:place][::-1], part[distance:place + distance][::-1])
                start, end = place - left, place + right + distance
                checked = distance, place + right
                if end - start >= max(SHORTEST, TIMES * distance):
                    found[start, end] = min(distance, found.get((start, end), distance))
        if last:
            return sorted((start, end - start, period) for (start, end), period in found.items())
        block *= 2


def _search(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start and then period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    numbers, taken = [], 0
    for i in order:
        index: dict[bytes, int] = {}
        numbers.append(np.fromiter((index.setdefault(w, len(index)) for w in texts[i]), np.int64, len(texts[i])) + taken)
        taken += len(index)
    lengths = [len(texts[i]) for i in order]
    begins = np.cumsum([0, *lengths])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(np.concatenate(numbers), lengths) if taken else ():
        at = int(np.searchsorted(begins, start, "right")) - 1
        runs[order[at]].append((start - int(begins[at]), length, period))
    return runs


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that repeat a run's first period."""
    if runs:
        repeats = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            repeats[start + period] += 1
            repeats[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0).tolist()]
    return b" ".join(words)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = "start", "length", "period"
    kinds = pa.int64(), pa.int64(), pa.list_(pa.struct([(f, pa.int64()) for f in fields])), pa.binary()

    def described(rows: list[tuple]) -> pa.RecordBatch:
        ids, texts = zip(*rows)
        runs = _search(texts)
        named = [[dict(zip(fields, r)) for r in found] for found in runs]
        columns = ids, list(map(len, texts)), named, list(map(_collapse, texts, runs))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "n_words", "runs", "collapsed"])

    for batch in batches:
        rows, size = [], 0
        for doc, text in zip(batch.column(0), batch.column(1)):
            rows.append((doc.as_py(), (text.as_py() or b"").split()))
            size += len(rows[-1][1])
            if size > CHUNK:
                yield described(rows)
                rows, size = [], 0
        if rows:
            yield described(rows)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of each text, and collapse them.

    docs: doc_id and text; other columns are ignored. Words are separated by
    ASCII white space. Returns, for each row, doc_id, n_words, runs (start in
    words from 0, length and smallest period, by start and then period) and
    collapsed: the words, one space between them, without those that some run
    holds after its first period. Runs have at least 24 words and three periods.
    A null text counts as empty and has no words. Texts of any length are
    searched whole, for periods up to a third of their length. Repeated rows are
    handled one by one; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(_find, RESULT).withColumn("collapsed", F.col("collapsed").cast("string"))


def strongest(runs: Column) -> Column:
    """The run that holds its period most often, the first of equals; null if
    there is none."""
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda a, b: F.when(more(a, b), b).otherwise(a))


def run_list(runs: Column) -> Column:
    """The runs as text: a line with start, length and period for each."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return F.array_join(F.transform(runs, line), "")
