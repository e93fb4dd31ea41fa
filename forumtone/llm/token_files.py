"""Token-id files compressed by a grammar (Re-Pair), readable at any document.

A file row is a shard: the ids of consecutive documents in doc_id order.
Frequent neighbouring ids are replaced by a new symbol, again and again. The
shard keeps the rules (left and right symbol), the length each rule expands
to, the remaining symbols, and for each document where its symbols begin. No
rule crosses the end of a document, so any one can be decoded alone.

| column | content |
| --- | --- |
| first_id, shard | smallest doc_id in the shard, and its number within the writing task |
| n_tokens | ids in the shard |
| doc_ids | 64-bit doc_id of each document |
| no_id | one byte per document, 1 where the doc_id is null |
| doc_symbols | 64-bit count of symbols of each document |
| left, right, expands | 32-bit symbols and expanded length of each rule |
| symbols | the shard as 16-bit symbols, or 32-bit if a symbol needs it |
| width | bytes of a symbol, 2 or 4 |

All integers are little-endian. Symbols below ``base`` are token ids; symbol
``base + r`` stands for rule r.
"""

from __future__ import annotations

import heapq
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumtone.llm.token_ids import chunk_ids

SCHEMA = ("first_id long, shard int, n_tokens long, doc_ids binary, no_id binary, "
          "doc_symbols binary, base long, left binary, right binary, expands binary, "
          "symbols binary, width int")
#: Ids after which a shard is closed; it may exceed this by one document.
SHARD_IDS = 1 << 21
#: Pairs that occur so often are replaced.
LEAST = 16


def _groups(codes: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(code, its places in order) of the codes that occur LEAST times or more."""
    if len(codes) < LEAST:
        return
    order = codes.argsort(kind="stable")
    codes = codes[order]
    begins = codes[:1 - LEAST]
    often = begins[begins == codes[LEAST - 1:]]
    if len(often):
        often = often[np.append(True, often[1:] != often[:-1])]
        starts, stops = codes.searchsorted(often), codes.searchsorted(often, "right")
        for code, start, stop in zip(often.tolist(), starts.tolist(), stops.tolist()):
            yield code, places[order[start:stop]]


def compress(ids: np.ndarray, ends: np.ndarray, base: int):
    """Grammar of an id array, in which no pair occurs LEAST times any more;
    ``ends`` marks the last id of each document.
    Returns symbols, ends, and left, right and expanded length of each rule.

    The most frequent pair is replaced first. All places of a pair arise at
    once, when the newer of its symbols does, and can only become fewer. So
    pairs are counted where symbols have changed, never over the whole shard,
    and a pair that is rare at first is forgotten.
    """
    none = len(ids)  # stands for the neighbour beyond either end of a document
    symbols = np.append(ids, 0).astype(np.int64)
    after, before = np.arange(1, none + 2, dtype=np.int32), np.arange(-1, none, dtype=np.int32)
    last = np.flatnonzero(ends)
    before[last + 1], after[last], before[0] = none, none, none
    size, lefts, rights = [1] * base, [], []

    inner = np.flatnonzero(~ends)
    codes = symbols[inner] << 32 | symbols[inner + 1]
    # A pair is at most as frequent as its slot, so rare slots need no sorting.
    slot = (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int32)
    often = np.bincount(slot, minlength=1 << 20)[slot] >= LEAST
    waiting = [(-len(places), code, places) for code, places in _groups(codes[often], inner[often])]
    heapq.heapify(waiting)
    while waiting:
        count, code, at = heapq.heappop(waiting)
        a, b = code >> 32, code & 0xFFFFFFFF
        following = after[at]
        alive = at = at[(symbols[at] == a) & (symbols[following] == b) & (following != none)]
        if len(at) < LEAST:
            continue
        if a == b:  # such pairs overlap in a run of the symbol: every other one counts
            number = np.arange(len(at))
            begin = np.maximum.accumulate(np.where(before[at] != np.roll(at, 1), number, 0))
            at = at[(number - begin) % 2 == 0]
        if waiting and len(at) < -waiting[0][0]:
            heapq.heappush(waiting, (-len(at), code, alive))
            continue
        rule = base + len(lefts)
        lefts.append(a)
        rights.append(b)
        size.append(size[a] + size[b])
        gone = after[at]
        following = after[gone]
        symbols[at], symbols[gone] = rule, -1
        after[at] = following
        inside = following != none
        before[following[inside]] = at[inside]
        previous = before[at]
        previous = previous[previous != none]
        previous = previous[symbols[previous] != rule]  # those pairs are among the next
        for codes, places in ((symbols[previous] << 32 | rule, previous),
                              (rule << 32 | symbols[following[inside]], at[inside])):
            for code, found in _groups(codes, places):
                heapq.heappush(waiting, (-len(found), code, found))
    kept = np.flatnonzero(symbols[:none] >= 0)
    return (symbols[kept].astype(np.uint32), after[kept] == none, np.array(lefts, np.uint32),
            np.array(rights, np.uint32), np.array(size[base:], np.int64))


def expand(symbols: np.ndarray, left, right, expands, base: int) -> np.ndarray:
    """The ids that symbols stand for. ``expands`` says where each begins."""
    size = np.concatenate([np.ones(base, np.int64), expands])
    table = np.empty(int(expands.sum()) + base, np.uint32)
    table[:base] = np.arange(base)
    start = np.concatenate([[0], np.cumsum(size)[:-1]])
    for r in range(len(left)):
        at, a, b = start[base + r], left[r], right[r]
        table[at:at + size[a]] = table[start[a]:start[a] + size[a]]
        table[at + size[a]:at + size[a] + size[b]] = table[start[b]:start[b] + size[b]]
    lengths = size[symbols]
    where = np.repeat(start[symbols] - np.cumsum(lengths) + lengths, lengths)
    return table[where + np.arange(len(where))]


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, base: int = 50_257, end_id: int = 2,
    shard_ids: int = SHARD_IDS,
) -> None:
    """Encode every text, append ``end_id`` and write shards in doc_id order.

    docs: doc_id and text; other columns are ignored. A null text counts as
    empty. Repeated rows are all written; rows with a null doc_id come first.
    An empty table writes no shard. Spark's commit makes the files appear
    whole or not at all, so a lost executor leaves no partial shard.
    """

    def shard(number: int, rows: list[tuple[int | None, bytes]]) -> dict:
        lengths = np.array([len(ids) // 4 for _, ids in rows])
        ends = np.zeros(int(lengths.sum()), bool)
        ends[np.cumsum(lengths) - 1] = True
        ids = np.frombuffer(b"".join(ids for _, ids in rows), "<u4")
        symbols, ends, left, right, expands = compress(ids, ends, base)
        width = 2 if base + len(left) <= 1 << 16 else 4
        return {
            "first_id": min((d for d, _ in rows if d is not None), default=None),
            "shard": number, "n_tokens": len(ids),
            "doc_ids": np.array([d or 0 for d, _ in rows], "<i8").tobytes(),
            "no_id": bytes(d is None for d, _ in rows),
            "doc_symbols": np.diff(np.flatnonzero(ends), prepend=-1).astype("<i8").tobytes(),
            "base": base, "left": left.astype("<u4").tobytes(),
            "right": right.astype("<u4").tobytes(), "expands": expands.astype("<u4").tobytes(),
            "symbols": symbols.astype(f"<u{width}").tobytes(), "width": width,
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, end = chunk_ids(vocabulary), struct.pack("<I", end_id)
        rows, held, number = [], 0, 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows.append((doc, memo.encode(text) + end))
                held += len(rows[-1][1]) // 4
                if held >= shard_ids:
                    yield _batch([shard(number, rows)])
                    rows, held, number = [], 0, number + 1
        if rows:
            yield _batch([shard(number, rows)])

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, SCHEMA).write.parquet(path))


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in SCHEMA.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds[k]) for n, k in fields]))


def read_shard(row: dict) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of each document of a shard."""
    symbols = np.frombuffer(row["symbols"], f"<u{row['width']}")
    rules = [np.frombuffer(row[n], "<u4").astype(np.int64) for n in ("left", "right", "expands")]
    ids = expand(symbols, *rules, row["base"]).astype("<u4")
    sizes = np.concatenate([np.ones(row["base"], np.int64), rules[2]])[symbols]
    last = np.cumsum(np.frombuffer(row["doc_symbols"], "<i8"))
    stops = np.cumsum(sizes)[last - 1].tolist()
    docs = np.frombuffer(row["doc_ids"], "<i8").tolist()
    for doc, missing, start, stop in zip(docs, row["no_id"], [0, *stops], stops):
        yield None if missing else doc, ids[start:stop]


def read_document(row: dict, number: int) -> np.ndarray:
    """The ids of one document of a shard, by its place there from 0. Only its
    own symbols are expanded."""
    counts = np.frombuffer(row["doc_symbols"], "<i8")
    stop = int(counts[:number + 1].sum())
    symbols = np.frombuffer(row["symbols"], f"<u{row['width']}")[stop - int(counts[number]):stop].astype(np.int64)
    left, right = (np.frombuffer(row[n], "<u4") for n in ("left", "right"))
    while len(at := np.flatnonzero(symbols >= row["base"])):
        rules = symbols[at] - row["base"]
        symbols[at] = left[rules]
        symbols = np.insert(symbols, at + 1, right[rules])
    return symbols.astype("<u4")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents
    before it), n_tokens, and ids_crc32 over its decoded 32-bit ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                out, at = [], 0
                for doc, ids in read_shard(row):
                    out.append((row["first_id"], row["shard"], doc, at, len(ids), zlib.crc32(ids.tobytes())))
                    at += len(ids)
                names = ["first_id", "shard", "doc_id", "place", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    shards = spark.read.parquet(path)
    # One small row per shard, so the running total over all shards stays light.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "shard").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = shards.select(
        F.col("first_id").alias("f"), F.col("shard").cast("long").alias("s"),
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    rows = shards.mapInArrow(
        run, "first_id long, shard long, doc_id long, place long, n_tokens long, ids_crc32 long")
    return rows.join(starts, F.col("first_id").eqNullSafe(F.col("f")) & (F.col("shard") == F.col("s"))
                     ).select("doc_id", (F.col("before") + F.col("place")).alias("start"),
                              "n_tokens", "ids_crc32")
