"""Near-duplicate groups by SimHash, found by an exact tiled comparison.

Every document gets a 64-bit fingerprint of its word shingles. Distinct
fingerprints are laid out in tiles by the population counts of their four
16-bit quarters. Two fingerprints that differ in at most r bits have quarter
counts that differ by at most r in total, so only tiles that close are
compared, each pair by exclusive-or and a bit count over numpy blocks. No
link is missed, and a group of equal fingerprints is compared as one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.llm.common import stage
from forumtone.llm.components import connected_components

#: Fingerprints of a tile that one task holds at a time; fuller tiles are cut.
CHUNK = 1 << 15
#: Cells of the comparison matrix that are held at once.
BLOCK_CELLS = 1 << 22


def simhash(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of a text: a bit is set if it is set in more than half of
    the shingle hashes. Repeats count; A-Z are lower-cased. A text with fewer
    words than a shingle is one shingle; a text without words gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    windows = zip(*(words[i:] for i in range(shingle)))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(w), seed) for w in windows), np.uint64,
                         len(words) - shingle + 1)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 255):  # 255 bits fit a byte-wide sum
        bits = np.unpackbits(hashes[part:part + 255].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits): the fingerprint of each document as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"]
            )

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return source.mapInArrow(run, "doc_id long, bits long")


def _quarters(bits: Column) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(bits, 16 * i).bitwiseAND(F.lit(0xFFFF)))
            for i in range(4)]


def _tile(quarters: list[Column]) -> Column:
    number = quarters[0]
    for q in quarters[1:]:
        number = number * 17 + q
    return number.cast("int")


def _steps(radius: int) -> list[tuple[int, ...]]:
    """Moves between tiles whose counts differ by ``radius`` at most in total;
    of each move and its reverse, only one."""
    reach = range(-radius, radius + 1)
    return [s for s in itertools.product(reach, repeat=4)
            if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]


def _union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a[i] and b[i] for every i; returns flat parents."""
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := parent[parent], parent):
            parent = up
    return parent


def _links(home: np.ndarray, visit: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as all close pairs of (bits, node)
    rows of home and visit, at most one for each row."""
    parent = np.arange(len(home) + len(visit))
    linked = False
    width = max(1, BLOCK_CELLS // max(1, len(home)))
    for at in range(0, len(visit), width):
        part = visit[at:at + width, 0]
        close = np.bitwise_count(home[:, :1] ^ part[None, :]) <= radius
        i, j = np.nonzero(close)
        if len(i):
            linked = True
            parent = _union(parent, i, j + (len(home) + at))
    if not linked:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    nodes = np.concatenate([home[:, 1], visit[:, 1]])
    moved = nodes[parent] != nodes
    return nodes[moved], nodes[parent][moved]


def _compare(radius: int):
    """Reads rows sorted by tile, chunk and role (home rows first) and emits
    links. Only a chunk's home rows stay in memory; visitors stream past."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, home = None, []
        for batch in batches:
            tile, chunk, role, bits, node = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            rows = np.stack([bits.view(np.uint64), node.view(np.uint64)], axis=1)
            group = (tile.astype(np.int64) << 32) | chunk
            cuts = np.flatnonzero((np.diff(group) != 0) | (np.diff(role) != 0)) + 1
            left, right = [], []
            for lo, hi in zip([0, *cuts], [*cuts, len(rows)]):
                if lo == hi:
                    continue
                if group[lo] != key:
                    key, home = group[lo], []
                if role[lo] == 0:
                    home.append(rows[lo:hi])
                elif home:
                    home = [np.concatenate(home)] if len(home) > 1 else home
                    a, b = _links(home[0], rows[lo:hi], radius)
                    left.append(a)
                    right.append(b)
            if any(map(len, left)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)],
                    names=["a", "b"],
                )

    return run


def close_links(nodes: DataFrame, radius: int, chunk_rows: int = CHUNK) -> DataFrame:
    """(a, b) links between the nodes of distinct fingerprints (bits, node).
    They connect exactly what all pairs within ``radius`` bits connect."""
    quarters = _quarters(F.col("bits"))
    nodes = nodes.withColumn("tile", _tile(quarters))
    # One row for each combination of four counts from 0 to 16: at most 17^4 = 83,521.
    tiles = F.broadcast(nodes.groupBy("tile").agg(
        F.ceil(F.count("*") / chunk_rows).cast("int").alias("chunks")))
    home = nodes.join(tiles, "tile").select(
        "tile", F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int").alias("chunk"),
        F.lit(0).alias("role"), "bits", "node")
    targets = F.array(*[
        F.when(F.greatest(*(q + s for q, s in zip(quarters, step)), F.lit(0)).between(0, 16)
               & (F.least(*(q + s for q, s in zip(quarters, step))) >= 0),
               _tile([q + s for q, s in zip(quarters, step)]))
        for step in _steps(radius)])
    visit = (
        nodes.select(F.explode(F.array_compact(targets)).alias("tile"), "bits", "node")
        .join(tiles, "tile")
        .select("tile", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
                F.lit(1).alias("role"), "bits", "node")
    )
    return (
        home.unionByName(visit)
        .repartition("tile", "chunk")
        .sortWithinPartitions("tile", "chunk", "role")
        .mapInArrow(_compare(radius), "a long, b long")
    )


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Groups of documents linked by fingerprints within ``radius`` bits.

    docs: doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, fingerprint (16 hexadecimal digits) and component_id,
    the smallest doc_id of the group, the document's own if it has no links.
    A null text counts as empty, and all texts without words are one group.
    Rows with a null doc_id get a fingerprint, and their group's id if it has
    one. An empty table gives no rows.
    """
    prints = stage(spark, fingerprints(docs, shingle), "simhash-fingerprints")
    nodes = stage(
        spark,
        prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")),
        "simhash-distinct",
    )
    members = connected_components(spark, close_links(nodes, radius))
    groups = nodes.join(members, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
