"""Fingerprints and near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from forumtone.llm import simhash
from forumtone.llm.components import connected_components


def fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest reachable id of each id, by all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if group[b] > group[a] and (x ^ y).bit_count() <= radius:
                    group[b], changed = group[a], True
    return group


def test_groups_match_all_pairs(spark, documents):
    got = {r.doc_id: r for r in simhash.near_duplicates(spark, documents).collect()}
    prints = {r.doc_id: fingerprint(r.text) for r in documents.collect()}
    assert {d: int(r.fingerprint, 16) for d, r in got.items()} == prints
    assert {d: r.component_id for d, r in got.items()} == groups(prints, 2)


def test_links_reach_over_tiles_and_chunks(spark):
    draw = random.Random(3)
    prints = [draw.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    for _ in range(240):  # chains of prints that differ by one to three bits
        prints.append(draw.choice(prints) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 3))))
    nodes = dict(enumerate(dict.fromkeys(prints)))
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in nodes.items()]
    frame = spark.createDataFrame(rows, "bits long, node long")
    expected = groups(nodes, 2)
    for chunk_rows in (1 << 15, 1):
        links = simhash.close_links(frame, 2, chunk_rows)
        found = {r.node: r.component for r in connected_components(spark, links).collect()}
        assert {i: found.get(i, i) for i in nodes} == expected


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(spark, links).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_odd_rows(spark, odd_docs, no_docs):
    got = simhash.near_duplicates(spark, odd_docs).collect()
    assert len(got) == odd_docs.count()
    empty = {r.doc_id: r for r in got if r.doc_id in (0, 1, 2)}
    assert {(r.fingerprint, r.component_id) for r in empty.values()} == {("0" * 16, 0)}
    assert [r.component_id for r in got if r.doc_id is None] == [7]
    assert simhash.near_duplicates(spark, no_docs).count() == 0
