"""Histories against a plain walk through each comment's fetches."""

from __future__ import annotations

from collections import defaultdict

from forumtone import schemas
from forumtone.operators import versions
from forumtone.plans import history, upkeep


def rank(row):
    """The tie order of versions, greatest first, a missing value lowest."""
    order = ["score", "edited", "body", *[c for c in history.VALUES if c not in ("score", "edited", "body")]]
    key = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    return [key(row[c]) for c in order]


def plain_history(rows):
    fetches = defaultdict(dict)
    for r in rows:
        best = fetches[r.id].get(r.retrieved_on)
        if best is None or rank(r) > rank(best):
            fetches[r.id][r.retrieved_on] = r
    out = []
    for comment, moments in fetches.items():
        found = []
        for at in sorted(moments, key=lambda t: (t is not None, t or 0)):
            values = tuple(moments[at][c] for c in history.VALUES)
            if not found or found[-1][0] != values:
                found.append((values, at))
        for i, (values, at) in enumerate(found):
            out.append((comment, *values, at, found[i + 1][1] if i + 1 < len(found) else None))
    return sorted(map(repr, out))


def test_each_fetch_is_stored_once(spark, tmp_path):
    row = {c: None for c in schemas.COMMENT_COLUMNS} | {"id": "c1", "created_utc": 1}
    fetches = [row | {"retrieved_on": at, "body": body} for at, body in ((1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, "a"))]
    table = spark.createDataFrame(fetches, schemas.COMMENT_DUMP)
    history.extend(spark, str(tmp_path), table.where("retrieved_on <> 3"), "first")
    done = history.extend(spark, str(tmp_path), table.where("retrieved_on = 3"), "second")
    stored = spark.read.option("recursiveFileLookup", True).parquet(done.path)
    assert sorted(r.valid_from for r in stored.collect()) == [1, 2, 3, 4, 5]
    found = spark.read.parquet(upkeep.part(done, history.HISTORY).path)
    assert sorted((r.valid_from, r.body, r.valid_to) for r in found.collect()) == [(1, "a", 3), (3, "b", 5), (5, "a", None)]
