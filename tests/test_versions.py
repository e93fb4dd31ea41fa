"""Current versions: tie order, exact copies, and the law that running the
reduction on its own output changes nothing."""

from __future__ import annotations

from forumtone import schemas
from forumtone.operators import versions
from forumtone.sources import tables

COLS = schemas.COMMENT_COLUMNS


def _row(id_, retrieved_on, score=1, edited=None, body="b", **kw):
    base = dict(id=id_, parent_id="t3_aaaaaa", link_id="t3_aaaaaa", forum="f", author="u",
                author_flair_text=None, body=body, score=score, controversiality=0,
                created_utc=1709300000, edited=edited, retrieved_on=retrieved_on)
    base.update(kw)
    return tuple(base[c] for c in COLS)


def test_tie_order(spark):
    rows = [
        _row("a", 10, body="old"), _row("a", 20, body="[deleted]"),          # later fetch wins
        _row("b", 5, score=1), _row("b", 5, score=None), _row("b", 5, score=3),  # then score
        _row("c", 5, edited=None), _row("c", 5, edited=7),                    # then edited
        _row("d", 5, body="abc"), _row("d", 5, body="abd"), _row("d", 5, body=None),
        _row("e", 5), _row("e", 5),                                           # exact copies
        _row("e ", 5, body="space"), _row("E", 5, body="upper"),              # ids compare exactly
        _row("f", 5, author=None), _row("f", 5, author="zed"),
    ]
    df = spark.createDataFrame(rows, schemas.COMMENT_DUMP)
    got = {r["id"]: r for r in versions.current_comments(df).collect()}
    assert len(got) == 8
    assert got["a"]["body"] == "[deleted]"
    assert got["b"]["score"] == 3
    assert got["c"]["edited"] == 7
    assert got["d"]["body"] == "abd"
    assert got["e "]["body"] == "space" and got["E"]["body"] == "upper"
    assert got["f"]["author"] == "zed"


def test_matches_sorting_each_group(spark, odd):
    dump = tables.comment_dump(spark, odd)
    got = sorted(tuple(r) for r in versions.current_comments(dump).collect())
    pdf = dump.toPandas()
    expect = []
    for _, g in pdf.groupby("id", sort=False, dropna=False):
        recs = [tuple(None if v != v else v for v in rec) for rec in g[COLS].itertuples(index=False)]
        order = list(versions.COMMENT_TIE_ORDER) + [c for c in COLS
                                                   if c not in versions.COMMENT_TIE_ORDER and c != "id"]
        idx = [COLS.index(c) for c in order]

        def key(rec):
            return tuple((0,) if rec[i] is None else (1, rec[i]) for i in idx)

        expect.append(max(recs, key=key))
    norm = sorted(tuple(None if v is None else (int(v) if isinstance(v, float) else v) for v in e)
                  for e in expect)
    assert got == norm


def test_idempotent(spark, odd):
    once = versions.current_comments(tables.comment_dump(spark, odd))
    twice = versions.current_comments(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_threads(spark, odd):
    threads = tables.thread_dump(spark, odd)
    cur = versions.current_threads(threads)
    assert cur.count() == threads.select("id").distinct().count()
    again = versions.current_threads(cur)
    assert cur.exceptAll(again).count() == 0


def test_merge_laws(spark, sf001):
    dump = tables.comment_dump(spark, sf001)
    base = versions.current_comments(dump.where("retrieved_on % 2 = 0"))
    updates = dump.where("retrieved_on % 2 = 1")
    a, b = updates.randomSplit([0.5, 0.5], seed=3)
    one = versions.merge_current(base, updates)
    split = versions.merge_current(versions.merge_current(base, b), a)
    twice = versions.merge_current(one, updates)
    full = versions.current_comments(dump)
    for other in (split, twice, full):
        assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0
