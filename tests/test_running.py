"""Running totals over ranges, and the tables made from them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from forumtone.operators import reports, training
from forumtone.operators.running import running_totals


def test_totals_run_on_over_ranges(spark):
    draw = random.Random(5)
    rows = [(g, i, draw.randint(0, 9)) for g in ("a", "b", None) for i in draw.sample(range(10_000), 700)]
    df = spark.createDataFrame(rows, "grp string, at int, n long").repartition(6)
    got = {(r.grp, r.at): r.n for r in running_totals(df, F.desc("at"), ["n"], by=["grp"]).collect()}
    assert len(got) == len(rows)
    for g in ("a", "b", None):
        total = 0
        for _, at, n in sorted((r for r in rows if r[0] == g), key=lambda r: -r[1]):
            total += n
            assert got[g, at] == total


def test_reports_are_numbered_with_the_missing_key_first(spark):
    keys = [None, *random.Random(1).sample(range(5000), 900)]
    df = spark.createDataFrame([(k,) for k in keys], "key int")
    got = {r.key: r.position for r in reports.number_ranges(df, "key").collect()}
    assert got == {k: i for i, k in enumerate([None, *sorted(keys[1:])], 1)}
    assert reports.number_ranges(df.where("false"), "key").count() == 0


def test_cutoffs_flag_equal_margins_together(spark):
    draw = random.Random(9)
    rows = [(h, draw.randint(-20, 20) / 8, draw.randint(0, 1)) for h in ("pos", "neg") for _ in range(400)]
    rows += [("other", 0.5, 0)]
    got = training.cutoffs(spark.createDataFrame(rows, "head string, margin double, label int")).collect()
    assert len(got) == len({r[:2] for r in rows})
    for r in got:
        own = [x for x in rows if x[0] == r.head]
        flagged = [x for x in own if x[1] >= r.margin]
        hits = sum(x[2] for x in flagged)
        assert (r.flagged, r.hits, r.precision) == (len(flagged), hits, hits / len(flagged))
        assert r.recall == (None if r.head == "other" else hits / sum(x[2] for x in own))


def test_no_labels_give_no_cutoffs(spark):
    assert training.cutoffs(spark.createDataFrame([], "head string, margin double, label int")).count() == 0
