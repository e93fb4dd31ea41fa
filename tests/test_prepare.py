"""Filters, targets, joins, samples and splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from forumtone import schemas
from forumtone.operators import prepare, versions
from forumtone.sources import tables


def test_filters(spark):
    bodies = ["sure /s", "see r/science", "https://site.org", "&gt; quoted", None,
              "sure /S", "> quoted", "a &gt; b", "", " &gt; spaced"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    sarcasm = {r.body for r in prepare.filter_sarcasm(df).collect()}
    quotes = {r.body for r in prepare.filter_quotes(df).collect()}
    assert sarcasm == {"&gt; quoted", "sure /S", "> quoted", "a &gt; b", "", " &gt; spaced"}
    assert quotes == {"sure /s", "see r/science", "https://site.org", "sure /S", "> quoted",
                      "a &gt; b", "", " &gt; spaced"}


def test_targets(spark):
    df = spark.createDataFrame([(1,), (-1,), (0,), (99,), (2,), (None,)], "labeldjt int")
    got = [(r.labeldjt, r.pos_label, r.neg_label)
           for r in prepare.derive_binary_labels(df).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 1, 0), (-1, 0, 1), (0, 0, 0), (99, 0, 0), (2, 0, 0), (None, 0, 0)], key=str)


def test_label_join_multiplicity(spark):
    comments = spark.createDataFrame(
        [("c0", "x"), ("c1", "y"), ("c2", "z")], "id string, body string")
    labels = spark.createDataFrame(
        [("c1", 1, "r1"), ("c2", 1, "r1"), ("c2", -1, "r2"), ("C2", 1, "r3"), ("nope", 0, None)],
        schemas.COMMENT_LABELS)
    once = prepare.join_labeled_comments(comments, labels)
    assert sorted(r.id for r in once.collect()) == ["c1", "c2", "c2"]
    twice = prepare.join_attach_labels(once, labels)
    assert twice.where("id = 'c2'").count() == 4 and twice.where("id = 'c1'").count() == 1
    rows = prepare.labelled_rows(comments, labels)
    assert rows.where("id = 'c2'").count() == 2


def test_thread_key_lengths(spark):
    comments = spark.createDataFrame(
        [("1", "t3_abcde", 1), ("2", "t3_abcdef", 1), ("3", "t3_abcdefg", 1),
         ("4", "t3_zzzzzz", 1), ("5", None, 1)], "id string, link_id string, score long")
    threads = spark.createDataFrame(
        [("abcde", "five", None, 1), ("abcdef", "six", True, 2), ("abcdefg", "seven", False, 3)],
        "id string, title string, pinned boolean, score long")
    got = prepare.join_comment_submission(comments, threads).collect()
    assert [(r.id, r.title) for r in got] == [("2", "six")]


def test_sample_laws(spark, sf01):
    dump = tables.comment_dump(spark, sf01)
    ids = dump.select("id").distinct()
    n = ids.count()
    small = prepare.sample_comments(dump, 0.05)
    large = prepare.sample_comments(dump, 0.2)
    assert small.exceptAll(large).count() == 0
    kept = small.select("id").distinct().count()
    assert abs(kept - 0.05 * n) <= 4 * (n * 0.05 * 0.95) ** 0.5
    assert prepare.sample_comments(dump, 0.0).count() == 0
    assert prepare.sample_comments(dump, 1.0).count() == dump.count()
    # every row of a kept id is kept, whatever the partitioning
    again = prepare.sample_comments(dump.repartition(7), 0.05)
    assert again.exceptAll(small).count() == 0 and small.exceptAll(again).count() == 0
    kept_rows = small.groupBy("id").agg(F.count("*").alias("k"))
    all_rows = dump.groupBy("id").agg(F.count("*").alias("n"))
    assert kept_rows.join(all_rows, "id").where("k <> n").count() == 0


def test_split_laws(spark, sf01):
    current = versions.current_comments(tables.comment_dump(spark, sf01))
    labelled = prepare.labelled_rows(current, tables.comment_labels(spark, sf01))
    split = prepare.split_train_test(labelled)
    assert split.count() == 2 * labelled.count()
    halves = split.groupBy("head", "id").agg(F.countDistinct("half").alias("h"))
    assert halves.where("h > 1").count() == 0
    n = labelled.select("id").distinct().count()
    for head in ("pos", "neg"):
        train = split.where(f"head = '{head}' and half = 'train'").select("id").distinct().count()
        assert abs(train / n - 0.5) <= 4 / (4 * n) ** 0.5
