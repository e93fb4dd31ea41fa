"""Trusted labels against a plain-Python count of the votes."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from forumtone.plans import labels
from forumtone.sources import tables


def plain_labels(rows, ids):
    """(id -> label, votes, agreeing) and the rows set aside by reason."""
    aside, votes, of = Counter(), defaultdict(set), []
    for r in rows:
        tidy = "".join(c.lower() if "A" <= c <= "Z" else c for c in r.Input_id.strip(" "))
        comment = r.Input_id if r.Input_id in ids else tidy if tidy in ids else None
        if comment is None:
            aside["unknown_comment"] += 1
        elif r.labeldjt not in (-1, 0, 1):
            aside["bad_value"] += 1
        else:
            votes[comment].add((r.labeldjt, r.annotator))
            of.append(comment)
    clean = {}
    for comment, cast in votes.items():
        counts = Counter(value for value, _ in cast).most_common()
        if len(counts) > 1 and counts[0][1] == counts[1][1]:
            aside["tied"] += of.count(comment)
        else:
            clean[comment] = (counts[0][0], len(cast), counts[0][1])
    return clean, aside


def check(spark, label_rows, comments, out):
    folder = labels.clean_labels(spark, label_rows, comments, out)
    clean = spark.read.parquet(os.path.join(folder, "clean")).collect()
    aside = spark.read.parquet(os.path.join(folder, "set_aside")).collect()
    wanted, reasons = plain_labels(label_rows.collect(), {r.id for r in comments.collect()})
    assert {r.id: (r.labeldjt, r.votes, r.agreeing) for r in clean} == wanted and len(clean) == len(wanted)
    assert Counter(r.reason for r in aside) == reasons
    return wanted, reasons


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_labels_of_the_tables(spark, data_root, tmp_path, name):
    folder = f"{data_root}/{name}"
    check(spark, tables.comment_labels(spark, folder), tables.comment_dump(spark, folder).select("id"), str(tmp_path))


def test_votes_ties_and_repeated_rows(spark, tmp_path):
    comments = spark.createDataFrame([(i,) for i in ("a", "A", "b", "c", "d", "d")], "id string")
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 0, None), ("a", 0, None), ("a", 1, "y"), ("A", -1, "x"), (" B ", 1, "x"),
            ("b", 1, None), ("c", 1, "x"), ("c", -1, "x"), ("c", 7, "x"), ("d", None, "x"), ("e", 1, "x")]
    df = spark.createDataFrame(rows, "Input_id string, labeldjt int, annotator string")
    clean, aside = check(spark, df, comments, str(tmp_path / "once"))
    assert clean == {"a": (1, 3, 2), "A": (-1, 1, 1), "b": (1, 2, 2)}
    assert aside == {"tied": 2, "bad_value": 2, "unknown_comment": 1}
    again, _ = check(spark, df.unionByName(df), comments, str(tmp_path / "twice"))
    assert again == clean
