"""Report folders: one CSV data file with a header, rows in key order with
the NULL key first, read back in file order."""

from __future__ import annotations

import csv
import glob
import os

from forumtone.sources import files


def _data_files(path):
    return sorted(p for p in glob.glob(os.path.join(path, "part-*")) if not p.endswith(".crc"))


def test_one_sorted_part_with_header(spark, tmp_path):
    rows = [("b", 10.0, 0.0), (None, 50.0, 25.0), ("a", 0.0, 100.0), ("", 20.0, 20.0),
            ("a b, c", 1.0, 2.0)]
    report = spark.createDataFrame(rows, "place string, percent_pos double, percent_neg double")
    path = str(tmp_path / "states")
    files.write_report_csv(report.repartition(4), "place", path)
    parts = _data_files(path)
    assert len(parts) == 1
    with open(parts[0], newline="", encoding="utf-8") as f:
        lines = list(csv.reader(f))
    assert lines[0] == ["place", "percent_pos", "percent_neg"]
    assert [r[0] for r in lines[1:]] == ["", "", "a", "a b, c", "b"]
    back = files.read_report_csv(spark, path, "place").collect()
    assert [(r.key, r.percent_pos) for r in back] == [
        (None, 50.0), (None, 20.0), ("a", 0.0), ("a b, c", 1.0), ("b", 10.0)]


def test_report_without_key(spark, tmp_path):
    report = spark.createDataFrame([(75.0, 50.0)], "percent_pos double, percent_neg double")
    path = str(tmp_path / "submissions")
    files.write_report_csv(report, None, path)
    parts = _data_files(path)
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        assert f.read().splitlines() == ["percent_pos,percent_neg", "75.0,50.0"]


def test_keys_keep_their_outer_spaces(spark, tmp_path):
    keys = ["Bay", "Bay ", " Bay", "bay", None]
    report = spark.createDataFrame([(k, 1.0, 2.0) for k in keys], "flair string, percent_pos double, percent_neg double")
    path = str(tmp_path / "report")
    files.write_report_csv(report, "flair", path)
    assert {r.key for r in files.read_report_csv(spark, path, "flair").collect()} == set(keys)
