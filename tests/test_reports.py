"""Share reports on a hand-made scored table."""

from __future__ import annotations

import datetime as dt

from forumtone import schemas
from forumtone.operators import reports

ROWS = [
    ("r1", "b", 1704067200, "Ohio", "t", 1, 10, 1.0, False, 0.0),
    ("r2", "b", 1704153599, "Ohio", "t", -2, 10, 1.0, False, 1.0),
    ("r3", "b", 1704153600, None, "t", 1, 20, 0.0, True, 0.0),
    ("r4", "b", 1704153601, "Texas", "t", 3, 20, 1.0, None, 1.0),
]


def _scored(spark, rows=ROWS):
    return spark.createDataFrame(rows, schemas.SCORED)


def _pairs(df, key):
    return [(r[key], r.percent_pos, r.percent_neg) for r in reports.order_report(df, key).collect()]


def test_golden(spark):
    s = _scored(spark)
    overall = reports.share_overall(s).first()
    assert (overall.percent_pos, overall.percent_neg) == (75.0, 50.0)
    assert _pairs(reports.share_by_day(s), "date") == [
        (dt.date(2024, 1, 1), 100.0, 50.0), (dt.date(2024, 1, 2), 50.0, 50.0)]
    assert _pairs(reports.share_by_flair(s), "place") == [
        (None, 0.0, 0.0), ("Ohio", 100.0, 50.0), ("Texas", 100.0, 100.0)]
    assert _pairs(reports.share_by_comment_score(s), "comment_score") == [
        (-2, 100.0, 100.0), (1, 50.0, 0.0), (3, 100.0, 100.0)]
    assert _pairs(reports.share_by_story_score(s), "story_score") == [
        (10, 100.0, 50.0), (20, 50.0, 50.0)]


def test_empty_input(spark):
    s = _scored(spark, [])
    overall = reports.share_overall(s).collect()
    assert len(overall) == 1 and overall[0].percent_pos is None
    assert reports.share_by_day(s).count() == 0


def test_zone_days(spark):
    s = _scored(spark)
    utc = _pairs(reports.share_by_day(s, "UTC"), "date")
    assert utc == _pairs(reports.share_by_day(s), "date")
    ny = _pairs(reports.share_by_day(s, "America/New_York"), "date")
    # all four fall on 31 Dec or 1 Jan in New York (UTC-5)
    assert [d for d, _, _ in ny] == [dt.date(2023, 12, 31), dt.date(2024, 1, 1)]


def test_zone_independent_of_session(spark):
    s = _scored(spark)
    before = _pairs(reports.share_by_day(s, "America/New_York"), "date")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = _pairs(reports.share_by_day(s, "America/New_York"), "date")
        utc = _pairs(reports.share_by_day(s), "date")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after and utc[0][0] == dt.date(2024, 1, 1)


def test_long_form_and_numbering(spark):
    s = _scored(spark)
    rows = reports.long_form(reports.all_reports(s)).collect()
    assert {(r.report, r.key) for r in rows} == {
        ("overall", None), ("day", "2024-01-01"), ("day", "2024-01-02"), ("flair", None),
        ("flair", "Ohio"), ("flair", "Texas"), ("comment_score", "-2"), ("comment_score", "1"),
        ("comment_score", "3"), ("story_score", "10"), ("story_score", "20")}
    numbered = reports.numbered(reports.share_by_flair(s), "place").collect()
    assert [(r.position, r.place) for r in numbered] == [(1, None), (2, "Ohio"), (3, "Texas")]


def test_head_overlap_cells(spark):
    cells = {r.cell: (r.comments, r.percent) for r in reports.head_overlap(_scored(spark)).collect()}
    assert cells == {"both": (2, 50.0), "pos_only": (1, 25.0), "neg_only": (0, 0.0),
                     "neither": (1, 25.0)}
    empty = {r.cell: (r.comments, r.percent)
             for r in reports.head_overlap(_scored(spark, [])).collect()}
    assert empty == {c: (0, None) for c in reports.OVERLAP_CELLS}


def test_head_overlap_and_controversiality_on_tables(spark, sf001):
    from forumtone.plans import queries

    scored = queries.score_comments_weighted(spark, sf001).collect()
    n = len(scored)
    both = sum(1 for r in scored if r.pos == 1.0 and r.neg == 1.0)
    got = {r.cell: r.comments for r in queries.head_overlap(spark, sf001).collect()}
    assert sum(got.values()) == n and got["both"] == both
    by_flag = {r.controversiality: r.comments
               for r in queries.share_by_controversiality(spark, sf001).collect()}
    assert sum(by_flag.values()) == n


def test_share_by_hour(spark):
    got = {r.hour: (r.comments, round(r.percent_pos, 9), round(r.percent_neg, 9))
           for r in reports.share_by_hour(_scored(spark)).collect()}
    assert got == {0: (3, round(200 / 3, 9), round(100 / 3, 9)), 23: (1, 100.0, 100.0)}
    before_1970 = [("x", "b", -1, None, "t", 1, 1, 1.0, False, 0.0)]
    assert reports.share_by_hour(_scored(spark, before_1970)).first().hour == 23


def test_local_date_around_daylight_saving_matches_zoneinfo(spark):
    from zoneinfo import ZoneInfo

    from pyspark.sql import functions as F

    zone = "America/New_York"
    start = int(dt.datetime(2024, 3, 9, 23, 0, tzinfo=ZoneInfo(zone)).timestamp())
    # every 30 minutes across the spring change, plus the seconds around each midnight
    epochs = [start + 1800 * i for i in range(120)]
    for day in (9, 10, 11):
        m = int(dt.datetime(2024, 3, day, tzinfo=ZoneInfo(zone)).timestamp())
        epochs += [m - 1, m, m + 1]
    df = spark.createDataFrame([(e,) for e in epochs], "t long")
    got = {r.t: r.d for r in df.select("t", reports.local_date(F.col("t"), zone).alias("d")).collect()}
    for e in epochs:
        assert got[e] == dt.datetime.fromtimestamp(e, ZoneInfo(zone)).date(), e
