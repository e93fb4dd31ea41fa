"""Sentiment shares: the percentage of positive and negative comments.

Every report is ``100 * sum(pos) / count(*)`` and the same for ``neg``,
grouped by one key or over all rows. The sums and counts are combined map
side before the shuffle, so a hot key (a megathread, a popular day) costs
one partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.operators.running import running_totals

# The five reports of the reporting job: name in the long form, folder
# name, key column (None for the overall share).
REPORTS = (
    ("overall", "submissions", None),
    ("day", "days", "date"),
    ("flair", "states", "place"),
    ("comment_score", "comment", "comment_score"),
    ("story_score", "story", "story_score"),
)


def shares() -> list[Column]:
    return [
        (F.lit(100.0) * F.sum("pos") / F.count(F.lit(1))).alias("percent_pos"),
        (F.lit(100.0) * F.sum("neg") / F.count(F.lit(1))).alias("percent_neg"),
    ]


def sentiment_share(scored: DataFrame, keys: Sequence[Column | str] = ()) -> DataFrame:
    """Shares over all rows (one row, NULLs when empty) or per key."""
    if not keys:
        return scored.agg(*shares())
    return scored.groupBy(*keys).agg(*shares())


def utc_date(epoch_seconds: Column) -> Column:
    """Calendar date in UTC of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def utc_hour(epoch_seconds: Column) -> Column:
    """Hour of the day (0-23) in UTC of epoch seconds, also before 1970."""
    return F.floor(F.pmod(epoch_seconds, F.lit(86400)) / F.lit(3600)).cast("int")


def share_by_hour(scored: DataFrame) -> DataFrame:
    """(hour, comments, shares) per UTC hour of day that has comments."""
    return scored.groupBy(utc_hour(F.col("created_utc")).alias("hour")).agg(
        F.count(F.lit(1)).alias("comments"), *shares()
    )


def local_date(epoch_seconds: Column, zone: str = "UTC") -> Column:
    """Calendar date of epoch seconds in an IANA zone, daylight saving
    included, independent of the session zone."""
    if zone == "UTC":
        return utc_date(epoch_seconds)
    wall = F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
    return utc_date(F.unix_seconds(wall))


def share_overall(scored: DataFrame) -> DataFrame:
    return sentiment_share(scored)


def share_by_day(scored: DataFrame, zone: str = "UTC") -> DataFrame:
    return sentiment_share(scored, [local_date(F.col("created_utc"), zone).alias("date")])


def share_by_flair(scored: DataFrame) -> DataFrame:
    return sentiment_share(scored, [F.col("author_flair_text").alias("place")])


def share_by_comment_score(scored: DataFrame) -> DataFrame:
    return sentiment_share(scored, ["comment_score"])


def share_by_story_score(scored: DataFrame) -> DataFrame:
    return sentiment_share(scored, ["story_score"])


def order_report(report: DataFrame, key: str) -> DataFrame:
    """Report rows in key order, ascending, NULL key first."""
    return report.orderBy(F.asc_nulls_first(key))


def numbered(report: DataFrame, key: str) -> DataFrame:
    """Adds ``position`` from 1 in key order, NULL first.

    A report holds one row per key value, so the single ordered window is
    over aggregated rows, not over comments.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.asc_nulls_first(key))
    return report.select(F.row_number().over(w).alias("position"), *report.columns)


def number_ranges(report: DataFrame, key: str) -> DataFrame:
    """As ``numbered``, for reports with too many keys for one task."""
    counted = report.withColumn("position", F.lit(1).cast("long"))
    placed = running_totals(counted, F.asc_nulls_first(key), ["position"])
    return placed.select(F.col("position").cast("int").alias("position"), *report.columns)


def all_reports(scored: DataFrame) -> dict[str, DataFrame]:
    """The five reports by long-form name."""
    return {
        "overall": share_overall(scored),
        "day": share_by_day(scored),
        "flair": share_by_flair(scored),
        "comment_score": share_by_comment_score(scored),
        "story_score": share_by_story_score(scored),
    }


def as_long_form(name: str, report: DataFrame, key: str | None) -> DataFrame:
    """One report as (report, key as text, percent_pos, percent_neg)."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return report.select(F.lit(name).alias("report"), k.alias("key"), "percent_pos", "percent_neg")


def long_form(reports: dict[str, DataFrame]) -> DataFrame:
    """The union of the five reports in long form."""
    parts = [as_long_form(name, reports[name], key) for name, _, key in REPORTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def counted_reports(scored: DataFrame) -> DataFrame:
    """The five reports in long form with ``comments``, the size of each group."""
    keys = {
        "day": utc_date(F.col("created_utc")), "flair": F.col("author_flair_text"),
        "comment_score": F.col("comment_score"), "story_score": F.col("story_score"),
    }
    parts = [
        scored.groupBy(keys[name].cast("string").alias("key")).agg(F.count(F.lit(1)).alias("comments"), *shares())
        .select(F.lit(name).alias("report"), "key", "comments", "percent_pos", "percent_neg")
        for name, _, key in REPORTS if key]
    overall = scored.agg(F.count(F.lit(1)).alias("comments"), *shares()).select(
        F.lit("overall").alias("report"), F.lit(None).cast("string").alias("key"), "comments", "percent_pos", "percent_neg")
    for each in parts:
        overall = overall.unionByName(each)
    return overall


# Cells of the two-head cross tabulation, in report order.
OVERLAP_CELLS = ("both", "pos_only", "neg_only", "neither")


def head_overlap(scored: DataFrame) -> DataFrame:
    """(cell, comments, percent) for the four combinations of the two
    predictions; every cell is listed, 0 when empty, and percent is NULL
    when there are no scored comments."""
    pos, neg = F.col("pos") == 1.0, F.col("neg") == 1.0
    flags = {
        "both": pos & neg,
        "pos_only": pos & ~neg,
        "neg_only": ~pos & neg,
        "neither": ~pos & ~neg,
    }
    counts = scored.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(flags[c], 1)).alias(c) for c in OVERLAP_CELLS],
    )
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("cell"), F.col(c).cast("long").alias("comments"))
        for c in OVERLAP_CELLS
    ])).alias("x")
    return counts.select("_total", cells).select(
        "x.cell", "x.comments",
        F.when(F.col("_total") > 0, F.lit(100.0) * F.col("x.comments") / F.col("_total"))
        .alias("percent"),
    )


def head_agreement_by_day(scored: DataFrame) -> DataFrame:
    """Per UTC date with scored comments: how many were flagged by both
    heads, by the positive or negative head only, or by neither."""
    pos, neg = F.col("pos") == 1.0, F.col("neg") == 1.0
    cells = {"both": pos & neg, "pos_only": pos & ~neg, "neg_only": ~pos & neg,
             "neither": ~pos & ~neg}
    return scored.groupBy(utc_date(F.col("created_utc")).alias("date")).agg(
        *[F.count(F.when(cells[c], 1)).alias(c) for c in OVERLAP_CELLS]
    )
