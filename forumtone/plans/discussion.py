"""How sentiment moves through discussions and over time: by depth in the reply
tree, from comments to their replies, and from one week to the next day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumtone.operators import replies, reports, versions
from forumtone.operators.influence import influence
from forumtone.plans import scoring
from forumtone.sources import storage, tables

#: Shifts within this distance of 0 come from rounding.
ROUNDING = 1e-9
#: Stands for the author of a comment whose account or text is gone.
DELETED_AUTHOR = "[deleted]"


def sentiment_by_reply_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares by depth in the reply tree, to see whether discussions sour as
    they go deeper. Comments whose way up to the thread is broken have no depth."""
    current = versions.current_comments(tables.comment_dump(spark, tables_dir))
    depths = replies.answered_depths(current.select("id", "parent_id"))
    scored = scoring.scored_tables(spark, tables_dir, extra=("parent_id",)).select("parent_id", "pos", "neg")
    return replies.with_depth(scored, depths).groupBy("depth").agg(
        F.count(F.lit(1)).alias("comments"), *reports.shares())


def reply_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares among direct replies by the predictions of the comment they
    answer, to see whether negative comments draw negative replies."""
    scored = scoring.scored_tables(spark, tables_dir, extra=("parent_id",))
    return replies_by_parent(scored.select("id", "parent_id", "pos", "neg"))


def replies_by_parent(scored: DataFrame) -> DataFrame:
    """The replies of each parent are summed before the join, so a parent with
    millions of replies is one row in it."""
    per_parent = scored.groupBy(replies.parent_comment(F.col("parent_id")).alias("id")).agg(
        F.count(F.lit(1)).alias("replies"), F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    parents = scored.select("id", F.col("pos").alias("parent_pos"), F.col("neg").alias("parent_neg"))
    total = F.sum("replies")
    return parents.join(per_parent, "id").groupBy("parent_pos", "parent_neg").agg(
        F.count(F.lit(1)).alias("parents"), total.alias("replies"),
        (100.0 * F.sum("_pos") / total).alias("percent_pos"), (100.0 * F.sum("_neg") / total).alias("percent_neg"))


def _shift(now: Column, count: Column, before: Column, count_before: Column) -> Column:
    """Two-sample z of a share against an earlier one, from positives and
    counts; NULL without earlier rows or if both shares are 0 or 1."""
    pooled = (now + before) / (count + count_before)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / count + 1 / count_before))
    z = (now / count - before / count_before) / spread
    z = F.when(F.abs(z) < ROUNDING, 0.0).otherwise(z)
    return F.when((count_before > 0) & (now + before > 0) & (now + before < count + count_before), z)


def shifts_by_day(scored: DataFrame, days: int = 7) -> DataFrame:
    """For each forum and UTC date with comments, its shares, those of the
    ``days`` calendar dates before, pooled, and how far they depart.

    The window runs over one row for each forum and date, so it stays small
    however many comments a forum has.
    """
    date = reports.utc_date(F.col("created_utc"))
    daily = scored.groupBy("forum", date.alias("date")).agg(
        F.count(F.lit(1)).alias("comments"), F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    week = Window.partitionBy("forum").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    before = {c: F.coalesce(F.sum(c).over(week), F.lit(0)) for c in ("comments", "_pos", "_neg")}
    rows = daily.withColumns({f"_before_{c.strip('_')}": total for c, total in before.items()})
    n, n0 = F.col("comments"), F.col("_before_comments")
    share = lambda part, all_rows, name: F.when(all_rows > 0, 100.0 * F.col(part) / all_rows).alias(name)
    return rows.select(
        "forum", "date", "comments", share("_pos", n, "percent_pos"), share("_neg", n, "percent_neg"),
        n0.cast("long").alias("before_comments"),
        share("_before_pos", n0, "before_pos"), share("_before_neg", n0, "before_neg"),
        _shift(F.col("_pos"), n, F.col("_before_pos"), n0).alias("z_pos"),
        _shift(F.col("_neg"), n, F.col("_before_neg"), n0).alias("z_neg"))


def sentiment_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a community's sentiment departs from its preceding week."""
    return shifts_by_day(scoring.scored_tables(spark, tables_dir, extra=("forum",)))


def reply_links(comments: DataFrame, scored: DataFrame) -> DataFrame:
    """Who answers whom, leaving out unknown authors and answers to oneself: one
    row for each pair of ``replier`` and ``author``, with the ``replies``, how
    many of them are scored, and the sums of their predictions.

    comments: unique id, parent_id and author. scored: unique id, pos and neg.
    """
    known = comments.where(F.col("author") != DELETED_AUTHOR)
    answers = known.select("id", replies.parent_comment(F.col("parent_id")).alias("_above"),
                           F.col("author").alias("replier")).where("_above is not null")
    # One row per answered comment and replier, so a comment that millions answer is joined in small pieces.
    per_parent = answers.join(scored.select("id", "pos", "neg"), "id", "left").groupBy("_above", "replier").agg(
        F.count(F.lit(1)).alias("replies"), F.count("pos").alias("scored"),
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    answered = known.select(F.col("id").alias("_above"), "author")
    return per_parent.join(answered, "_above").where(F.col("replier") != F.col("author")).groupBy(
        "replier", "author").agg(*[F.sum(c).alias(c) for c in ("replies", "scored", "pos", "neg")])


def authors_by_influence(links: DataFrame) -> DataFrame:
    """Each author with the replies received, from how many authors, their
    influence, and the shares among the scored replies."""
    received = links.groupBy("author").agg(
        F.sum("replies").alias("replies"), F.count(F.lit(1)).alias("repliers"),
        *[(100.0 * F.try_divide(F.sum(c), F.sum("scored"))).alias(f"percent_{c}") for c in ("pos", "neg")])
    return influence(links).join(received, "author", "left").select(
        "author", F.coalesce("replies", F.lit(0)).alias("replies"), F.coalesce("repliers", F.lit(0)).alias("repliers"),
        "influence", "percent_pos", "percent_neg")


def influential_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The authors around whom discussion turns, and whether the replies that
    they draw are positive or negative."""
    comments = versions.current_comments(tables.comment_dump(spark, tables_dir)).select("id", "parent_id", "author")
    links = reply_links(comments, scoring.scored_tables(spark, tables_dir))
    return authors_by_influence(storage.stage(links, "reply-links"))
