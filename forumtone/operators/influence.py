"""Which authors a discussion turns around, from who answers whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.sources import storage

#: Part of an author's influence that is passed on, the rest is shared by all.
PASSED_ON = 0.85
#: The rounds end when no author's influence changes by more than this share.
SETTLED = 1e-6


def influence(links: DataFrame) -> DataFrame:
    """(author, influence) for everyone who answers or is answered.

    links: one row for each pair of ``replier`` and ``author`` answered, with
    ``replies``. Each author passes on influence to those they answer, in
    proportion to their replies; those who answer nobody pass it on to all.
    The influences add up to 1. No links give no rows.

    A round is one join and one aggregation over the links, combined before
    the shuffle, so an author whom millions answer is no burden. Each round is
    written, and only two figures about it reach Spark's driver.
    """
    given = links.groupBy("replier").agg(F.sum("replies").alias("_given"))
    shares = storage.stage(links.join(given, "replier").select(
        "replier", "author", (F.col("replies") / F.col("_given")).alias("share")), "reply-shares")
    authors = shares.select("author", F.lit(False).alias("answers")).union(
        shares.select("replier", F.lit(True))).groupBy("author").agg(F.max("answers").alias("answers"))
    authors = storage.stage(authors, "reply-authors")
    count, idle = authors.agg(F.count(F.lit(1)), F.count_if(~F.col("answers"))).first()
    ranks = authors.withColumn("influence", F.lit(1.0 / max(count, 1)))
    idle, change = idle / max(count, 1), 1.0 if count else 0.0
    while change > SETTLED:
        passed = shares.join(ranks.select(F.col("author").alias("replier"), "influence"), "replier").select(
            "author", (F.col("share") * F.col("influence")).alias("part"),
            F.lit(None).cast("boolean").alias("answers"), F.lit(None).cast("double").alias("before"))
        kept = ranks.select("author", F.lit(0.0).alias("part"), "answers", F.col("influence").alias("before"))
        same_for_all = (1 - PASSED_ON) / count + PASSED_ON * idle / count
        ranks = storage.stage(passed.union(kept).groupBy("author").agg(
            F.max("answers").alias("answers"), F.max("before").alias("before"),
            (F.lit(same_for_all) + PASSED_ON * F.sum("part")).alias("influence")), "influence")
        change, idle = ranks.agg(
            F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence")),
            F.coalesce(F.sum(F.when(~F.col("answers"), F.col("influence"))), F.lit(0.0))).first()
    return ranks.select("author", "influence")
