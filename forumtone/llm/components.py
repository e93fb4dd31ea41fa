"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.llm.common import stage


def _hang_on_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Each node passes its neighbours on to the smallest node that it knows:
    the larger neighbours only, or the smaller ones and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.where("b < a") if only_smaller else both
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    passed = near.join(least, "a")
    if only_smaller:
        out = passed.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    else:
        out = passed.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where("a <> b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the
    smallest node that can be reached.

    Alternates two steps that hang nodes on ever smaller ones until every
    group is a star around its smallest node. Each round is a stage table, so
    a lost executor never undoes earlier rounds. Self-links and repeated links
    change nothing; no links give no rows.
    """
    links = stage(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = mark
        links = stage(spark, _hang_on_smallest(_hang_on_smallest(links, False), True), "links")
