"""Every comment's history over all fetches, so that comments can be read as
they were known at any past moment."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumtone import schemas
from forumtone.operators import versions
from forumtone.plans import upkeep
from forumtone.sources import feed, storage, tables

#: The columns whose change begins a new period.
VALUES = [c for c in schemas.COMMENT_COLUMNS if c not in ("id", "retrieved_on")]
#: The stored table holds every fetch once, in two folders: those that begin a
#: period (the history) and those that repeat what the one before them said.
FETCHES, KIND, PERIOD, REPEAT = "fetches", "kind", "period", "repeat"
HISTORY = os.path.join(FETCHES, f"{KIND}={PERIOD}")
STORED = (", ".join(f"{c} {schemas.COMMENT_DUMP[c].dataType.simpleString()}" for c in ("id", *VALUES))
          + f", valid_from bigint, valid_to bigint, {KIND} string")


def one_per_moment(rows: DataFrame) -> DataFrame:
    """One fetch for each comment and moment, by the tie order of current
    versions. Rows are dealt by comment, as periods need them, so that they are
    shuffled once."""
    order = [c for c in versions.COMMENT_TIE_ORDER if c != "retrieved_on"]
    ranked = order + [c for c in VALUES if c not in order]
    best = rows.repartition("id").groupBy("id", "retrieved_on").agg(F.max(F.struct(*ranked)).alias("best"))
    return best.select(*[F.col(c) if c in ("id", "retrieved_on") else F.col(f"best.{c}")
                         for c in schemas.COMMENT_COLUMNS])


def periods(fetches: DataFrame) -> DataFrame:
    """Consecutive fetches with the same values are one period, valid from the
    first of them to the comment's next period (NULL for the last). The others
    repeat it. A missing moment is before all others."""
    line = Window.partitionBy("id").orderBy(F.asc_nulls_first("retrieved_on"))
    later = Window.partitionBy("id").orderBy(F.desc_nulls_last("retrieved_on")).rowsBetween(
        Window.unboundedPreceding, -1)
    values, begins = F.struct(*VALUES), F.col(KIND) == PERIOD
    marked = fetches.withColumn("_before", F.lag(F.struct(values.alias("values"))).over(line)).withColumn(
        KIND, F.when(F.col("_before").isNotNull() & F.col("_before.values").eqNullSafe(values), REPEAT).otherwise(PERIOD))
    following = F.last(F.when(begins, F.col("retrieved_on")), ignorenulls=True).over(later)
    return marked.withColumn("_next", following).select(
        "id", *VALUES, F.col("retrieved_on").alias("valid_from"), F.when(begins, F.col("_next")).alias("valid_to"), KIND)


def _stored(spark: SparkSession, done: storage.Commit) -> DataFrame:
    return spark.read.schema(STORED).parquet(upkeep.part(done, FETCHES).path)


def extend(spark: SparkSession, out_dir: str, fetched: DataFrame, source: str) -> storage.Commit:
    """Adds fetches to the stored history, or begins one. Only comments among the
    fetches get new periods; the others are taken over. Fetches that are known
    change nothing, and they may come in any order."""
    stage_dir = os.path.join(out_dir, "comment_history")
    before = storage.latest_commit(spark, stage_dir)
    new = one_per_moment(fetched.select(*schemas.COMMENT_COLUMNS))
    if before is None:
        rows = periods(new)
    else:
        new, known = storage.stage(new, "fetches"), _stored(spark, before)
        ids = new.select("id").distinct()
        earlier = known.join(ids, "id", "left_semi").select("id", *VALUES, F.col("valid_from").alias("retrieved_on"))
        rows = known.join(ids, "id", "left_anti").unionByName(periods(one_per_moment(earlier.unionByName(new))))

    def build(path: str) -> None:
        rows.write.partitionBy(KIND).parquet(os.path.join(path, FETCHES))

    return storage.materialize_once(
        spark, stage_dir, build, {"base": before.token if before else "", "source": source})[0]


def as_known_at(history: DataFrame, moment: int) -> DataFrame:
    """The comments as fetches up to this time (epoch seconds) show them."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def comment_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of the comment dump, extended by the feed."""
    out = storage.job_dir(spark, "history", out_dir)
    extend(spark, out, tables.comment_dump(spark, tables_dir), "comment_dump")
    lines = feed.parsed_rows(feed.classify_lines(tables.comment_lines(spark, tables_dir)))
    return _stored(spark, extend(spark, out, lines, "comment_lines")).where(F.col(KIND) == PERIOD).drop(KIND)
