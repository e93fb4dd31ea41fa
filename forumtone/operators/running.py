"""Running totals over a whole table in order, without sorting it in one task.

The rows are dealt to tasks by ranges of their order. Each task adds up its own
range, and starts from the total of all ranges before it: one small row for
each range tells where to start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumtone.sources import storage


def running_totals(rows: DataFrame, order: Column, sums: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Replaces the long columns ``sums`` by their totals up to and including
    each row, in ``order`` within each group of ``by``. Rows of a group must
    differ in ``order``; NULL totals count as 0."""
    ranged = storage.stage(
        rows.repartitionByRange(*by, order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*by, "_range").agg(*[F.sum(c).alias(c) for c in sums]).select(
        *[F.col(c).alias(f"_{c}") for c in (*by, "_range")],
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in sums])
    same = F.col("_range") == F.col("__range")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = Window.partitionBy(*by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    totals = {c: F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"_{c}") for c in sums}
    return ranged.join(starts, same).select(*[totals.get(c, F.col(c)).alias(c) for c in rows.columns])
