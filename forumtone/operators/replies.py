"""Reply trees: who answers whom, and how deep in a discussion.

A comment's ``parent_id`` is ``t3_`` and a thread id if it answers the thread,
or ``t1_`` and a comment id if it answers a comment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.sources import storage

TO_THREAD, TO_COMMENT = "t3_", "t1_"


def parent_comment(parent_id: Column) -> Column:
    """The id of the comment that is answered, NULL for anything else."""
    rest = F.substr(parent_id, F.lit(len(TO_COMMENT) + 1))
    return F.when(parent_id.startswith(TO_COMMENT), rest)


def answered_depths(comments: DataFrame) -> DataFrame:
    """``depth`` of every comment that has replies: 0 for one that answers its
    thread, one more than its parent's for a reply, and NULL if the way up to
    the thread is broken or runs in a circle.

    comments: unique ``id`` and ``parent_id``. Only answered comments take part,
    as only they lie on a way up. Each of them points to its parent at first, and
    in each round to where the comment it points to is pointing, so the
    distances double and a chain of 10,000 replies takes 14 rounds. As long as
    some way up is open, the next round finishes one; the rest are circles.
    """
    above = parent_comment(F.col("parent_id"))
    answered = comments.select(above.alias("id")).where("id is not null").distinct()
    to_thread = F.coalesce(F.col("parent_id").startswith(TO_THREAD), F.lit(False))
    ways = storage.stage(
        comments.join(answered, "id", "left_semi").select(
            "id", above.alias("up"), F.when(to_thread, 0).when(above.isNotNull(), 1).alias("depth")),
        "ways-up")
    open_ways, before = ways.where("up is not null").count(), -1
    while open_ways not in (0, before):
        ahead = ways.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"))
        walked = ways.where("up is not null").join(ahead, "up", "left").select(
            "id", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"))
        ways = storage.stage(ways.where("up is null").unionByName(walked), "ways-up")
        open_ways, before = ways.where("up is not null").count(), open_ways
    return ways.select("id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def with_depth(comments: DataFrame, answered: DataFrame) -> DataFrame:
    """Adds ``depth`` to comments with a ``parent_id``, given the depths of all
    answered comments."""
    above = answered.select(F.col("id").alias("_above"), F.col("depth").alias("_depth"))
    joined = comments.join(above, parent_comment(F.col("parent_id")) == F.col("_above"), "left")
    depth = F.when(F.col("parent_id").startswith(TO_THREAD), 0).otherwise(F.col("_depth") + 1)
    return joined.select(*comments.columns, depth.cast("int").alias("depth"))
