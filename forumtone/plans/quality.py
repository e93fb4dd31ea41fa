"""Data checks, label audits, term statistics and estimates over the input
tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.functions import text
from forumtone.operators import features, prepare, reports, versions
from forumtone.plans import queries as q
from forumtone.plans import scoring as scoring_plan
from forumtone.sources import storage, tables

# Start of the period the dumps cover; comments created earlier are late.
PERIOD_START = int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp())

# Validation rules, in report order.
RULES = (
    "null_body", "deleted_body", "empty_body", "null_link", "link_not_six",
    "orphan_link", "repeated_id", "late", "null_score",
)
# A link to a thread is this prefix followed by exactly six characters.
THREAD_LINK_PREFIX = "t3_"


def label_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows per stance value, how many reach a current comment, and
    the targets the value gives."""
    labels = tables.comment_labels(spark, tables_dir).select("Input_id", "labeldjt")
    ids = versions.current_comments(tables.comment_dump(spark, tables_dir)).select(
        F.col("id"), F.lit(1).alias("_hit")
    )
    joined = labels.join(ids, labels["Input_id"] == ids["id"], "left")
    return joined.groupBy("labeldjt").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count("_hit").alias("matched_rows"),
    ).select(
        "labeldjt", "label_rows", "matched_rows",
        prepare.pos_target(F.col("labeldjt")).alias("pos_target"),
        prepare.neg_target(F.col("labeldjt")).alias("neg_target"),
    )


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments whose non-NULL label values disagree."""
    labels = tables.comment_labels(spark, tables_dir)
    g = labels.groupBy("Input_id").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count_distinct("labeldjt").alias("distinct_values"),
        F.count_distinct("annotator").alias("annotators"),
        F.array_sort(F.collect_set("labeldjt")).alias("values"),
    )
    return g.where(F.col("distinct_values") > 1)


def validation_counts(comment_dump: DataFrame, thread_dump: DataFrame) -> DataFrame:
    """(rule, rows): dump rows breaking each input rule, all rules listed."""
    body, link = F.col("body"), F.col("link_id")
    six_character_link = link.startswith(THREAD_LINK_PREFIX) & (
        F.length(link) == len(THREAD_LINK_PREFIX) + prepare.THREAD_KEY_LENGTH
    )

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    simple = comment_dump.agg(
        n(body.isNull()).alias("null_body"),
        n(body.isin("[deleted]", "[removed]")).alias("deleted_body"),
        n(body == "").alias("empty_body"),
        n(link.isNull()).alias("null_link"),
        n(link.isNotNull() & ~six_character_link).alias("link_not_six"),
        n(F.col("created_utc") < PERIOD_START).alias("late"),
        n(F.col("score").isNull()).alias("null_score"),
    )
    per_id = comment_dump.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_id.agg(F.sum(
        F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_id"))
    thread_ids = thread_dump.select(F.col("id").alias("thread_id")).distinct()
    links = comment_dump.where(six_character_link).select(
        F.substring(link, len(THREAD_LINK_PREFIX) + 1, prepare.THREAD_KEY_LENGTH).alias("thread_id")
    )
    orphan = links.join(thread_ids, "thread_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_link")
    )

    def stack(one_row: DataFrame, rules: list[str]) -> DataFrame:
        rows = F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"),
                     F.coalesce(F.col(r), F.lit(0)).cast("long").alias("rows"))
            for r in rules
        ])).alias("r")
        return one_row.select(rows).select("r.rule", "r.rows")

    plain = [r for r in RULES if r not in ("repeated_id", "orphan_link")]
    return stack(simple, plain).unionByName(stack(repeated, ["repeated_id"])).unionByName(
        stack(orphan, ["orphan_link"])
    )


def validate_comment_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation report, written beside the job's outputs and read back."""
    report = validation_counts(
        tables.comment_dump(spark, tables_dir), tables.thread_dump(spark, tables_dir)
    )
    out = storage.fresh_dir(spark, "validation")

    def build(path: str) -> None:
        report.coalesce(1).write.mode("errorifexists").parquet(path)

    done, _ = storage.materialize_once(spark, out, build)
    return spark.read.parquet(done.path)


def thread_comment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current thread's reported comment count against the current
    comments that link to it (0 when none)."""
    threads = versions.current_threads(tables.thread_dump(spark, tables_dir))
    per_link = versions.current_comments(tables.comment_dump(spark, tables_dir)).groupBy(
        "link_id"
    ).agg(F.count(F.lit(1)).alias("actual"))
    t = threads.select(F.col("id").alias("thread_id"), F.col("num_comments").alias("reported"))
    joined = t.join(per_link, F.concat(F.lit(THREAD_LINK_PREFIX), F.col("thread_id")) == F.col("link_id"), "left")
    return joined.select(
        "thread_id", "reported", F.coalesce(F.col("actual"), F.lit(0)).cast("long").alias("actual")
    )


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers inputs and stage results as views and counts each by SQL."""
    views = {
        "comment_dump": tables.comment_dump(spark, tables_dir),
        "thread_dump": tables.thread_dump(spark, tables_dir),
        "comment_labels": tables.comment_labels(spark, tables_dir),
        "comments": q.current_comment_versions(spark, tables_dir),
        "labelled": q.join_labeled_comments(spark, tables_dir),
        "scored": q.project_scored(spark, tables_dir).transform(prepare.scorable),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = [
        spark.sql(f"SELECT '{name}' AS view, COUNT(*) AS row_count FROM {name}")
        for name in views
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def approx_distinct_terms(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct terms over current comments, and
    the exact comment count; sketches merge map side, memory is fixed."""
    current = q.current_comment_versions(spark, tables_dir).select("body")
    # every comment gives at least one exploded row and exactly one at
    # position 0 (or NULL when it has no terms), which counts the comments
    exploded = text.with_terms(current).select(
        F.posexplode_outer("terms").alias("pos", "term")
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.agg(
        F.approx_count_distinct("term", rsd).cast("long").alias("distinct_terms"),
        F.count_if(first).alias("comments"),
    )


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` terms in the most current comments with their document
    frequency, which is exact."""
    current = versions.current_bodies(tables.comment_dump(spark, tables_dir))
    return features.top_terms(current, k).select("term", F.col("doc_freq").alias("est_doc_freq"))


def approx_share_from_sample(spark: SparkSession, tables_dir: str,
                             fraction: float = 0.05) -> DataFrame:
    """Daily shares estimated from a repeatable sample of comments."""
    scored = scoring_plan.scored_from_tables(
        tables.comment_dump(spark, tables_dir), tables.thread_dump(spark, tables_dir),
        tables.term_weights(spark, tables_dir), tables.model_heads(spark, tables_dir),
        fraction,
    )
    return scored.groupBy(reports.utc_date(F.col("created_utc")).alias("date")).agg(
        F.count(F.lit(1)).alias("sampled"), *reports.shares()
    )
