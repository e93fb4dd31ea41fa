"""Named jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``comment_dump``, ``thread_dump``, ``comment_labels``,
``comment_lines``, ``term_weights``, ``model_heads``) and returns a
DataFrame. Jobs that write files put them in a fresh folder under the
session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.functions import text
from forumtone.operators import prepare, reports, scoring, versions
from forumtone.plans import reporting, scoring as scoring_plan
from forumtone.sources import storage, tables


# -- current versions --------------------------------------------------------

def current_comment_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per comment id, the latest fetch winning."""
    return versions.current_comments(tables.comment_dump(spark, tables_dir))


def current_thread_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per thread id, the latest fetch winning."""
    return versions.current_threads(tables.thread_dump(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_comment_versions(spark, tables_dir)


# -- corpus text -------------------------------------------------------------

def _bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bodies, spread out before the per-row text work."""
    return tables.spread(tables.comment_dump(spark, tables_dir).select("id", "body"))


def corpus_strip_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markdown links replaced by their anchors, bare addresses deleted."""
    return _bodies(spark, tables_dir).select("id", text.strip_links("body").alias("text"))


def corpus_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body normalised: breaks to spaces, links removed, lower case, ASCII."""
    return _bodies(spark, tables_dir).select("id", text.normalize("body").alias("text"))


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bodies(spark, tables_dir).select("id", text.tokens("body").alias("tokens"))


def corpus_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens and stop marks of each body."""
    return _tokens(spark, tables_dir)


def corpus_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens rejoined by single spaces, stop marks included."""
    return _tokens(spark, tables_dir).select("id", text.clean_text("tokens").alias("clean_text"))


def corpus_unigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tokens(spark, tables_dir).select("id", text.unigrams("tokens").alias("unigrams"))


def corpus_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tokens(spark, tables_dir).select("id", text.bigrams("tokens").alias("bigrams"))


def corpus_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tokens(spark, tables_dir).select("id", text.trigrams("tokens").alias("trigrams"))


def corpus_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term list of each body: unigrams, bigrams, trigrams."""
    return text.with_terms(_bodies(spark, tables_dir)).select("id", "terms")


def corpus_terms_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per term occurrence with its 0-based position."""
    t = corpus_terms(spark, tables_dir)
    return text.explode_terms(t, "terms", "id", position="pos").select(
        "id", F.col("pos").cast("int").alias("pos"), "term"
    )


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct term of current comments: comments containing it and
    total occurrences."""
    from forumtone.operators import features

    dump = tables.comment_dump(spark, tables_dir)
    return features.term_frequencies(tables.finely(versions.current_bodies(dump).select("body"), dump))


# -- filters, targets and joins --------------------------------------------

def filter_sarcasm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.filter_sarcasm(tables.comment_dump(spark, tables_dir))


def filter_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.filter_quotes(tables.comment_dump(spark, tables_dir))


def derive_binary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = tables.comment_labels(spark, tables_dir).select("Input_id", "labeldjt")
    return prepare.derive_binary_labels(labels)


def join_labeled_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.join_labeled_comments(
        tables.comment_dump(spark, tables_dir), tables.comment_labels(spark, tables_dir)
    )


def join_attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = tables.comment_labels(spark, tables_dir)
    once = prepare.join_labeled_comments(tables.comment_dump(spark, tables_dir), labels)
    return prepare.join_attach_labels(once, labels)


def join_comment_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.join_comment_submission(
        tables.comment_dump(spark, tables_dir), tables.thread_dump(spark, tables_dir)
    )


def sample_comments(spark: SparkSession, tables_dir: str, fraction: float = 0.05) -> DataFrame:
    return prepare.sample_comments(tables.comment_dump(spark, tables_dir), fraction)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = tables.comment_labels(spark, tables_dir)
    labelled = prepare.labelled_rows(versions.current_labelled(tables.comment_dump(spark, tables_dir), labels), labels)
    return prepare.split_train_test(labelled)


# -- stand-in scoring ------------------------------------------------------

def _heads(spark: SparkSession, tables_dir: str) -> list[scoring.Head]:
    return scoring.read_heads(tables.model_heads(spark, tables_dir))


def comment_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment's margin per head and how many weighted terms matched."""
    heads = _heads(spark, tables_dir)
    c = _current(spark, tables_dir).select("id", "body")
    m = scoring.with_margins(c, tables.term_weights(spark, tables_dir), heads)
    return m.select("id", "matched_terms", "pos_margin", "neg_margin")


def predict_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability and 0/1 prediction per comment and head."""
    heads = _heads(spark, tables_dir)
    c = _current(spark, tables_dir).select("id", "body")
    return scoring.head_rows(c, tables.term_weights(spark, tables_dir), heads)


def score_two_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    heads = _heads(spark, tables_dir)
    c = _current(spark, tables_dir).select("id", "body")
    p = scoring.with_predictions(c, tables.term_weights(spark, tables_dir), heads)
    return p.select("id", F.col("pos").cast("double"), F.col("neg").cast("double"))


def _scored(spark: SparkSession, tables_dir: str, fraction: float = 1.0,
            filters: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    return scoring_plan.scored_from_tables(
        tables.comment_dump(spark, tables_dir), tables.thread_dump(spark, tables_dir),
        tables.term_weights(spark, tables_dir), tables.model_heads(spark, tables_dir),
        fraction, filters, extra,
    )


def project_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-column scored shape, without the body filters."""
    return _scored(spark, tables_dir, 1.0, filters=False)


def score_comments_weighted(spark: SparkSession, tables_dir: str,
                            fraction: float = 1.0) -> DataFrame:
    """Whole stand-in scoring job; the written table is read back."""
    out = storage.fresh_dir(spark, "score")
    scored, _ = scoring_plan.run_weighted_scoring(
        spark, tables.comment_dump(spark, tables_dir), tables.thread_dump(spark, tables_dir),
        tables.term_weights(spark, tables_dir), tables.model_heads(spark, tables_dir),
        out, fraction,
    )
    return scored


# -- reports ---------------------------------------------------------------

def share_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.share_overall(_scored(spark, tables_dir))


def share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.share_by_day(_scored(spark, tables_dir))


def share_by_day_in_zone(spark: SparkSession, tables_dir: str,
                         zone: str = "America/New_York") -> DataFrame:
    return reports.share_by_day(_scored(spark, tables_dir), zone)


def share_by_flair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.share_by_flair(_scored(spark, tables_dir))


def share_by_comment_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.share_by_comment_score(_scored(spark, tables_dir))


def share_by_story_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.share_by_story_score(_scored(spark, tables_dir))


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flair report numbered in file order (NULL place first)."""
    return reports.number_ranges(share_by_flair(spark, tables_dir), "place")


def _scored_with(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Scored rows carrying further columns of the current comment."""
    return _scored(spark, tables_dir, extra=tuple(cols))


def share_by_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares per thread with its title; a hot thread stays one row."""
    s = _scored_with(spark, tables_dir, "link_id")
    # title depends on the thread alone, so grouping by it adds no groups
    return s.groupBy(prepare.thread_key(F.col("link_id")).alias("thread_id"), "title").agg(
        F.count(F.lit(1)).alias("comments"),
        *reports.shares(),
    )


def share_by_forum_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _scored_with(spark, tables_dir, "forum")
    return s.groupBy("forum", reports.utc_date(F.col("created_utc")).alias("date")).agg(
        F.count(F.lit(1)).alias("comments"), *reports.shares()
    )


def share_by_author(spark: SparkSession, tables_dir: str, min_comments: int = 20) -> DataFrame:
    s = _scored_with(spark, tables_dir, "author").where(F.col("author").isNotNull())
    agg = s.groupBy("author").agg(F.count(F.lit(1)).alias("comments"), *reports.shares())
    return agg.where(F.col("comments") >= min_comments)


def share_by_controversiality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares per controversiality flag of the comment, to see whether
    comments marked controversial lean more negative."""
    s = _scored_with(spark, tables_dir, "controversiality")
    return s.groupBy("controversiality").agg(F.count(F.lit(1)).alias("comments"), *reports.shares())


def share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares per UTC hour of day, to see when positive and negative
    comments are posted."""
    return reports.share_by_hour(_scored(spark, tables_dir))


def head_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the two independent heads combine: scored comments flagged by
    both heads, by one only, or by neither, with their share of all scored
    comments. It explains why the positive and negative shares need not sum
    to 100."""
    return reports.head_overlap(_scored(spark, tables_dir))


def head_agreement_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four combinations of the two heads per day, to follow how often
    the heads agree or disagree over the period."""
    return reports.head_agreement_by_day(_scored(spark, tables_dir))


def label_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC date of current comments: all comments, those with at least
    one label row, and the label rows they carry, to see whether the
    training labels cover the whole period.

    Label rows are counted per id before the join, so the join adds at most
    one small row per comment, and the daily counts combine map side.
    """
    current = _current(spark, tables_dir).select("id", "created_utc")
    per_id = tables.comment_labels(spark, tables_dir).groupBy("Input_id").agg(
        F.count(F.lit(1)).alias("_label_rows")
    )
    joined = current.join(per_id, current["id"] == per_id["Input_id"], "left")
    return joined.groupBy(reports.utc_date(F.col("created_utc")).alias("date")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count("_label_rows").alias("labelled"),
        F.coalesce(F.sum("_label_rows"), F.lit(0)).cast("long").alias("label_rows"),
    )


def sentiment_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores, writes the five CSV reports and returns them in long form."""
    out = storage.fresh_dir(spark, "reports")
    return reporting.run_reports_job(
        spark, tables.comment_dump(spark, tables_dir), tables.thread_dump(spark, tables_dir),
        tables.term_weights(spark, tables_dir), tables.model_heads(spark, tables_dir), out,
    )


# -- sinks and scans of the job's own outputs ------------------------------

def sink_scored_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the scored table as Parquet (marker last) and reads it back."""
    return score_comments_weighted(spark, tables_dir)


def scan_scored_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads a committed scored table back for reporting."""
    out = storage.fresh_dir(spark, "scan-scored")
    scoring_plan.run_weighted_scoring(
        spark, tables.comment_dump(spark, tables_dir), tables.thread_dump(spark, tables_dir),
        tables.term_weights(spark, tables_dir), tables.model_heads(spark, tables_dir), out,
    )
    done = storage.latest_commit(spark, f"{out}/{scoring_plan.SCORED_STAGE}")
    return scoring_plan.read_scored(spark, done)


def sink_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the five CSV reports and reads every data line back with its
    position in the file."""
    from forumtone.sources import files

    out = storage.fresh_dir(spark, "report-csv")
    _, scored = scoring_plan.run_weighted_scoring(
        spark, tables.comment_dump(spark, tables_dir), tables.thread_dump(spark, tables_dir),
        tables.term_weights(spark, tables_dir), tables.model_heads(spark, tables_dir), out,
    )
    commits = reporting.write_reports(spark, scored, out)
    parts = []
    for name, folder, key in reports.REPORTS:
        lines = files.read_report_csv(spark, commits[name].path, key)
        # one CSV part per report, read as one partition in file order
        ordered = lines.withColumn("_at", F.monotonically_increasing_id())
        parts.append(
            reports.numbered(ordered, "_at").select(
                F.lit(folder).alias("report"), F.col("position").cast("int"),
                F.coalesce(F.col("key"), F.lit("")).alias("key"), "percent_pos", "percent_neg",
            )
        )
    out_rows = parts[0]
    for p in parts[1:]:
        out_rows = out_rows.unionByName(p)
    return out_rows
