"""Row filters, joins, targets, samples and splits that prepare comments for
training and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone import schemas

# A comment marked as sarcastic contains this text anywhere in its body.
SARCASM_MARK = "/s"
# A comment that opens by quoting another starts with this escaped '>'.
QUOTE_PREFIX = "&gt"
# Characters of link_id that hold the thread id.
THREAD_KEY_LENGTH = 6


# -- filters ---------------------------------------------------------------

def not_sarcastic(body: Column) -> Column:
    """True for a non-NULL body without '/s' (case-sensitive, raw text)."""
    return body.isNotNull() & ~body.contains(SARCASM_MARK)


def not_quote(body: Column) -> Column:
    """True for a non-NULL body that does not start with '&gt'."""
    return body.isNotNull() & ~body.startswith(QUOTE_PREFIX)


def filter_sarcasm(comments: DataFrame, body: str = "body") -> DataFrame:
    return comments.where(not_sarcastic(F.col(body)))


def filter_quotes(comments: DataFrame, body: str = "body") -> DataFrame:
    return comments.where(not_quote(F.col(body)))


def scorable(comments: DataFrame, body: str = "body") -> DataFrame:
    """Comments the scoring job keeps: body present, no '/s', no leading '&gt'."""
    b = F.col(body)
    return comments.where(not_sarcastic(b) & not_quote(b))


# -- targets ---------------------------------------------------------------

def pos_target(label: Column) -> Column:
    """1 when the stance is 1, else 0 (NULL and other values give 0)."""
    return F.when(label == 1, 1).otherwise(0)


def neg_target(label: Column) -> Column:
    """1 when the stance is -1, else 0 (NULL and other values give 0)."""
    return F.when(label == -1, 1).otherwise(0)


def derive_binary_labels(labels: DataFrame, label: str = "labeldjt") -> DataFrame:
    """Adds ``pos_label`` and ``neg_label`` to every label row."""
    return labels.withColumn("pos_label", pos_target(F.col(label))).withColumn(
        "neg_label", neg_target(F.col(label))
    )


# -- joins -----------------------------------------------------------------

def join_labeled_comments(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Comments that carry a label, comment columns only, one row per match.

    Ids compare exactly. A comment with k label rows appears k times.
    """
    c = comments.alias("c")
    lab = labels.select("Input_id").alias("l")
    return c.join(lab, F.col("c.id") == F.col("l.Input_id"), "inner").select("c.*")


def join_attach_labels(labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Joins the labels a second time to fetch the stance value.

    Each copy of a comment meets every label row of its id again, so a
    comment with k label rows that went through ``join_labeled_comments``
    yields k*k rows here.
    """
    f = labelled.alias("f")
    lab = labels.select("Input_id", "labeldjt").alias("l")
    return f.join(lab, F.col("f.id") == F.col("l.Input_id"), "inner").select(
        "f.id", "f.body", "l.labeldjt"
    )


def labelled_rows(current: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows: current comments joined once to their label rows.

    One row per matching label row (a comment labelled twice counts twice,
    not four times), with the stance and both 0/1 targets.
    """
    c = current.select("id", "body").alias("c")
    lab = labels.select("Input_id", "labeldjt").alias("l")
    joined = c.join(lab, F.col("c.id") == F.col("l.Input_id"), "inner")
    return joined.select(
        "c.id", "c.body", "l.labeldjt",
        pos_target(F.col("l.labeldjt")).alias("pos_label"),
        neg_target(F.col("l.labeldjt")).alias("neg_label"),
    )


def thread_key(link_id: Column) -> Column:
    """The thread id a link_id points to: its last six characters."""
    return F.right(link_id, F.lit(THREAD_KEY_LENGTH))


def join_comment_thread(comments: DataFrame, threads: DataFrame) -> DataFrame:
    """Inner join of comments to their thread on the last six characters of
    ``link_id``; adds ``title``, ``pinned`` and ``story_score``.

    Threads whose id is not six characters long never match. The join is
    left to the planner: a shuffle join on the thread key at scale (AQE
    splits the partition of a hot thread), turned into a broadcast at run
    time when the measured thread side is small.
    """
    t = threads.where(F.length("id") == THREAD_KEY_LENGTH).select(
        F.col("id").alias("_thread_id"), "title", "pinned", F.col("score").alias("story_score")
    )
    joined = comments.join(t, thread_key(F.col("link_id")) == F.col("_thread_id"), "inner")
    return joined.drop("_thread_id")


def join_comment_submission(comments: DataFrame, threads: DataFrame) -> DataFrame:
    """The six-column view of the comment to thread join."""
    return join_comment_thread(comments, threads).select(
        "id", "link_id", F.col("score").alias("comment_score"), "title", "pinned", "story_score"
    )


# -- repeatable randomness -------------------------------------------------

def unit_hash(salt: str, key: Column) -> Column:
    """A uniform number in [0, 1) decided by ``salt`` and the key alone.

    The first 32 bits of MD5(salt || ':' || key), divided by 2^32. It does
    not depend on partitioning, row order or reruns.
    """
    digest = F.md5(F.concat(F.lit(salt + ":"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


# Salts that keep the sample, the per-head splits and the folds independent.
SAMPLE_SALT = "sample"

# How the sample, the splits and the folds are drawn: HASHED by a salted
# hash of the comment id, so every run draws the same rows; UNSEEDED by
# Spark's own random draws with a fresh seed, as each run of the original
# job drew them.
HASHED = "hashed"
UNSEEDED = "unseeded"
# Share of joined comments the original job scored.
ORIGINAL_SAMPLE_FRACTION = 0.05


def split_salt(head: str) -> str:
    return f"split:{head}"


def fold_salt(head: str) -> str:
    return f"fold:{head}"


def sample_comments(comments: DataFrame, fraction: float = ORIGINAL_SAMPLE_FRACTION, key: str = "id",
                    draws: str = HASHED) -> DataFrame:
    """Bernoulli sample by id: every row of an id is kept or dropped together.

    A larger fraction keeps a superset; 1.0 keeps all rows, 0.0 none. With
    ``draws=UNSEEDED`` each row is drawn by Spark's row sampler under a
    fresh seed instead, so reruns keep different rows.
    """
    if fraction >= 1.0:
        return comments
    if draws == UNSEEDED:
        return comments.sample(withReplacement=False, fraction=float(fraction))
    return comments.where(unit_hash(SAMPLE_SALT, F.col(key)) < F.lit(float(fraction)))


def train_half(head: str, key: Column) -> Column:
    """True when the id falls in the training half for ``head``."""
    return unit_hash(split_salt(head), key) < F.lit(0.5)


def fold_of(head: str, key: Column, folds: int = 2) -> Column:
    """Fold number in [0, folds) of an id for ``head``."""
    return F.floor(unit_hash(fold_salt(head), key) * F.lit(folds)).cast("int")


def split_train_test(labelled: DataFrame, heads: tuple[str, ...] = ("pos", "neg")) -> DataFrame:
    """One row per head and labelled row with ``half`` 'train' or 'test'."""
    parts = [
        labelled.select(
            F.lit(h).alias("head"), "id",
            F.when(train_half(h, F.col("id")), "train").otherwise("test").alias("half"),
        )
        for h in heads
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def comment_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.COMMENT_COLUMNS)
