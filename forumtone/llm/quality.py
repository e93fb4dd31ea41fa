"""Quality rules for documents, with a verdict on each host.

Each document is measured against a few text rules. The failures are summed
by host, and each host's failure rate is drawn towards the rate of all hosts
by a beta prior fitted to them, so a host with few documents isn't judged by
chance. On hosts whose rate stays high, documents must also pass stricter
rules. All of it is DataFrame expressions; a text never leaves its row, and
only host, counts and verdicts are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.llm.common import stage

#: A text needs this many words, and at most this many percent of them in
#: windows of WINDOW words that occur twice or more.
LEAST_WORDS, MOST_REPEATED, WINDOW = 10, 20, 5
#: A host is poor from this shrunk failure rate on.
POOR_RATE = 0.3
#: Limits on poor hosts: fewest words; and for 100 words, most repeated words,
#: symbols and repeated lines.
STRICT_WORDS = 20
STRICT_SHARES = {"n_repeat_words": 10, "n_symbols": 10, "n_dup_lines": 2}

SPACES = r"[\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def words_of(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), SPACES), lambda w: w != "")


def _repeated_places(codes: Column) -> tuple[Column, Column]:
    """The codes with their places, sorted (to be named ``_pairs``), and from
    those the places of codes that occur twice or more."""
    pairs = F.array_sort(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("at"))))
    equal = lambda i, j: F.coalesce(F.get("_pairs", i)["code"] == F.get("_pairs", j)["code"], F.lit(False))
    return pairs, F.array_sort(F.transform(
        F.filter("_pairs", lambda p, i: equal(i, i + 1) | F.when(i > 0, equal(i, i - 1)).otherwise(False)),
        lambda p: p["at"]))


def measure(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars (code points in words), n_symbols (characters
    of ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier
    one) and n_repeat_words (words in windows that the text has twice or more).
    Columns of these names are replaced."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    size = F.size("_words")
    windows = F.when(size >= WINDOW, F.transform(
        F.sequence(F.lit(0), size - WINDOW),
        lambda i: F.xxhash64(*(F.get("_hashes", i + k) for k in range(WINDOW)))))
    pairs, places = _repeated_places(F.col("_windows"))
    covered = F.aggregate(
        "_places", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, at: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), at - a["last"])).alias("n"), at.alias("last")),
        lambda a: a["n"])
    return (
        docs.withColumn("_words", words_of(F.col("text")))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", windows)
        .withColumn("_pairs", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), pairs))
        .withColumn("_places", places)
        .withColumn("n_words", size.cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace(text, SPACES, "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_words", "_hashes", "_windows", "_pairs", "_places")
    )


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def strict_failed() -> Column:
    failed = F.col("n_words") < STRICT_WORDS
    for name, most in STRICT_SHARES.items():
        failed |= 100 * F.col(name) > most * F.col("n_words")
    return failed


def host_rates(documents: DataFrame) -> DataFrame:
    """Failure rate of each host of (host, base_failed), shrunk by a beta prior
    whose mean and spread are those of the hosts, by the method of moments."""
    hosts = documents.groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if("base_failed").alias("failures"))
    rate = F.col("failures") / F.col("documents")
    chance = F.col("mean") * (1 - F.col("mean"))
    # Spread of the true rates: what chance within the hosts doesn't explain.
    own = F.greatest(F.col("spread") - chance * F.col("noise"), chance * 1e-3)
    prior = hosts.agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("documents")).alias("noise"),
    ).select("mean", F.when(own > 0, F.greatest(chance / own - 1, F.lit(1.0))).otherwise(1.0).alias("weight"))
    return hosts.join(F.broadcast(prior)).select(  # the prior is one row
        "host", "documents", "failures",
        ((F.col("failures") + F.col("mean") * F.col("weight"))
         / (F.col("documents") + F.col("weight"))).alias("host_failure_rate"))


def judge(spark: SparkSession, docs: DataFrame, host: str, keep_text: bool = True) -> DataFrame:
    """Adds the measures, base_failed, host_failure_rate and kept.

    docs: text, the ``host`` column and any others, which stay; columns named
    like a result are replaced. kept is false if a base rule fails, or if the
    host is poor and a strict rule fails. A null text has no words and fails.
    Documents without a host are one host. Repeated rows are judged alike, and
    each counts. An empty table gives no rows.
    """
    measured = measure(docs).withColumn("base_failed", base_failed())
    measured = measured.drop("host_failure_rate", "kept", *([] if keep_text else ["text"]))
    measured = stage(spark, measured, "quality-measures")
    rates = host_rates(measured.select(F.col(host).alias("host"), "base_failed"))
    # Once written, the rates have a known size: while they are small, the
    # planner sends them to the texts, which then stay where they are.
    rates = stage(spark, rates.select(F.col("host").alias("_host"), "host_failure_rate"), "host-rates")
    judged = measured.join(rates, F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host")
    poor = F.col("host_failure_rate") >= POOR_RATE
    return judged.withColumn("kept", ~F.col("base_failed") & ~(poor & strict_failed()))
