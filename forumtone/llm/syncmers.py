"""Document fingerprints from closed syncmers.

A run of SPAN words is an anchor if the smallest of its inner word pairs
(by hash) is the first or the last one. Whether it is depends on the run
alone, so two texts that share a passage share its anchors, wherever it
stands. A fingerprint holds all anchors of a text in order, with their places.
Two texts are as alike as the share of anchors that they have in common, each
with the same anchor at the same distance after it: a passage matches wherever
it stands, but not its words in another order. All of it is DataFrame
expressions within a row.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumtone.llm.quality import words_of

#: Words of an anchor.
SPAN = 6


def with_anchors(docs: DataFrame, text: str, anchors: str) -> DataFrame:
    """Adds an array of (place, code) structs: the word where each anchor of
    the text begins, and its 32-bit hash. A text with fewer words than an
    anchor is one anchor; a text without words has none."""
    pairs = F.when(F.size("_words") >= SPAN, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 2),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1))))
    inner = [lambda i, k=k: F.get("_pairs", i + k) for k in range(SPAN - 1)]
    smallest = lambda i: F.least(*(f(i) for f in inner))
    is_anchor = lambda i: smallest(i) == F.least(inner[0](i), inner[-1](i))
    code = lambda i: F.hash(*(F.get("_pairs", i + k) for k in range(0, SPAN - 1, 2)), F.get("_pairs", i + SPAN - 2))
    places = F.filter(F.sequence(F.lit(0), F.size("_words") - SPAN), is_anchor)
    long_text = F.transform(places, lambda i: F.struct(i.alias("place"), code(i).alias("code")))
    short = F.array(F.struct(F.lit(0).alias("place"), F.hash("_words").alias("code")))
    none = F.array().cast("array<struct<place:int,code:int>>")
    return (
        docs.withColumn("_words", words_of(F.col(text)))
        .withColumn("_pairs", pairs)
        .withColumn(anchors, F.when(F.size("_words") >= SPAN, long_text)
                    .when(F.size("_words") > 0, short).otherwise(none))
        .drop("_words", "_pairs")
    )


def links(anchors: str) -> Column:
    """A hash of each anchor, its distance to the next one, and that one. The
    last anchor stands alone."""
    following = lambda i: F.get(anchors, i + 1)
    return F.transform(anchors, lambda a, i: F.xxhash64(
        a["code"], following(i)["place"] - a["place"], following(i)["code"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of common links among all of both texts, repeated ones counted as
    often as they occur: 1 for equal texts, near 0 for unrelated ones. Two
    texts without links are alike."""
    # The last bit tells whose link it is, so those of a come before equal ones of b.
    marked = lambda links, bit: F.transform(links, lambda x: F.shiftleft(x, 1) + bit)
    state = lambda link, left, shared: F.struct(link.alias("link"), left.alias("left"), shared.alias("shared"))

    def step(s: Column, x: Column) -> Column:
        link = F.shiftright(x, 1)
        left = F.when(s["link"] == link, s["left"]).otherwise(0)
        of_b = x.bitwiseAND(F.lit(1)).cast("int")
        match = F.least(left, of_b)
        return state(link, left + 1 - of_b - match, s["shared"] + match)

    first = state(F.lit(None).cast("long"), F.lit(0), F.lit(0))
    shared = F.aggregate(F.sort_array(F.concat(marked(a, 0), marked(b, 1))), first, step, lambda s: s["shared"])
    return F.transform(F.array(shared), lambda n: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        n / (F.size(a) + F.size(b) - n)))[0]


def as_text(anchors: Column) -> Column:
    """Anchors as hexadecimal text: eight digits for the place, eight for the code."""
    return F.array_join(F.transform(anchors, lambda a: F.lpad(F.lower(F.hex(F.shiftleft(
        a["place"].cast("long"), 32) + a["code"].cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 16, "0")), "")


def with_next(docs: DataFrame, order: str) -> DataFrame:
    """Adds, for windows over ``_range`` by ``_last`` and ``order``, ranges of
    the order in which each row's successor is in the same range: the first
    row of a range also stands at the end of the one before (``_last`` true).
    After the last row comes the first."""
    # A stated number, as Spark would merge partitions of bare numbers into one.
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = docs.select(order).repartitionByRange(ranges, F.col(order)).groupBy(
        F.spark_partition_id()).agg(F.min(order).alias("first"))
    firsts = sorted(r["first"] for r in starts.collect())  # one number per partition
    inf = float("inf")
    splits = sorted({-inf, *map(float, firsts[1:]), inf})
    split = Bucketizer(splits=splits, inputCol="_key", outputCol="_range") if len(splits) > 2 else None
    # Large numbers may be equal as doubles. They then share a range, so the order
    # still holds, and each range begins with the least number that is in it.
    ranged = docs.withColumn("_key", F.col(order).cast("double"))
    ranged = split.transform(ranged) if split else ranged.withColumn("_range", F.lit(0.0))
    ranged = ranged.drop("_key").withColumn("_last", F.lit(False))
    filled, line = ranged.groupBy("_range").agg(F.min(order).alias("_first")), Window.orderBy("_range")
    before = F.coalesce(F.lag("_range").over(line), F.max("_range").over(
        line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    heads = filled.select("_first", before.alias("_before"))
    again = ranged.join(F.broadcast(heads), F.col(order) == F.col("_first")).withColumns(
        {"_range": F.col("_before"), "_last": F.lit(True)}).select(ranged.columns)
    return ranged.unionByName(again)


def fingerprint_pairs(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, whose last
    quarter is replaced by the beginning of the next document's text.

    docs: doc_id and text; other columns are ignored. Returns doc_id, n_chars,
    edited (text), fingerprint, edited_fingerprint, and near_edited and
    near_next: how alike the fingerprint is to that of the edited text and of
    the next document. Documents are in order of doc_id, those without one
    first; after the last comes the first. Among rows with the same doc_id the
    order is that of their texts. A null text counts as empty. An empty table
    gives no rows.
    """
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("order"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    line = Window.partitionBy("_range").orderBy("_last", "order", "text")
    cut = F.floor(F.length("text") / 4).cast("int")
    rows = (
        with_next(rows, "order")
        .withColumn("next_text", F.coalesce(F.lead("text").over(line), F.lit("")))
        .withColumn("edited", F.concat(
            F.left("text", F.length("text") - cut), F.left("next_text", cut)))
        .drop("next_text")
    )
    rows = with_anchors(with_anchors(rows, "text", "own"), "edited", "other")
    rows = rows.withColumns({"own_links": links("own"), "other_links": links("other")})
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "next_links", F.lead("own_links").over(line)).where("not _last")
    return rows.select(
        "doc_id", "n_chars", "edited", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own_links"), F.col("other_links")).alias("near_edited"),
        likeness(F.col("own_links"), F.col("next_links")).alias("near_next"))
