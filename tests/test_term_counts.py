"""Counting terms over many comments."""

from pyspark.sql import functions as F

from forumtone.operators import features, versions
from forumtone.sources import tables

# Made up for the test. "a_b" is a word here and a pair there.
BODIES = ["a b a b", "a_b a", "b c. a b", "a_b!", "rare words here", "c", "", None, "a b c", "x_a b"]


def _comments(spark):
    return spark.createDataFrame([(str(i), body) for i, body in enumerate(BODIES)], "id string, body string")


def test_top_terms_are_those_of_the_whole_count(spark):
    counted = features.term_frequencies(_comments(spark))
    for k in (1, 3, 5, 100):
        best = counted.orderBy(F.desc("doc_freq"), "term").limit(k)
        found = features.top_terms(_comments(spark), k)
        assert [tuple(r) for r in found.collect()] == [tuple(r) for r in best.select("term", "doc_freq").collect()]


def test_repeated_terms_count_once_per_comment(spark):
    found = {r.term: (r.doc_freq, r.term_freq) for r in features.term_frequencies(_comments(spark)).collect()}
    assert found["a_b"] == (5, 6)


def test_terms_are_counted_in_small_parts(spark, sf001):
    dump = tables.comment_dump(spark, sf001)
    parts = tables.finely(versions.current_bodies(dump), dump).rdd.getNumPartitions()
    assert parts >= 16 * dump.rdd.getNumPartitions()
