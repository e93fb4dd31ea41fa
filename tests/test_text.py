"""Text chain: worked examples, whole tables against a plain-Python
version, and properties over generated text."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from forumtone.functions import text
from forumtone.sources import tables

# (input, tokens, terms), space separated
EXAMPLES = [
    ("Hello, world!", "hello , world !", "hello world"),
    ("The vote is in. We won", "the vote is in . we won",
     "the vote is in we won the_vote vote_is is_in we_won the_vote_is vote_is_in"),
    ("Don't re-elect\tthem", "don't re-elect them",
     "don't re-elect them don't_re-elect re-elect_them don't_re-elect_them"),
    ("wait,what 3.5", "wait,what 3.5", "wait,what 3.5 wait,what_3.5"),
    ("It costs $5 (50%)", "it costs 5 50",
     "it costs 5 50 it_costs costs_5 5_50 it_costs_5 costs_5_50"),
    ("See [this post](https://example.com/a)", "see this post",
     "see this post see_this this_post see_this_post"),
    ("go www.example.org, now", "go now", "go now go_now"),
    ("[a](http://x.com) and [b](http://y.com)", "and b", "and b and_b"),
    ("ok.usually fine", "fine", "fine"),
    ("EXAMPLE.COM https://t.co/x", "example.com https://t.co/x",
     "example.com https://t.co/x example.com_https://t.co/x"),
    ("Café a\rb", "caf ab", "caf ab caf_ab"),
    ("No way!!!", "no way ! ! !", "no way no_way"),
    ("a - b", "a b", "a b a_b"),
    ("x &amp; y", "x amp ; y", "x amp y x_amp"),
    ("a_b a b", "a_b a b", "a_b a b a_b_a a_b a_b_a_b"),
    ("", "", ""),
    ("Hi. **bold** text", "hi . bold text", "hi bold text bold_text"),
    ("_a_ x __b__ y", "a x b y", "a x b y a_x x_b b_y a_x_b x_b_y"),
    ("a b.com c", "a c", "a c a_c"),
]


def _split(s):
    return s.split(" ") if s else []


def _run(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    out = text.with_terms(df.withColumn("tokens", text.tokens("body")))
    out = out.select(
        "i", "tokens", "terms",
        text.strip_links("body").alias("links"),
        text.normalize("body").alias("norm"),
        text.unigrams("tokens").alias("uni"),
        text.bigrams("tokens").alias("bi"),
        text.trigrams("tokens").alias("tri"),
        text.clean_text("tokens").alias("clean"),
    )
    return {r["i"]: r for r in out.collect()}


def test_examples(spark):
    got = _run(spark, [e[0] for e in EXAMPLES])
    for i, (body, toks, terms) in enumerate(EXAMPLES):
        assert got[i]["tokens"] == _split(toks), body
        assert got[i]["terms"] == _split(terms), body
        assert got[i]["clean"] == toks, body


def test_links_and_normalize_examples(spark):
    got = _run(spark, ["See [this post](https://example.com/a)",
                       "[a](http://x.com) and [b](http://y.com)",
                       "line one [x\n](http://a.com)", "Café a\rb\tc\nd"])
    assert got[0]["links"] == "See this post"
    assert got[1]["links"] == " and [b"
    # the anchor does not cross a line feed, so the link stays; the bare
    # address inside it is deleted
    assert got[2]["links"] == "line one [x\n"
    assert got[3]["norm"] == "caf ab c d"


def test_null_body(spark):
    got = _run(spark, [None])[0]
    assert got["tokens"] == [] and got["terms"] == [] and got["clean"] == ""
    assert got["links"] is None and got["norm"] is None


@pytest.mark.parametrize("table_dir", ["odd", "sf0.01"])
def test_whole_table_matches_plain_python(spark, data_root, table_dir):
    d = os.path.join(data_root, table_dir)
    rows = tables.comment_dump(spark, d).select("body").distinct()
    got = text.with_terms(rows.select(
        "body", text.normalize("body").alias("norm"), text.tokens("body").alias("tokens")
    )).collect()
    assert got
    for r in got:
        assert r["norm"] == brute.normalize(r["body"])
        assert r["tokens"] == brute.tokens(r["body"])
        assert r["terms"] == brute.terms(r["body"])


words = st.text(alphabet="abcXY09_-'.,!?:;$()[] \t\n\r é", max_size=60)


@settings(max_examples=25, deadline=None)
@given(st.lists(words, min_size=1, max_size=8))
def test_properties(spark, bodies):
    got = _run(spark, bodies)
    for i, body in enumerate(bodies):
        r = got[i]
        assert r["tokens"] == brute.tokens(body)
        assert r["terms"] == brute.terms(body)
        # n-grams never contain a stop mark, and the term list is the three
        # n-gram lists in order
        for g in r["bi"] + r["tri"]:
            assert not any(s in g.split("_") for s in brute.STOPS)
        assert r["terms"] == r["uni"] + r["bi"] + r["tri"]
        assert len(r["bi"]) <= max(len(r["uni"]) - 1, 0)


def test_terms_depend_only_on_body(spark, sf001):
    df = tables.comment_dump(spark, sf001).select("id", "body")
    a = text.with_terms(df).select("body", "terms").distinct()
    assert a.count() == df.select("body").distinct().count()
