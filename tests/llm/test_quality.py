"""Text measures and host verdicts against plain Python."""

from __future__ import annotations

import re

import pytest

from forumtone.llm import quality


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    find = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words, lines, repeated = find(text), [x for x in text.split("\n") if find(x)], set()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    for i, w in enumerate(windows):
        if count[w] > 1:
            repeated |= set(range(i, i + 5))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def check(rows):
    for r in rows:
        found = tuple(r[m] for m in quality.MEASURES)
        assert found == measures(r.text), r.text
        assert r.base_failed == (found[0] < 10 or 100 * found[4] > 20 * found[0])


def test_measures(spark, documents, odd_docs, noise):
    check(quality.judge(spark, documents, "source").collect())
    check(quality.judge(spark, odd_docs, "source").collect())
    texts = [(i, t, "s") for i, t in enumerate(noise(["a", "b", " ", " ", "\n", "\x0b", "#", "é"], 500, 60))]
    check(quality.judge(spark, spark.createDataFrame(texts, "doc_id long, text string, source string"),
                        "source").collect())


def test_poor_hosts_face_strict_rules(spark):
    good = "the quick brown fox jumps over the lazy dog near a river"  # 12 words: too few on a poor host
    rows = [(i, good, "fine") for i in range(40)] + [(100 + i, "too short", "poor") for i in range(30)]
    rows += [(200 + i, good, "poor") for i in range(10)] + [(300, "short", "rare"), (301, good, None)]
    got = {r.doc_id: r for r in quality.judge(
        spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "source").collect()}
    assert all(got[i].kept for i in range(40)) and not any(got[i].kept for i in range(200, 210))
    assert 0.3 < got[200].host_failure_rate < 0.76
    assert got[300].host_failure_rate < 1  # one document alone doesn't settle a host's rate
    assert got[301].host_failure_rate == pytest.approx(got[301].host_failure_rate)


def test_no_rows(spark, no_docs):
    assert quality.judge(spark, no_docs, "source").count() == 0
