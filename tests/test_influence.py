"""Influence of authors against plain Python, over made-up discussions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from forumtone.plans import discussion


def plain_influence(counts):
    """Follows the influence passed on for 400 rounds."""
    authors = sorted({a for pair in counts for a in pair})
    given = Counter()
    for (replier, _), n in counts.items():
        given[replier] += n
    rank = dict.fromkeys(authors, 1 / len(authors))
    for _ in range(400):
        idle = sum(r for a, r in rank.items() if not given[a])
        following = dict.fromkeys(authors, (0.15 + 0.85 * idle) / len(authors))
        for (replier, author), n in counts.items():
            following[author] += 0.85 * rank[replier] * n / given[replier]
        rank = following
    return rank


def test_authors_against_plain_python(spark):
    """With a hot author, unknown authors, answers to oneself, and replies to
    comments that are gone or to threads."""
    draw = random.Random(11)
    names = [f"user{i}" for i in range(12)] + [None, "[deleted]"]
    comments = [("c0", "t3_x", "user0")]
    for i in range(1, 400):
        above = draw.choice(["t1_c0", f"t1_c{draw.randrange(i)}", "t1_gone", "t3_c1", None])
        comments.append((f"c{i}", above, draw.choice(names)))
    scored = {c: (float(draw.random() < 0.4), float(draw.random() < 0.3)) for c, *_ in comments if draw.random() < 0.7}
    author_of = {c: a for c, _, a in comments}
    counts, repliers, flags = Counter(), defaultdict(set), defaultdict(list)
    for c, above, replier in comments:
        author = author_of.get(above[3:]) if above and above.startswith("t1_") else None
        if author in (None, "[deleted]", replier) or replier in (None, "[deleted]"):
            continue
        counts[replier, author] += 1
        repliers[author].add(replier)
        flags[author] += [scored[c]] if c in scored else []
    links = discussion.reply_links(
        spark.createDataFrame(comments, "id string, parent_id string, author string"),
        spark.createDataFrame([(c, *p) for c, p in scored.items()], "id string, pos double, neg double"))
    got = {r.author: r for r in discussion.authors_by_influence(links).collect()}
    want = plain_influence(counts)
    assert got.keys() == want.keys()
    assert sum(r.influence for r in got.values()) == pytest.approx(1)
    for a, r in got.items():
        assert r.influence == pytest.approx(want[a], rel=1e-4)
        assert (r.replies, r.repliers) == (sum(n for (_, x), n in counts.items() if x == a), len(repliers[a]))
        for column, part in (("percent_pos", 0), ("percent_neg", 1)):
            values = [f[part] for f in flags[a]]
            assert r[column] == (pytest.approx(100 * sum(values) / len(values)) if values else None)


def test_without_replies_there_are_no_authors(spark):
    none = spark.createDataFrame([], "id string, parent_id string, author string, pos double, neg double")
    assert discussion.authors_by_influence(discussion.reply_links(none, none)).count() == 0
