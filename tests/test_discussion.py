"""Reply trees, replies by parent and weekly shifts against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from forumtone.operators import replies, versions
from forumtone.plans import discussion, scoring
from forumtone.sources import tables

TREE = "id string, parent_id string"


def plain_depths(parents):
    """Walks up from every comment; None where the way is broken or circular."""
    found = {}
    for start in parents:
        at, steps, seen = start, 0, set()
        while True:
            up = parents.get(at)
            if at in seen or at not in parents or up is None:
                depth = None
                break
            seen.add(at)
            if up.startswith("t3_"):
                depth = steps
                break
            if not up.startswith("t1_"):
                depth = None
                break
            at, steps = up[3:], steps + 1
        found[start] = depth
    return found


def depths_of(spark, parents):
    comments = spark.createDataFrame(list(parents.items()), TREE).repartition(4)
    return {r.id: r.depth for r in replies.with_depth(comments, replies.answered_depths(comments)).collect()}


def test_depths_in_trees_with_broken_and_circular_ways(spark):
    parents = {
        "a": "t3_x", "b": "t1_a", "c": "t1_b", "d": "t1_b", "lost": "t1_gone", "below": "t1_lost",
        "none": None, "under": "t1_none", "odd": "b", "round1": "t1_round2", "round2": "t1_round1",
        "into": "t1_round1", "self": "t1_self", "case": "t1_A", "empty": "t1_", "": "t3_y",
    }
    found = depths_of(spark, parents)
    assert found == plain_depths(parents)
    assert (found["d"], found["into"], found["empty"]) == (2, None, 1)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    parents = {str(i): f"t1_{i - 1}" if i else "t3_x" for i in range(10_000)}
    rounds, stage = [], replies.storage.stage
    monkeypatch.setattr(replies.storage, "stage", lambda df, name: rounds.append(name) or stage(df, name))
    assert depths_of(spark, parents) == {str(i): i for i in range(10_000)}
    assert len(rounds) <= 16


def test_no_comments_have_no_depths(spark):
    assert depths_of(spark, {"x": None}) == {"x": None}
    none = spark.createDataFrame([], TREE)
    assert replies.with_depth(none, replies.answered_depths(none)).count() == 0


@pytest.fixture(scope="module")
def scored(spark, odd):
    rows = scoring.scored_tables(spark, odd, extra=("parent_id", "forum")).collect()
    assert rows
    return odd, rows


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_shares_by_depth(spark, scored):
    folder, rows = scored
    current = versions.current_comments(tables.comment_dump(spark, folder)).select("id", "parent_id").collect()
    depth = plain_depths({r.id: r.parent_id for r in current})
    groups = defaultdict(list)
    for r in rows:
        groups[depth[r.id]].append(r)
    got = {r.depth: r for r in discussion.sentiment_by_reply_depth(spark, folder).collect()}
    assert {k: r.comments for k, r in got.items()} == {k: len(g) for k, g in groups.items()}
    for k, g in groups.items():
        assert close(got[k].percent_pos, 100 * sum(r.pos for r in g) / len(g))
        assert close(got[k].percent_neg, 100 * sum(r.neg for r in g) / len(g))


def test_replies_by_parent(spark, scored):
    folder, rows = scored
    by_id = {r.id: r for r in rows}
    count, parents, pos, neg = Counter(), defaultdict(set), Counter(), Counter()
    for r in rows:
        up = by_id.get(r.parent_id[3:]) if r.parent_id and r.parent_id.startswith("t1_") else None
        if up:
            key = up.pos, up.neg
            count[key] += 1
            parents[key].add(up.id)
            pos[key] += r.pos
            neg[key] += r.neg
    got = discussion.reply_sentiment(spark, folder).collect()
    assert {(r.parent_pos, r.parent_neg): (r.parents, r.replies) for r in got} == {
        k: (len(parents[k]), n) for k, n in count.items()}
    for r in got:
        key = r.parent_pos, r.parent_neg
        assert close(r.percent_pos, 100 * pos[key] / count[key]) and close(r.percent_neg, 100 * neg[key] / count[key])


def plain_z(now, n, before, n0):
    p = (now + before) / (n + n0) if n0 else 0
    if not 0 < p < 1:
        return None
    z = (now / n - before / n0) / math.sqrt(p * (1 - p) * (1 / n + 1 / n0))
    return 0.0 if abs(z) < 1e-9 else z


def test_weekly_shifts(spark, scored):
    folder, rows = scored
    days = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        day = days[r.forum, date(1970, 1, 1) + timedelta(days=r.created_utc // 86400)]
        for i, x in enumerate((1, r.pos, r.neg)):
            day[i] += x
    got = {(r.forum, r.date): r for r in discussion.sentiment_shifts(spark, folder).collect()}
    assert set(got) == set(days)
    for (forum, day), (n, pos, neg) in days.items():
        earlier = [days.get((forum, day - timedelta(days=k)), (0, 0, 0)) for k in range(1, 8)]
        n0, pos0, neg0 = map(sum, zip(*earlier))
        r = got[forum, day]
        assert (r.comments, r.before_comments) == (n, n0)
        assert close(r.percent_pos, 100 * pos / n) and close(r.before_neg, 100 * neg0 / n0 if n0 else None)
        assert close(r.z_pos, plain_z(pos, n, pos0, n0)) and close(r.z_neg, plain_z(neg, n, neg0, n0))
