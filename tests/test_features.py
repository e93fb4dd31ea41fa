"""The vocabulary, binary features and training sets against plain Python."""

from __future__ import annotations

import brute
from forumtone.plans import training as training_plan
from forumtone.sources import tables

from test_scoring_job import COMMENT_ORDER, _current


def _plain(spark, tables_dir):
    comments = _current([r.asDict() for r in tables.comment_dump(spark, tables_dir).collect()],
                        COMMENT_ORDER)
    labelled = [(r.Input_id, r.labeldjt) for r in tables.comment_labels(spark, tables_dir).collect()
                if r.Input_id in comments]
    doc_freq = {}
    for cid, _ in labelled:
        for t in set(brute.terms(comments[cid]["body"])):
            doc_freq[t] = doc_freq.get(t, 0) + 1
    kept = sorted(((t, n) for t, n in doc_freq.items() if n >= 5), key=lambda x: (-x[1], x[0]))
    return comments, labelled, kept


def test_vocabulary_and_binary_features(spark, sf001):
    comments, _, kept = _plain(spark, sf001)
    vocab = training_plan.fit_vocabulary(spark, sf001).collect()
    assert [(r.term_index, r.term, r.doc_freq) for r in sorted(vocab, key=lambda r: r.term_index)] \
        == [(i, t, n) for i, (t, n) in enumerate(kept)]
    index = {t: i for i, (t, _) in enumerate(kept)}
    want = sorted((cid, index[t], t, 1.0) for cid, c in comments.items()
                  for t in set(brute.terms(c["body"])) if t in index)
    got = sorted(tuple(r) for r in training_plan.vectorize_binary(spark, sf001).collect())
    assert got == want


def test_training_sets(spark, sf001):
    comments, labelled, kept = _plain(spark, sf001)
    vocab = {t for t, _ in kept}
    want = []
    for cid, lab in labelled:
        present = sorted(set(brute.terms(comments[cid]["body"])) & vocab) or [None]
        for head, target in (("pos", int(lab == 1)), ("neg", int(lab == -1))):
            want += [(head, cid, target, t) for t in present]
    got = [tuple(r) for r in training_plan.project_training_sets(spark, sf001).collect()]
    key = lambda r: (r[0], r[1], r[2], r[3] or "")
    assert sorted(got, key=key) == sorted(want, key=key)
