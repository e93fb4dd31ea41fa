"""Each SQL statement, run by DuckDB over the same Parquet tables, returns
the same rows as its Spark query, as a multiset."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from forumtone.plans import quality, queries, statements

SPARK_QUERIES = {
    "current_comment_versions": queries.current_comment_versions,
    "current_thread_versions": queries.current_thread_versions,
    "filter_sarcasm": queries.filter_sarcasm,
    "filter_quotes": queries.filter_quotes,
    "derive_binary_labels": queries.derive_binary_labels,
    "join_labeled_comments": queries.join_labeled_comments,
    "join_attach_labels": queries.join_attach_labels,
    "join_comment_submission": queries.join_comment_submission,
    "label_class_counts": quality.label_class_counts,
    "label_conflicts": quality.label_conflicts,
    "thread_comment_counts": quality.thread_comment_counts,
    "validate_comment_dump": quality.validate_comment_dump,
    "sample_comments": queries.sample_comments,
    "split_train_test": queries.split_train_test,
    "label_coverage_by_day": queries.label_coverage_by_day,
}

TABLES = ("comment_dump", "thread_dump", "comment_labels")


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, round(value, 9) if not math.isnan(value) else "nan")
    if isinstance(value, (list, tuple)):
        return (2, tuple(_key(v) for v in value))
    return (3, str(type(value)), value)


def _normal(rows):
    return sorted(tuple(_key(v) for v in row) for row in rows)


def _duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def test_every_statement_has_a_query():
    assert set(statements.STATED_QUERIES) == set(SPARK_QUERIES)


@pytest.mark.parametrize("name", statements.STATED_QUERIES)
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_statement_matches_query(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    got = [tuple(r) for r in SPARK_QUERIES[name](spark, tables_dir).collect()]
    want = _duck(tables_dir, statements.statement(name))
    assert len(got) == len(want)
    assert _normal(got) == _normal(want)
