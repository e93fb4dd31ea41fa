"""SQL statements that state, over the raw input tables, what some queries
return.

Each statement lives in its own ``.sql`` file beside the plans and is named
after the query it describes. They read the input tables by name
(``comment_dump``, ``thread_dump``, ``comment_labels``), so any SQL engine
that registers the Parquet tables as views under those names can run them
and cross-check the Spark plans.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))

# Queries whose whole result a plain SQL statement can state.
STATED_QUERIES = (
    "current_comment_versions",
    "current_thread_versions",
    "filter_sarcasm",
    "filter_quotes",
    "derive_binary_labels",
    "join_labeled_comments",
    "join_attach_labels",
    "join_comment_submission",
    "label_class_counts",
    "label_conflicts",
    "thread_comment_counts",
    "validate_comment_dump",
    "sample_comments",
    "split_train_test",
    "label_coverage_by_day",
)


def statement(name: str) -> str:
    """The SQL text stating the result of query ``name``."""
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in STATED_QUERIES}
