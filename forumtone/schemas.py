"""Declared schemas of the input and output tables.

Declaring schemas avoids inference passes over large dumps and keeps ids
as text (inference turns ``0012345`` into ``12345``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COMMENT_DUMP = _schema(
    ("id", StringType()),
    ("parent_id", StringType()),
    ("link_id", StringType()),
    ("forum", StringType()),
    ("author", StringType()),
    ("author_flair_text", StringType()),
    ("body", StringType()),
    ("score", LongType()),
    ("controversiality", IntegerType()),
    ("created_utc", LongType()),
    ("edited", LongType()),
    ("retrieved_on", LongType()),
)
COMMENT_COLUMNS = [f.name for f in COMMENT_DUMP.fields]

THREAD_DUMP = _schema(
    ("id", StringType()),
    ("forum", StringType()),
    ("author", StringType()),
    ("title", StringType()),
    ("score", LongType()),
    ("num_comments", LongType()),
    ("pinned", BooleanType()),
    ("over_18", BooleanType()),
    ("created_utc", LongType()),
    ("retrieved_on", LongType()),
)
THREAD_COLUMNS = [f.name for f in THREAD_DUMP.fields]

COMMENT_LABELS = _schema(
    ("Input_id", StringType()),
    ("labeldjt", IntegerType()),
    ("annotator", StringType()),
)

COMMENT_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("ingested_at", TimestampType()),
)

TERM_WEIGHTS = _schema(
    ("term", StringType()),
    ("pos_weight", DoubleType()),
    ("neg_weight", DoubleType()),
)

MODEL_HEADS = _schema(
    ("head", StringType()),
    ("intercept", DoubleType()),
    ("threshold", DoubleType()),
)

# Parsed feed rows: feed position, the twelve comment fields, arrival time.
PARSED_LINES = StructType(
    [StructField("file_name", StringType(), True), StructField("line_no", LongType(), True)]
    + list(COMMENT_DUMP.fields)
    + [StructField("ingested_at", TimestampType(), True)]
)

QUARANTINE = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("reason", StringType()),
)

# The scored table, in the column order it is written.
SCORED = _schema(
    ("id", StringType()),
    ("body", StringType()),
    ("created_utc", LongType()),
    ("author_flair_text", StringType()),
    ("title", StringType()),
    ("comment_score", LongType()),
    ("story_score", LongType()),
    ("pos", DoubleType()),
    ("pinned", BooleanType()),
    ("neg", DoubleType()),
)
SCORED_COLUMNS = [f.name for f in SCORED.fields]

# Long form of the five reports.
REPORT_ROWS = _schema(
    ("report", StringType()),
    ("key", StringType()),
    ("percent_pos", DoubleType()),
    ("percent_neg", DoubleType()),
)

DATE = DateType()

TABLE_SCHEMAS = {
    "comment_dump": COMMENT_DUMP,
    "thread_dump": THREAD_DUMP,
    "comment_labels": COMMENT_LABELS,
    "review_labels": COMMENT_LABELS,
    "comment_lines": COMMENT_LINES,
    "term_weights": TERM_WEIGHTS,
    "model_heads": MODEL_HEADS,
}
