"""Scoring comments with linear sentiment heads over binary term features.

A head is an intercept, a threshold and one weight per term. The margin of
a comment is the intercept plus the weights of the distinct terms of its
body; the probability is the logistic of the margin, and the prediction is
1.0 when the probability exceeds the head's threshold.

Plan: the weight table holds one row per vocabulary term, so its size is
bounded by the vocabulary cap and checked before it is sent to every task.
There the distinct terms of each comment are looked up while they are built,
so scoring adds neither rows nor a shuffle. Beyond the bound the terms are
exploded, joined to the weight table by a shuffle and summed back per comment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.functions import text

# Largest weight table that is sent to every task (one row per term;
# the vocabulary cap is 262,144 terms).
MAX_BROADCAST_TERMS = 1_000_000
# Largest number of heads read into the driver.
MAX_HEADS = 64


@dataclass(frozen=True)
class Head:
    """One linear head: name, intercept and probability cut-off."""

    name: str
    intercept: float
    threshold: float

    @property
    def weight_column(self) -> str:
        return f"{self.name}_weight"


def read_heads(model_heads: DataFrame) -> list[Head]:
    """The heads of a model table (a handful of rows, checked)."""
    rows = model_heads.select("head", "intercept", "threshold").limit(MAX_HEADS + 1).collect()
    if len(rows) > MAX_HEADS:
        raise ValueError(f"more than {MAX_HEADS} heads in the model table")
    return [Head(r["head"], float(r["intercept"]), float(r["threshold"])) for r in rows]


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def prediction(margin: Column, head: Head) -> Column:
    """1.0 when the head's probability strictly exceeds its threshold."""
    return F.when(probability(margin) > F.lit(head.threshold), 1.0).otherwise(0.0)


def weighted_sums(
    comments: DataFrame,
    weights: DataFrame,
    heads: list[Head],
    key: str = "id",
    body: str = "body",
    terms_col: str | None = None,
) -> DataFrame:
    """Per key: ``matched_terms`` and the summed weight of each head over the
    distinct terms of the body that have a weight. Keys without any
    weighted term are absent."""
    if terms_col is None:
        comments = text.with_terms(comments.select(key, body), body, "_terms")
        terms_col = "_terms"
    exploded = text.explode_terms(comments, terms_col, key, distinct=True)
    w = weights.select("term", *[h.weight_column for h in heads])
    matched = exploded.join(w, "term", "inner")
    return matched.groupBy(key).agg(
        F.count("*").cast("int").alias("matched_terms"),
        *[F.sum(h.weight_column).alias(f"_{h.name}_sum") for h in heads],
    )


def _known_weights(weights: DataFrame, heads: list[Head]) -> tuple[list[str], np.ndarray] | None:
    """The terms in order and, for each, its number of rows and its summed weight for
    each head; None for more terms than every task should hold."""
    sums = [F.coalesce(F.sum(h.weight_column), F.lit(0.0)).cast("double").alias(h.weight_column) for h in heads]
    each = weights.where(F.col("term").isNotNull()).groupBy("term").agg(F.count(F.lit(1)).alias("_rows"), *sums)
    rows = each.limit(MAX_BROADCAST_TERMS + 1).toArrow().sort_by("term")
    if len(rows) > MAX_BROADCAST_TERMS:
        return None
    return rows["term"].to_pylist(), np.array([c.to_numpy() for c in rows.columns[1:]], np.float64)


def with_margins(
    comments: DataFrame,
    weights: DataFrame,
    heads: list[Head],
    key: str = "id",
    body: str = "body",
    terms_col: str | None = None,
) -> DataFrame:
    """Adds ``matched_terms`` and ``<head>_margin`` to comments with a unique
    ``key``. A NULL or empty body has no terms, so its margin is the
    intercept."""
    known = _known_weights(weights, heads) if terms_col is None else None
    if known is not None:
        out = comments.withColumn("_sums", text.weigh_terms(body, *known))
        matched, *sums = (F.col("_sums")[i] for i in range(len(heads) + 1))
    else:
        out = comments.join(weighted_sums(comments, weights, heads, key, body, terms_col), key, "left")
        matched, *sums = (F.coalesce(F.col(c), F.lit(0)) for c in ("matched_terms", *(f"_{h.name}_sum" for h in heads)))
    margins = [(F.lit(h.intercept) + s).alias(f"{h.name}_margin") for h, s in zip(heads, sums)]
    return out.select(*comments.columns, matched.cast("int").alias("matched_terms"), *margins)


def with_predictions(comments: DataFrame, weights: DataFrame, heads: list[Head],
                     key: str = "id", body: str = "body") -> DataFrame:
    """Adds one 0/1 prediction column per head, named after the head."""
    m = with_margins(comments, weights, heads, key, body)
    preds = [prediction(F.col(f"{h.name}_margin"), h).alias(h.name) for h in heads]
    return m.select(*comments.columns, *preds)


def head_rows(comments: DataFrame, weights: DataFrame, heads: list[Head],
              key: str = "id", body: str = "body") -> DataFrame:
    """Long form: one row per comment and head with probability and
    prediction."""
    m = with_margins(comments, weights, heads, key, body)
    per_head = F.explode(F.array(*[
        F.struct(
            F.lit(h.name).alias("head"),
            probability(F.col(f"{h.name}_margin")).alias("probability"),
            prediction(F.col(f"{h.name}_margin"), h).alias("prediction"),
        )
        for h in heads
    ])).alias("h")
    return m.select(key, per_head).select(key, "h.head", "h.probability", "h.prediction")
