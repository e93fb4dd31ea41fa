"""Term statistics, the feature vocabulary and binary term features.

Document frequencies are a ``groupBy(term)`` over the distinct terms of
each row, combined map side, so frequent terms cost one partial count per
task. Only the kept vocabulary, capped at ``MAX_VOCABULARY`` terms, ever
reaches the driver (as MLlib's vocabulary model needs it there).
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumtone.functions import text
from forumtone.sources import storage

# Terms must occur in at least this many rows to enter the vocabulary.
MIN_DOC_FREQ = 5
# Largest vocabulary (MLlib's CountVectorizer default).
MAX_VOCABULARY = 262_144
# Most words that a search for top terms compares every word with. With more (where
# most words are equally rare) all terms are counted.
MAX_FREQUENT_WORDS = 5_000
# MLlib refuses an empty vocabulary. This stands in for one: terms hold no space.
NO_TERM = " "


def term_frequencies(comments: DataFrame, body: str = "body") -> DataFrame:
    """Per distinct term: ``doc_freq`` (rows containing it) and ``term_freq``
    (occurrences). Rows with no terms contribute nothing.

    Each row's terms are sorted, so that an occurrence is its row's first one if
    it differs from the term before. Both figures then come from one count by term.
    """
    rows = text.with_terms(comments.select(body), body, "terms").select(F.sort_array("terms").alias("terms"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("terms"))
    marked = F.zip_with("terms", before, lambda term, last: F.when(
        term.isNotNull(), F.struct(term.alias("term"), (~term.eqNullSafe(last)).alias("first"))))
    each = text.explode_terms(rows.select(marked.alias("terms")), "terms").select("term.*")
    return each.groupBy("term").agg(
        F.count_if("first").alias("doc_freq"), F.count(F.lit(1)).alias("term_freq")
    )


def document_frequencies(rows: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Per term, the number of rows whose term list contains it."""
    return (
        text.explode_terms(rows, terms_col, distinct=True)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )


def top_terms(comments: DataFrame, k: int, body: str = "body") -> DataFrame:
    """The ``k`` terms in the most rows, with ``doc_freq``; ties by term.

    A term is in no more rows than any word in it. So words are counted first,
    and only terms made of words that are frequent enough are built and counted.
    """
    rows = storage.stage(comments.select(text.tokens(body).alias("tokens")), "top-tokens")
    words = storage.stage(document_frequencies(rows.select(text.unigrams("tokens").alias("terms"))), "top-words")
    best = words.orderBy(F.desc("doc_freq")).limit(k).select("doc_freq").collect()
    least = min(r["doc_freq"] for r in best) if len(best) == k else 0
    # A word can hold '_' itself and then equals a pair, so its parts are what counts.
    parts = words.select(F.explode(F.split("term", "_")).alias("part"), "doc_freq").groupBy("part").agg(
        F.sum("doc_freq").alias("most")).where(F.col("most") >= least)
    frequent = [r["part"] for r in parts.select("part").limit(MAX_FREQUENT_WORDS + 1).collect()]
    tokens = F.col("tokens")
    if len(frequent) <= MAX_FREQUENT_WORDS:
        # A stop mark in the place of a rare word ends the terms around it.
        tokens = F.transform(tokens, lambda t: F.when(
            F.forall(F.split(t, "_"), lambda part: part.isin("", *frequent)), t).otherwise("."))
    kept = rows.select(tokens.alias("tokens")).select(text.terms_from_tokens("tokens").alias("terms"))
    return document_frequencies(kept).orderBy(F.desc("doc_freq"), F.asc("term")).limit(k)


def fit_vocabulary(
    rows: DataFrame,
    terms_col: str = "terms",
    min_df: int = MIN_DOC_FREQ,
    max_size: int = MAX_VOCABULARY,
) -> DataFrame:
    """Kept terms with ``term_index`` from 0: doc_freq descending, then term.

    The cap is a top-k (``orderBy`` + ``limit`` runs as a per-task top-k
    merged once), so the candidate set is never gathered whole.
    """
    df = document_frequencies(rows, terms_col).where(F.col("doc_freq") >= min_df)
    top = df.orderBy(F.desc("doc_freq"), F.asc("term")).limit(max_size)
    w = Window.orderBy(F.desc("doc_freq"), F.asc("term"))
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("term_index"), "term", "doc_freq"
    )


def vocabulary_model(
    vocabulary: DataFrame, terms_col: str = "terms", features_col: str = "features"
) -> CountVectorizerModel:
    """MLlib binary vectoriser over a fitted vocabulary table, whose size the
    fit has bounded. An empty vocabulary marks nothing in any text."""
    rows = vocabulary.orderBy("term_index").select("term").collect()
    terms = [r["term"] for r in rows] or [NO_TERM]
    return CountVectorizerModel.from_vocabulary(
        terms, inputCol=terms_col, outputCol=features_col, binary=True
    )


def vocabulary_terms(model: CountVectorizerModel) -> list[str]:
    """The terms of a vectoriser by index, none for an empty vocabulary."""
    return [t for t in model.vocabulary if t != NO_TERM]


def vocabulary_table(spark: SparkSession, model: CountVectorizerModel,
                     doc_freq: DataFrame | None = None) -> DataFrame:
    """The vocabulary of a model as (term_index, term[, doc_freq])."""
    rows = [(i, t) for i, t in enumerate(vocabulary_terms(model))]
    vocab = spark.createDataFrame(rows, "term_index int, term string")
    if doc_freq is not None:
        vocab = vocab.join(doc_freq.select("term", "doc_freq"), "term", "left").select(
            "term_index", "term", "doc_freq"
        )
    return vocab


def binary_features_long(
    rows: DataFrame, vocabulary: DataFrame, key: str = "id", terms_col: str = "terms"
) -> DataFrame:
    """Long form of binary features: one row per row key and distinct
    vocabulary term present, with ``term_index`` and value 1.0.

    The vocabulary is capped at ``MAX_VOCABULARY`` rows, so it is broadcast.
    """
    exploded = text.explode_terms(rows, terms_col, key, distinct=True)
    v = F.broadcast(vocabulary.select("term", "term_index"))
    return exploded.join(v, "term", "inner").select(
        key, "term_index", "term", F.lit(1.0).alias("value")
    )
