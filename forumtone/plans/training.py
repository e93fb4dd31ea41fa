"""The training job and the jobs built on trained heads.

Stages (each committed once and reused, see ``sources.storage``):

- ``labelled``: current comments joined once to their label rows, with
  term lists and both 0/1 targets, written as Parquet. Training reads this
  table, so the text work runs once and the lineage is cut;
- ``vocabulary``: terms in at least five labelled rows, saved both as a
  table and as MLlib's binary vectoriser;
- ``model_pos`` / ``model_neg``: cross-validated logistic heads saved with
  their thresholds, plus their quality figures;
- ``scored`` and the five reports, as in the stand-in jobs.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel, inheritable_thread_target

from forumtone.functions import text
from forumtone.operators import features, prepare, reports, scoring, training, versions
from forumtone.plans import reporting, scoring as scoring_plan
from forumtone.sources import storage, tables

StageHook = Callable[[str, storage.Commit], None]

LABELLED_STAGE = "labelled"
VOCABULARY_STAGE = "vocabulary"
#: Partitions of the rows that heads are fitted on. MLlib merges the sums of eight into two.
TRAINING_PARTITIONS = 8


def _model_stage(head: str) -> str:
    return f"model_{head}"


def _notify(on_stage: StageHook | None, name: str, done: storage.Commit) -> None:
    if on_stage is not None:
        on_stage(name, done)


# -- stages ----------------------------------------------------------------

def write_labelled(spark: SparkSession, comment_dump: DataFrame, labels: DataFrame,
                   out_dir: str, on_stage: StageHook | None = None,
                   sources: Mapping[str, str] | None = None) -> storage.Commit:
    """Labelled rows with their term lists, one per matching label row.
    ``sources`` identifies the content of both inputs, if the folder is kept."""

    def build(path: str) -> None:
        rows = prepare.labelled_rows(versions.current_labelled(comment_dump, labels), labels)
        text.with_terms(rows).write.mode(
            "errorifexists"
        ).parquet(path)

    done, _ = storage.materialize_once(spark, os.path.join(out_dir, LABELLED_STAGE), build, sources)
    _notify(on_stage, LABELLED_STAGE, done)
    return done


def read_labelled(spark: SparkSession, done: storage.Commit) -> DataFrame:
    return spark.read.parquet(done.path)


def write_vocabulary(spark: SparkSession, labelled: storage.Commit, out_dir: str,
                     on_stage: StageHook | None = None) -> storage.Commit:
    """Fits the vocabulary and saves it as a table and as MLlib's model."""

    def build(path: str) -> None:
        vocab = features.fit_vocabulary(read_labelled(spark, labelled))
        vocab.write.mode("errorifexists").parquet(os.path.join(path, "terms"))
        saved = spark.read.parquet(os.path.join(path, "terms"))
        model = features.vocabulary_model(saved)
        model.write().overwrite().save(os.path.join(path, "vectorizer"))

    done, _ = storage.materialize_once(
        spark, os.path.join(out_dir, VOCABULARY_STAGE), build, {"labelled": labelled.token}
    )
    _notify(on_stage, VOCABULARY_STAGE, done)
    return done


def load_vocabulary_table(spark: SparkSession, done: storage.Commit) -> DataFrame:
    return spark.read.parquet(os.path.join(done.path, "terms"))


def load_vectorizer(done: storage.Commit) -> CountVectorizerModel:
    return CountVectorizerModel.load(os.path.join(done.path, "vectorizer"))


def featurise(rows: DataFrame, vectorizer: CountVectorizerModel,
              terms_col: str = "terms") -> DataFrame:
    """Adds binary ``features`` over the saved vocabulary."""
    return vectorizer.setInputCol(terms_col).setOutputCol("features").transform(rows)


def training_rows(spark: SparkSession, labelled: storage.Commit, vectorizer: CountVectorizerModel) -> DataFrame:
    """The labelled rows as features, kept at hand for the fits.

    Each step of a fit adds up one gradient per partition, as long as the
    vocabulary, and Spark's driver gets the last sums. They are few as long as
    the partitions are; labelled rows are short and need no more.
    """
    rows = featurise(read_labelled(spark, labelled), vectorizer).select("id", "pos_label", "neg_label", "features")
    return rows.coalesce(TRAINING_PARTITIONS).persist(StorageLevel.MEMORY_AND_DISK)


def _save_head(spark: SparkSession, fit: training.HeadFit, vocabulary_size: int, path: str) -> None:
    """Writes a fitted head and its figures."""
    fit.model.write().overwrite().save(os.path.join(path, "model"))
    figures = spark.createDataFrame(
        [(fit.head, vocabulary_size, fit.train_rows, fit.test_rows, fit.cv_auc, fit.test_auc,
          [None if a is None else float(a) for a in fit.fold_auc])],
        "head string, vocabulary_size bigint, train_rows bigint, test_rows bigint, "
        "cv_auc double, test_auc double, fold_auc array<double>",
    )
    figures.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, "figures"))


def write_head(spark: SparkSession, head: str, labelled: storage.Commit,
               vocabulary: storage.Commit, out_dir: str,
               on_stage: StageHook | None = None,
               draws: str = prepare.HASHED) -> storage.Commit:
    """Cross-validates, refits and saves one head with its figures."""

    def build(path: str) -> None:
        vectorizer = load_vectorizer(vocabulary)
        rows = training_rows(spark, labelled, vectorizer)
        try:
            fit = training.fit_head(rows, head, draws)
        finally:
            rows.unpersist()
        _save_head(spark, fit, len(features.vocabulary_terms(vectorizer)), path)

    done, _ = storage.materialize_once(
        spark, os.path.join(out_dir, _model_stage(head)), build,
        {"labelled": labelled.token, "vocabulary": vocabulary.token, "draws": draws},
    )
    _notify(on_stage, _model_stage(head), done)
    return done


def load_head(done: storage.Commit) -> CrossValidatorModel:
    return CrossValidatorModel.load(os.path.join(done.path, "model"))


def head_figures(spark: SparkSession, done: storage.Commit) -> DataFrame:
    return spark.read.parquet(os.path.join(done.path, "figures"))


# -- the training job ------------------------------------------------------

def train_models(spark: SparkSession, comment_dump: DataFrame, labels: DataFrame,
                 out_dir: str, on_stage: StageHook | None = None,
                 draws: str = prepare.HASHED,
                 sources: Mapping[str, str] | None = None) -> dict[str, storage.Commit]:
    """Runs every training stage; returns the commits by stage name."""
    labelled = write_labelled(spark, comment_dump, labels, out_dir, on_stage, sources)
    vocabulary = write_vocabulary(spark, labelled, out_dir, on_stage)
    out = {LABELLED_STAGE: labelled, VOCABULARY_STAGE: vocabulary}
    for head in training.HEADS:
        out[_model_stage(head)] = write_head(spark, head, labelled, vocabulary, out_dir, on_stage,
                                             draws)
    return out


def saved_models(spark: SparkSession, out_dir: str) -> dict[str, storage.Commit]:
    """The newest vocabulary and heads that an earlier run saved in a folder."""
    found = {name: storage.latest_commit(spark, os.path.join(out_dir, name))
             for name in (VOCABULARY_STAGE, *map(_model_stage, training.HEADS))}
    missing = sorted(name for name, done in found.items() if done is None)
    if missing:
        raise FileNotFoundError(f"no finished {', '.join(missing)} in {out_dir}")
    return found


def load_models(commits: dict[str, storage.Commit]) -> tuple[CountVectorizerModel, dict[str, CrossValidatorModel]]:
    """The saved vectoriser and both heads."""
    return load_vectorizer(commits[VOCABULARY_STAGE]), {
        h: load_head(commits[_model_stage(h)]) for h in training.HEADS}


def training_summary(spark: SparkSession, commits: dict[str, storage.Commit]) -> DataFrame:
    parts = [head_figures(spark, commits[_model_stage(h)]) for h in training.HEADS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("head", "vocabulary_size", "train_rows", "test_rows", "cv_auc", "test_auc")


#: Settings that are fitted at once. Labelled rows are few, so a fit leaves most executors idle.
AT_ONCE = 6
#: Settings that are tried for each head.
SETTINGS = tuple(training.Setting(s, r) for s in (True, False) for r in (0.01, 0.1, 1.0))


def tune_models(spark: SparkSession, comment_dump: DataFrame, labels: DataFrame, out_dir: str,
                settings: Sequence[training.Setting] = SETTINGS,
                sources: Mapping[str, str] | None = None) -> DataFrame:
    """Fits each head under every setting and saves the one that ranks best in
    cross-validation, where ``saved_models`` finds it. One row of figures for
    each head and setting; the test half has no part in the choice."""
    labelled = write_labelled(spark, comment_dump, labels, out_dir, sources=sources)
    vocabulary = write_vocabulary(spark, labelled, out_dir)
    inputs = {"labelled": labelled.token, "vocabulary": vocabulary.token, "settings": repr(tuple(settings))}
    tried = []

    def build(head: str, path: str) -> None:
        vectorizer = load_vectorizer(vocabulary)
        rows = training_rows(spark, labelled, vectorizer)
        try:
            fit = inheritable_thread_target(spark)(lambda s: training.fit_head(rows, head, setting=s))
            with ThreadPoolExecutor(AT_ONCE) as pool:
                fits = dict(zip(settings, pool.map(fit, settings)))
        finally:
            rows.unpersist()
        chosen = training.best_setting({s: fit.cv_auc for s, fit in fits.items()})
        _save_head(spark, fits[chosen], len(features.vocabulary_terms(vectorizer)), path)
        figures = [(head, s.standardised, s.reg_param, fit.cv_auc, fit.test_auc, s == chosen)
                   for s, fit in fits.items()]
        spark.createDataFrame(
            figures, "head string, standardised boolean, reg_param double, cv_auc double, test_auc double, "
            "chosen boolean").coalesce(1).write.parquet(os.path.join(path, "settings"))

    for head in training.HEADS:
        done, _ = storage.materialize_once(
            spark, os.path.join(out_dir, _model_stage(head)), lambda path: build(head, path), inputs)
        tried.append(os.path.join(done.path, "settings"))
    return spark.read.parquet(*tried)


# -- scoring with trained heads --------------------------------------------

def score_with_heads(comments: DataFrame, vectorizer: CountVectorizerModel,
                     heads: dict[str, CrossValidatorModel]) -> DataFrame:
    """Adds ``pos``/``neg`` predictions and probabilities from the trained
    heads, applied side by side to the terms of the same rows (no join)."""
    models = {head: model.bestModel for head, model in heads.items()}
    weights = np.array([m.coefficients.toArray() for m in models.values()])
    df = comments.withColumn("_sums", text.weigh_terms("body", vectorizer.vocabulary, weights))
    added = []
    for i, (head, m) in enumerate(models.items()):
        chance = scoring.probability(F.col("_sums")[i] + F.lit(float(m.intercept)))
        added += [F.when(chance > F.lit(m.getThreshold()), 1.0).otherwise(0.0).alias(head),
                  chance.alias(f"{head}_probability")]
    return df.select(*comments.columns, *added)


def scored_with_trained(comment_dump: DataFrame, thread_dump: DataFrame,
                        vectorizer: CountVectorizerModel,
                        heads: dict[str, CrossValidatorModel], fraction: float = 1.0,
                        draws: str = prepare.HASHED, extra: tuple[str, ...] = ()) -> DataFrame:
    """The scored table with trained heads; ``extra`` comment columns or
    probabilities follow its ten columns."""
    c = versions.current_comments(comment_dump).select(
        "id", "body", "created_utc", "author_flair_text", "link_id", "score"
    )
    c = prepare.scorable(prepare.sample_comments(c, fraction, draws=draws))
    c = score_with_heads(c, vectorizer, heads)
    joined = prepare.join_comment_thread(c, versions.current_threads(thread_dump))
    return scoring_plan.project_scored(joined, extra)


def run_trained_scoring(spark: SparkSession, comment_dump: DataFrame, thread_dump: DataFrame,
                        commits: dict[str, storage.Commit], out_dir: str,
                        fraction: float = 1.0,
                        on_stage: StageHook | None = None,
                        draws: str = prepare.HASHED,
                        sources: Mapping[str, str] | None = None) -> storage.Commit:
    """Scores with the saved vocabulary and heads, loaded from their paths."""

    def scored() -> DataFrame:
        return scored_with_trained(comment_dump, thread_dump, *load_models(commits), fraction, draws)

    inputs = {"vocabulary": commits[VOCABULARY_STAGE].token, "fraction": repr(float(fraction)), "draws": draws}
    inputs |= {f"model_{h}": commits[_model_stage(h)].token for h in training.HEADS} | dict(sources or {})
    done, _ = scoring_plan.write_scored_stage(spark, scored, out_dir, inputs, on_stage)
    return done


def run_end_to_end(spark: SparkSession, comment_dump: DataFrame, thread_dump: DataFrame,
                   labels: DataFrame, out_dir: str,
                   on_stage: StageHook | None = None, fraction: float = 1.0,
                   draws: str = prepare.HASHED,
                   sources: Mapping[str, str] | None = None) -> DataFrame:
    """Train, score a ``fraction`` of the joined comments (all by default)
    with the trained heads, report."""
    scored = run_training_and_scoring(spark, comment_dump, thread_dump, labels, out_dir, on_stage,
                                      fraction, draws, sources)
    reporting.write_reports(spark, scored, out_dir, on_stage)
    return reporting.report_rows(spark, scored)


def run_training_and_scoring(spark: SparkSession, comment_dump: DataFrame, thread_dump: DataFrame,
                             labels: DataFrame, out_dir: str,
                             on_stage: StageHook | None = None, fraction: float = 1.0,
                             draws: str = prepare.HASHED,
                             sources: Mapping[str, str] | None = None) -> storage.Commit:
    """The stages up to the scored table. Training depends on comments and
    labels, scoring on comments and threads, so a change of one input redoes
    only what was built on it."""
    of = lambda *names: {n: v for n, v in (sources or {}).items() if n in names}
    commits = train_models(spark, comment_dump, labels, out_dir, on_stage, draws,
                           of("comment_dump", "comment_labels"))
    return run_trained_scoring(spark, comment_dump, thread_dump, commits, out_dir, fraction,
                               on_stage, draws, of("comment_dump", "thread_dump"))


# -- named jobs over a tables folder ---------------------------------------

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.comment_dump(spark, tables_dir), tables.comment_labels(spark, tables_dir)


def train_sentiment_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole training job; one row of figures per head."""
    out = storage.fresh_dir(spark, "train")
    commits = train_models(spark, *_inputs(spark, tables_dir), out)
    return training_summary(spark, commits)


def tune_sentiment_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole model selection job: both heads under several settings, the best
    ones saved. The same ``out_dir`` again reuses what is finished."""
    return tune_models(spark, *_inputs(spark, tables_dir), storage.job_dir(spark, "tune", out_dir),
                       sources=tables.fingerprints(spark, tables_dir, "comment_dump", "comment_labels"))


def _labelled_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    comment_dump, labels = _inputs(spark, tables_dir)
    rows = prepare.labelled_rows(versions.current_labelled(comment_dump, labels), labels)
    return text.with_terms(rows)


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms in at least five labelled rows, indexed from 0."""
    return features.fit_vocabulary(_labelled_terms(spark, tables_dir))


def vectorize_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary features of current comments over the vocabulary, long form."""
    vocab = fit_vocabulary(spark, tables_dir)
    current = versions.current_comments(tables.comment_dump(spark, tables_dir))
    rows = text.with_terms(current.select("id", "body")).select("id", "terms")
    return features.binary_features_long(rows, vocab)


def vocabulary_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits, saves over any older vocabulary, loads; returns loaded terms."""
    out = storage.fresh_dir(spark, "vocabulary")
    comment_dump, labels = _inputs(spark, tables_dir)
    labelled = write_labelled(spark, comment_dump, labels, out)
    done = write_vocabulary(spark, labelled, out)
    loaded = load_vectorizer(done)
    table = load_vocabulary_table(spark, done)
    vocab = features.vocabulary_table(spark, loaded)
    return vocab.join(table.select("term", "doc_freq"), "term", "left").select(
        "term_index", "term", "doc_freq"
    )


def project_training_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of each head's training table: (head, id, label, term).

    One row per head, labelled row and distinct vocabulary term in its body;
    a labelled row without any vocabulary term gives one row with term NULL.
    Identical labelled rows are handled once with a multiplicity and
    repeated at the end, so no row key is needed.
    """
    rows = _labelled_terms(spark, tables_dir)
    vocab = F.broadcast(features.fit_vocabulary(rows).select("term"))
    keys = ["id", "pos_label", "neg_label"]
    groups = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"), F.first("terms").alias("terms")
    )
    exploded = text.explode_terms(groups, "terms", *keys, "k", distinct=True)
    present = exploded.join(vocab, "term", "left_semi")
    empty = groups.join(present.select(*keys).distinct(), keys, "left_anti").select(
        *keys, "k", F.lit(None).cast("string").alias("term")
    )
    both = present.select(*keys, "k", "term").unionByName(empty)
    repeated = both.select(*keys, "term", F.explode(F.array_repeat(F.lit(1), F.col("k").cast("int"))))
    per_head = F.explode(F.array(
        F.struct(F.lit("pos").alias("head"), F.col("pos_label").alias("label")),
        F.struct(F.lit("neg").alias("head"), F.col("neg_label").alias("label")),
    )).alias("h")
    return repeated.select("id", "term", per_head).select(
        "h.head", "id", F.col("h.label").cast("int").alias("label"), "term"
    )


def _train_dir(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, dict]:
    out = storage.fresh_dir(spark, name)
    commits = train_models(spark, *_inputs(spark, tables_dir), out)
    return out, commits


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient per head and vocabulary term, plus the intercept."""
    _, commits = _train_dir(spark, tables_dir, "logistic")
    vocab = features.vocabulary_terms(load_vectorizer(commits[VOCABULARY_STAGE]))
    rows = []
    for h in training.HEADS:
        model = load_head(commits[_model_stage(h)])
        rows.extend((h, t, c) for t, c in training.coefficients(model, vocab))
    return spark.createDataFrame(rows, "head string, term string, coefficient double")


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of each validation fold per head, and their mean as fold 0."""
    _, commits = _train_dir(spark, tables_dir, "crossval")
    parts = []
    for h in training.HEADS:
        fig = head_figures(spark, commits[_model_stage(h)])
        folds = fig.select(
            "head", F.posexplode("fold_auc").alias("pos", "auc")
        ).select("head", (F.col("pos") + 1).cast("int").alias("fold"), "auc")
        mean = fig.select("head", F.lit(0).alias("fold"), F.col("cv_auc").alias("auc"))
        parts.append(folds.unionByName(mean))
    return parts[0].unionByName(parts[1])


def classifier_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the reloaded heads on every labelled comment."""
    out, commits = _train_dir(spark, tables_dir, "classifier")
    vectorizer, heads = load_models(commits)
    labelled = read_labelled(spark, commits[LABELLED_STAGE]).select("id", "body").dropDuplicates(["id"])
    scored = score_with_heads(labelled, vectorizer, heads)
    return scored.select(
        "id", F.col("pos").cast("double"), F.col("neg").cast("double"),
        "pos_probability", "neg_probability",
    )


def score_comments_trained(spark: SparkSession, tables_dir: str,
                           fraction: float = 1.0) -> DataFrame:
    """Scores joined, filtered comments with the trained heads (written and
    read back)."""
    out, commits = _train_dir(spark, tables_dir, "trained-score")
    done = run_trained_scoring(spark, tables.comment_dump(spark, tables_dir),
                               tables.thread_dump(spark, tables_dir), commits, out, fraction)
    return scoring_plan.read_scored(spark, done)


def sentiment_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, score and report in one run from the raw tables.

    With the same ``out_dir`` again, finished stages are reused as long as the
    files of their input tables are the same; a stopped run goes on where it was.
    """
    sources = tables.fingerprints(spark, tables_dir, "comment_dump", "thread_dump", "comment_labels")
    return run_end_to_end(spark, tables.comment_dump(spark, tables_dir),
                          tables.thread_dump(spark, tables_dir), tables.comment_labels(spark, tables_dir),
                          storage.job_dir(spark, "end-to-end", out_dir), sources=sources)


def original_unseeded_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original job as it ran: heads trained on an unseeded 50/50 split
    with unseeded 2-fold cross-validation, then an unseeded 5% Bernoulli
    sample of the joined comments scored and reported. Each run draws anew,
    so its shares vary from run to run around those of the whole corpus."""
    out = storage.fresh_dir(spark, "original-run")
    return run_end_to_end(spark, tables.comment_dump(spark, tables_dir),
                          tables.thread_dump(spark, tables_dir),
                          tables.comment_labels(spark, tables_dir), out,
                          fraction=prepare.ORIGINAL_SAMPLE_FRACTION, draws=prepare.UNSEEDED)


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily shares of the freshly trained heads beside those of the
    weight-table heads, over the same joined and filtered comments, to watch
    how far a retrained model moves the reports.

    Both kinds of heads are applied to the same rows, which are read, shuffled
    and joined to their threads once.
    """
    comment_dump, labels = _inputs(spark, tables_dir)
    commits = train_models(spark, comment_dump, labels, storage.fresh_dir(spark, "drift"))
    comments = prepare.scorable(versions.current_comments(comment_dump).select("id", "body", "created_utc", "link_id"))
    trained = score_with_heads(comments, *load_models(commits)).select(
        *comments.columns, *(F.col(h).alias(f"trained_{h}") for h in training.HEADS))
    both = scoring.with_predictions(
        trained, tables.term_weights(spark, tables_dir), scoring.read_heads(tables.model_heads(spark, tables_dir)))
    joined = prepare.join_comment_thread(
        both.drop("body"), versions.current_threads(tables.thread_dump(spark, tables_dir)))
    share = lambda flag: F.lit(100.0) * F.sum(flag) / F.count(F.lit(1))
    return joined.groupBy(reports.utc_date(F.col("created_utc")).alias("date")).agg(
        F.count(F.lit(1)).alias("comments"),
        *(share(f"trained_{h}").alias(f"trained_{h}") for h in training.HEADS),
        *(share(h).alias(f"weighted_{h}") for h in training.HEADS))


def _labelled_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(head, margin, label) of the weight-table heads, one row per head and
    label row that reaches a comment. Only labelled comments are scored."""
    comment_dump, labels = _inputs(spark, tables_dir)
    heads = scoring.read_heads(tables.model_heads(spark, tables_dir))
    current = versions.current_labelled(comment_dump, labels).select("id", "body")
    margins = scoring.with_margins(current, tables.term_weights(spark, tables_dir), heads)
    labelled = prepare.labelled_rows(current, labels).select("id", "pos_label", "neg_label")
    per_head = F.explode(F.array(*[
        F.struct(
            F.lit(h.name).alias("head"), F.col(f"{h.name}_margin").alias("margin"),
            F.col("pos_label" if h.name == "pos" else "neg_label").alias("label"),
        )
        for h in heads
    ])).alias("h")
    return labelled.join(margins.drop("body"), "id").select(per_head).select("h.*")


def evaluate_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of each weight-table head over the labelled rows."""
    rows = _labelled_margins(spark, tables_dir)
    score = scoring.probability(F.col("margin")).alias("score")
    return training.exact_auc(rows.select("head", score, "label"), by=("head",))


def cutoff_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every possible cut-off of each head would flag among the labelled
    comments, to choose cut-offs from evidence."""
    return training.cutoffs(_labelled_margins(spark, tables_dir))


def accuracy_on_review_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trained heads against a second label set, on comments without a
    label in the first one: neither vocabulary nor training has seen them."""
    comment_dump, labels = _inputs(spark, tables_dir)
    commits = train_models(spark, comment_dump, labels, storage.job_dir(spark, "review", out_dir),
                           sources=tables.fingerprints(spark, tables_dir, "comment_dump", "comment_labels"))
    review = tables.review_labels(spark, tables_dir).join(labels.select("Input_id"), "Input_id", "left_anti")
    return accuracy(versions.current_labelled(comment_dump, review), review, *load_models(commits))


def accuracy(current: DataFrame, review: DataFrame, vectorizer: CountVectorizerModel,
             heads: dict[str, CrossValidatorModel]) -> DataFrame:
    """Per head: how many of the labelled rows it flags, and how rightly."""
    predicted = score_with_heads(current.select("id", "body"), vectorizer, heads).drop("body")
    rows = prepare.labelled_rows(current, review).join(predicted, "id")
    per_head = F.explode(F.array(*[
        F.struct(F.lit(h).alias("head"), F.col(h).alias("flag"), F.col(f"{h}_probability").alias("score"),
                 F.col(f"{h}_label").alias("label"))
        for h in heads
    ])).alias("h")
    rows = storage.stage(rows.select(per_head).select("h.*"), "review-scores")
    flagged, positive = F.col("flag") == 1, F.col("label") == 1
    counts = rows.groupBy("head").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(positive).alias("positives"),
        F.count_if(flagged).alias("flagged"), F.count_if(flagged & positive).alias("hits"))
    # Both heads are listed even if there are no rows to test on.
    listed = review.sparkSession.createDataFrame([(h,) for h in heads], "head string")
    areas = training.exact_auc(rows, by=("head",)).select("head", "auc")
    figures = listed.join(counts, "head", "left").join(areas, "head", "left").fillna(
        0, ["test_rows", "positives", "flagged", "hits"])
    return figures.select(
        "head", "test_rows", "positives", "flagged", "hits",
        F.try_divide("hits", "flagged").alias("precision"), F.try_divide("hits", "positives").alias("recall"), "auc")
