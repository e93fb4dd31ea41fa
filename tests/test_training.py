"""Training pieces: the exact AUC against a brute-force pair count, the
vocabulary threshold, and the unseeded draws of the original job."""

from __future__ import annotations

import random

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import functions as F

from forumtone.functions import text
from forumtone.operators import features, prepare, training
from forumtone.plans import training as plans
from forumtone.sources import storage

import brute


def test_exact_auc_matches_pair_count(spark):
    rng = random.Random(7)
    # scores on a coarse grid so that many positives and negatives tie
    pairs = [(rng.randint(0, 9) / 10.0, rng.randint(0, 1)) for _ in range(400)]
    pairs += [(0.5, 1), (0.5, 0)]
    df = spark.createDataFrame(
        [(s, l, "a" if i % 3 else "b") for i, (s, l) in enumerate(pairs)],
        "score double, label int, grp string",
    )
    got = {r["grp"]: r for r in training.exact_auc(df, by=("grp",)).collect()}
    for grp in ("a", "b"):
        rows = [(s, l) for i, (s, l) in enumerate(pairs) if ("a" if i % 3 else "b") == grp]
        assert abs(got[grp]["auc"] - brute.auc(rows)) < 1e-12
        assert got[grp]["positives"] == sum(1 for _, l in rows if l == 1)
        assert got[grp]["negatives"] == sum(1 for _, l in rows if l != 1)


def test_auc_over_many_distinct_scores(spark):
    mixed = F.xxhash64("id") % 1000 / 1000.0
    df = spark.range(0, 300_000, 1, 12).select(
        (F.col("id") * 7919 % 300_007).cast("double").alias("score"),
        (F.col("id") * 7919 % 300_007 / 300_007 + mixed > 0.5).cast("int").alias("label"))
    ranked = sorted((r.score, r.label) for r in df.collect())
    ones = [i for i, (_, label) in enumerate(ranked) if label]
    wins = sum(i - k for k, i in enumerate(ones))
    expected = wins / len(ones) / (len(ranked) - len(ones))
    assert abs(training.auc_value(df) - expected) < 1e-9


def test_auc_without_both_classes_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.7, 1)], "score double, label int")
    row = training.exact_auc(df).first()
    assert row["auc"] is None and row["positives"] == 2 and row["negatives"] == 0


def test_vocabulary_needs_five_rows(spark):
    rows = [(i, ["common", "rare"] if i < 4 else ["common"]) for i in range(6)]
    df = spark.createDataFrame(rows, "id int, terms array<string>")
    vocab = {r["term"]: r["doc_freq"] for r in features.fit_vocabulary(df).collect()}
    assert vocab == {"common": 6}


def test_unseeded_sample_draws_anew(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("id"))
    a = prepare.sample_comments(df, 0.05, draws=prepare.UNSEEDED)
    b = prepare.sample_comments(df, 0.05, draws=prepare.UNSEEDED)
    na, nb = a.count(), b.count()
    # 5 standard deviations of a binomial(20000, 0.05) count
    for n in (na, nb):
        assert abs(n - 1000) < 5 * (20000 * 0.05 * 0.95) ** 0.5
    ids_a = {r["id"] for r in a.collect()}
    ids_b = {r["id"] for r in b.collect()}
    assert ids_a != ids_b
    hashed = [prepare.sample_comments(df, 0.05).count() for _ in range(2)]
    assert hashed[0] == hashed[1]


def test_unseeded_fit_splits_every_row(spark):
    rng = random.Random(3)
    rows = []
    for i in range(200):
        label = rng.choice([1, -1, 0])
        x = [1.0 if label == 1 else 0.0, 1.0 if label == -1 else 0.0, float(rng.randint(0, 1))]
        rows.append((str(i), int(label == 1), int(label == -1), Vectors.dense(x)))
    df = spark.createDataFrame(rows, ["id", "pos_label", "neg_label", "features"])
    fit = training.fit_head(df, "pos", prepare.UNSEEDED)
    assert fit.train_rows + fit.test_rows == 200
    assert 0.9 < fit.cv_auc <= 1.0
    assert fit.test_auc > 0.9


def test_score_drift_weighted_side_equals_daily_shares(spark, sf001):
    from forumtone.plans import queries
    from forumtone.plans import training as training_plan
    from forumtone.operators import reports

    drift = {r.date: r for r in training_plan.score_drift(spark, sf001).collect()}
    scored = queries.score_comments_weighted(spark, sf001)
    daily = scored.groupBy(reports.utc_date(F.col("created_utc")).alias("date")).agg(
        F.count(F.lit(1)).alias("n"), *reports.shares()
    ).collect()
    assert drift.keys() == {r.date for r in daily}
    for r in daily:
        d = drift[r.date]
        assert d.comments == r.n
        assert abs(d.weighted_pos - r.percent_pos) < 1e-9
        assert abs(d.weighted_neg - r.percent_neg) < 1e-9
        assert 0.0 <= d.trained_pos <= 100.0 and 0.0 <= d.trained_neg <= 100.0


def test_score_drift_reads_comments_once(spark, sf001, capsys):
    plans.score_drift(spark, sf001).explain()
    assert capsys.readouterr().out.count("comment_dump.parquet") == 1


def test_saved_heads_reload_with_same_predictions(spark, tmp_path):
    from pyspark.ml.tuning import CrossValidatorModel

    rng = random.Random(5)
    rows = []
    for i in range(120):
        label = rng.choice([1, -1, 0])
        x = [1.0 if label == 1 else 0.0, 1.0 if label == -1 else 0.0, float(rng.randint(0, 1))]
        rows.append((str(i), int(label == 1), int(label == -1), Vectors.dense(x)))
    df = spark.createDataFrame(rows, ["id", "pos_label", "neg_label", "features"])
    path = str(tmp_path / "model")
    for head in ("neg", "pos"):
        # the second save overwrites the first head's model at the same path
        fit = training.fit_head(df, head)
        fit.model.write().overwrite().save(path)
        loaded = CrossValidatorModel.load(path)
        assert loaded.bestModel.getThreshold() == training.THRESHOLDS[head]

        def scored(model):
            out = model.bestModel.transform(df).select(
                "id", training.positive_probability().alias("p"), "prediction")
            return sorted(tuple(r) for r in out.collect())

        assert scored(loaded) == scored(fit.model)


def test_best_setting_is_the_usual_one_among_equals():
    a, b, usual = training.Setting(True, 0.01), training.Setting(False, 0.1), training.Setting()
    assert training.best_setting({a: 0.7, b: 0.7, usual: 0.7}) == usual
    assert training.best_setting({a: 0.7, b: 0.8, usual: 0.7}) == b
    assert training.best_setting({a: None, b: 0.1, usual: None}) == b
    assert training.best_setting({a: None, b: None, usual: None}) == usual


def test_heads_are_fitted_on_few_partitions(spark, tmp_path):
    # Each partition of the training rows sends sums as long as the vocabulary.
    rows = spark.range(200).selectExpr(
        "cast(id as string) as id", "'good' as body", "array('good') as terms", "id % 2 as pos_label", "0 as neg_label")
    rows.repartition(40).write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "labelled"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        vectorizer = CountVectorizerModel.from_vocabulary(["good"], inputCol="terms", outputCol="features", binary=True)
        found = plans.training_rows(spark, storage.Commit(str(tmp_path), "labelled", {}), vectorizer)
        assert found.count() == 200 and found.rdd.getNumPartitions() == plans.TRAINING_PARTITIONS
        found.unpersist()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_heads_are_applied_where_terms_are_built(spark, capsys):
    """The same chances as from feature vectors, for made-up comments, without building any."""
    draw = random.Random(5)
    rows = [(str(i), " ".join(draw.choices("abcdef", k=6)), float(i % 3 == 0)) for i in range(60)] + [("n", None, 0.0)]
    comments = spark.createDataFrame(rows, "id string, body string, label double")
    vectorizer = CountVectorizerModel.from_vocabulary(["b", "a_b", "a", "c_d_e"], inputCol="terms", outputCol="features", binary=True)
    vectors = plans.featurise(text.with_terms(comments), vectorizer)
    model = training.logistic(0.3).fit(vectors)
    expected = {r.id: (r.prediction, r.p) for r in model.transform(vectors).select(
        "id", "prediction", training.positive_probability().alias("p")).collect()}
    scored = plans.score_with_heads(comments, vectorizer, {"pos": CrossValidatorModel(model)})
    scored.explain()
    assert "UDF(" not in capsys.readouterr().out
    found = {r.id: (r.pos, r.pos_probability) for r in scored.collect()}
    assert found.keys() == expected.keys() and len({p for _, p in found.values()}) > 4
    for key, (flag, chance) in found.items():
        assert flag == expected[key][0] and abs(chance - expected[key][1]) < 1e-12
