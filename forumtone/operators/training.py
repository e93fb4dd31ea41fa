"""Training and evaluating the sentiment heads with MLlib.

Each head is an L2-regularised logistic regression on binary term features
(``maxIter=10``, ``regParam=1.0``, ``tol=1e-6``, standardised features, with
an intercept), chosen by 2-fold cross-validation over a one-point grid and
refitted on the head's training half. Splits and folds are drawn by a
salted hash of the comment id, so they repeat under any partitioning.

The area under the ROC curve is exact (ties count one half), without binning.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.operators import prepare
from forumtone.operators.running import running_totals

MAX_ITER = 10
REG_PARAM = 1.0
TOLERANCE = 1e-6
NUM_FOLDS = 2
# Probability cut-offs of the two heads.
THRESHOLDS = {"pos": 0.2, "neg": 0.25}
HEADS = ("pos", "neg")
# Tells MLlib that a label has two classes, even where only one occurs.
BINARY = {"ml_attr": {"type": "binary"}}


@dataclass(frozen=True)
class Setting:
    """How a head is fitted: on standardised features or not, and its L2 penalty."""

    standardised: bool = True
    reg_param: float = REG_PARAM


def logistic(threshold: float, features: str = "features", label: str = "label",
             setting: Setting = Setting()) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features, labelCol=label, maxIter=MAX_ITER, regParam=setting.reg_param,
        elasticNetParam=0.0, tol=TOLERANCE, standardization=setting.standardised, fitIntercept=True,
        threshold=threshold,
    )


def positive_probability(probability_col: str = "probability") -> Column:
    """P(label = 1) from MLlib's probability vector."""
    return vector_to_array(F.col(probability_col)).getItem(1)


def exact_auc(scored: DataFrame, score: str = "score", label: str = "label",
              by: tuple[str, ...] = ()) -> DataFrame:
    """Per group of ``by`` (or one row): ``positives``, ``negatives`` and
    ``auc``, the probability that a random positive outscores a random
    negative, ties counting one half (NULL without positives or negatives).

    Groups are few (one per head); each is evaluated by MLlib over every
    distinct score, without binning.
    """
    spark = scored.sparkSession
    positive = F.coalesce(F.col(label) == 1, F.lit(False))
    rows = scored.select(*by, F.col(score).cast("double").alias("s"),
                         positive.cast("double").alias("p")).persist()
    counts = rows.groupBy(*by).agg(
        F.count_if(F.col("p") == 1).alias("positives"), F.count_if(F.col("p") == 0).alias("negatives"))
    area = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="p", numBins=0)
    found = []
    for group in counts.collect():
        own = rows
        for key in by:
            own = own.where(F.col(key).eqNullSafe(F.lit(group[key])))
        both = group["positives"] and group["negatives"]
        found.append((*group, area.evaluate(own) if both else None))
    rows.unpersist()
    return spark.createDataFrame(found, counts.schema.add("auc", "double"))


def cutoffs(rows: DataFrame) -> DataFrame:
    """For each head and distinct margin among (head, margin, label) rows, a
    cut-off just below it: the rows flagged, those of them with label 1, and
    precision and recall (NULL without positives).

    Equal margins are counted first; the running totals from the highest margin
    down are then added up by ranges of margins.
    """
    each = rows.groupBy("head", "margin").agg(
        F.count(F.lit(1)).alias("flagged"), F.count_if(F.col("label") == 1).alias("hits"))
    totals = running_totals(each, F.desc("margin"), ["flagged", "hits"], by=["head"])
    positives = rows.groupBy("head").agg(F.count_if(F.col("label") == 1).alias("_positives"))
    return totals.join(F.broadcast(positives), "head").select(
        "head", "margin", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).alias("probability"), "flagged", "hits",
        (F.col("hits") / F.col("flagged")).alias("precision"), F.try_divide("hits", "_positives").alias("recall"))


def auc_value(scored: DataFrame, score: str = "score", label: str = "label") -> float | None:
    return exact_auc(scored, score, label).first()["auc"]


@dataclass
class HeadFit:
    """A cross-validated head and its quality figures."""

    head: str
    model: CrossValidatorModel
    fold_auc: list[float | None]
    train_rows: int
    test_rows: int
    test_auc: float | None
    mean_fold_auc: float | None = None

    @property
    def cv_auc(self) -> float | None:
        if self.mean_fold_auc is not None:
            return self.mean_fold_auc
        vals = [a for a in self.fold_auc if a is not None]
        return sum(vals) / len(vals) if vals else None


def head_training_set(featurised: DataFrame, head: str) -> DataFrame:
    """(id, label, features, half, fold) for one head."""
    target = "pos_label" if head == "pos" else "neg_label"
    return featurised.select(
        "id",
        F.col(target).cast("double").alias("label", metadata=BINARY),
        "features",
        F.when(prepare.train_half(head, F.col("id")), "train").otherwise("test").alias("half"),
        prepare.fold_of(head, F.col("id"), NUM_FOLDS).alias("fold"),
    )


def _cross_validator(head: str, setting: Setting = Setting(), **kw) -> CrossValidator:
    lr = logistic(THRESHOLDS[head], setting=setting)
    grid = ParamGridBuilder().addGrid(lr.regParam, [setting.reg_param]).build()
    return CrossValidator(
        estimator=lr, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(),
        numFolds=NUM_FOLDS, **kw,
    )


def fit_head_unseeded(featurised: DataFrame, head: str) -> HeadFit:
    """As ``fit_head`` with Spark's own random draws: a 50/50
    ``randomSplit`` and cross-validation folds under fresh seeds. The folds
    are not kept, so the mean fold AUC is MLlib's (binned) average."""
    target = "pos_label" if head == "pos" else "neg_label"
    rows = featurised.select("id", F.col(target).cast("double").alias("label", metadata=BINARY), "features")
    train, test = rows.randomSplit([0.5, 0.5], seed=random.randrange(1 << 31))
    cv = _cross_validator(head, seed=random.randrange(1 << 31))
    model = cv.fit(train)
    tested = model.bestModel.transform(test).select(positive_probability().alias("score"), "label")
    return HeadFit(
        head, model, [], train.count(), test.count(), auc_value(tested),
        float(model.avgMetrics[0]),
    )


def fit_head(featurised: DataFrame, head: str, draws: str = prepare.HASHED,
             setting: Setting = Setting()) -> HeadFit:
    """Cross-validates and refits one head on its training half; scores the
    sub-models on their validation folds and the refit on the test half."""
    if draws == prepare.UNSEEDED:
        return fit_head_unseeded(featurised, head)
    rows = head_training_set(featurised, head)
    train = rows.where(F.col("half") == "train")
    test = rows.where(F.col("half") == "test")
    cv = _cross_validator(head, setting, foldCol="fold", collectSubModels=True)
    model = cv.fit(train)
    fold_auc = []
    for f in range(NUM_FOLDS):
        sub = model.subModels[f][0]
        scored = sub.transform(train.where(F.col("fold") == f))
        fold_auc.append(auc_value(scored.select(positive_probability().alias("score"), "label")))
    tested = model.bestModel.transform(test).select(positive_probability().alias("score"), "label")
    counts = rows.groupBy("half").count().collect()
    by_half = {r["half"]: r["count"] for r in counts}
    return HeadFit(
        head, model, fold_auc, by_half.get("train", 0), by_half.get("test", 0),
        auc_value(tested),
    )


def best_setting(found: dict[Setting, float | None]) -> Setting:
    """The setting with the greatest cross-validated AUC; an unknown AUC ranks
    lowest. Among equals the usual setting wins, then the one listed first."""
    rank = lambda s: (found[s] is not None, found[s] or 0.0, s == Setting())
    return max(found, key=rank)


def coefficients(model: CrossValidatorModel, vocabulary: list[str]) -> list[tuple[str | None, float]]:
    """(term, coefficient) of the refitted head, and (None, intercept)."""
    best = model.bestModel
    coef = best.coefficients.toArray().tolist()
    return [(t, float(c)) for t, c in zip(vocabulary, coef)] + [(None, float(best.intercept))]
