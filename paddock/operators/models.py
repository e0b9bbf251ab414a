"""Regression metrics, blending and the tree ensembles (MLlib).

Learners are MLlib's distributed gradient-boosted trees and random forest.
Metrics and blends are plain aggregations over long tables of
(row id, model, prediction), so they scale with the scored rows.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import SparkContext
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.common import attach_scalar

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ metrics

def regression_metrics(scored: DataFrame, label: str = "y", prediction: str = "p", model: str = "model") -> DataFrame:
    """MAE, MSE, RMSE and R^2 per model; R^2 is NULL when all labels are equal.

    One pass: the labels' variance is kept as central moments, which tasks merge
    without the loss of digits that sums of squares would bring for large labels.
    """
    err = F.col(label) - F.col(prediction)
    g = scored.groupBy(model).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.var_pop(label).alias("spread"), (F.min(label) < F.max(label)).alias("varies"),
    )
    return g.select(
        F.col(model).alias("model"), F.col("n").cast("long").alias("n"), "mae", "mse",
        F.sqrt("mse").alias("rmse"), F.when(F.col("varies"), F.lit(1.0) - F.col("mse") / F.col("spread")).alias("r2"),
    )


def blend_weights(metrics: DataFrame, mode: str = "inverse_mae") -> DataFrame:
    """Per-model weights: inverse-MAE shares (zero-MAE models share the weight), or equal.

    The metrics, a row per model, are gathered into one array, so they are computed once.
    """
    if mode not in ("mean", "inverse_mae"):
        raise ValueError(f"unknown blend mode {mode}")
    one = metrics.agg(F.collect_list(F.struct("model", "mae")).alias("m"))
    best = F.exists("m", lambda x: x["mae"] == 0)
    share = (lambda x: F.lit(1.0)) if mode == "mean" else (lambda x: F.when(best, (x["mae"] == 0).cast("double")).otherwise(1.0 / x["mae"]))
    shares = F.transform("m", lambda x: F.struct(x["model"].alias("model"), share(x).alias("share")))
    one = one.select(shares.alias("m")).withColumn("total", F.aggregate("m", F.lit(0.0), lambda t, x: t + x["share"]))
    return one.select("total", F.inline("m")).select("model", (F.col("share") / F.col("total")).alias("weight"))


def blend_predictions(scored: DataFrame, metrics: DataFrame, mode: str = "inverse_mae", key: str = "id",
                      prediction: str = "p") -> DataFrame:
    """Weighted sum of the models' predictions per row (``key``); weights from :func:`blend_weights`.

    The weights table has one row per model, so it is broadcast.
    """
    w = F.broadcast(blend_weights(metrics, mode))
    return scored.join(w, "model").groupBy(key).agg(F.sum(F.col("weight") * F.col(prediction)).alias("blended"))


# ------------------------------------------------------------------- models

@dataclass
class Ensemble:
    """Fitted models, their validation metrics and blend weights."""

    features: tuple
    models: dict = field(default_factory=dict)
    metrics: DataFrame | None = None
    weights: dict = field(default_factory=dict)

    def score(self, df: DataFrame, key: str) -> DataFrame:
        """(key, model, p) for every model, and the blended prediction per key."""
        assembled = assemble(df, self.features)
        parts = None
        for name, model in self.models.items():
            p = model.transform(assembled).select(key, F.lit(name).alias("model"), F.col("prediction").alias("p"))
            parts = p if parts is None else parts.unionByName(p)
        return parts

    def save(self, path: str) -> None:
        """Write every fitted model under ``path`` (one MLlib model folder per name) for later scoring."""
        import os

        for name, model in self.models.items():
            model.write().overwrite().save(os.path.join(path, name))

    def blended(self, df: DataFrame, key: str) -> DataFrame:
        scored = self.score(df, key)
        w = df.sparkSession.createDataFrame(list(self.weights.items()), "model STRING, weight DOUBLE")
        return scored.join(F.broadcast(w), "model").groupBy(key).agg(
            F.sum(F.col("weight") * F.col("p")).alias("blended")
        )


def assemble(df: DataFrame, features) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep").transform(df)


ROWS_PER_PARTITION = 250_000


def training_frame(df: DataFrame, features, label: str, key: str | None = None) -> DataFrame:
    """Assembled (features, label) rows, cached in partitions of about ``ROWS_PER_PARTITION`` rows.

    Boosting runs several Spark jobs per tree; sizing partitions to the data
    keeps small training sets from paying for many near-empty tasks per
    iteration while large ones still spread over the cluster. With a row
    ``key`` the rows are hash-partitioned and sorted by it, so the same data
    and seed give the same models on every run (row sampling and summation
    order otherwise follow shuffle fetch order).
    """
    cols = ([key] if key else []) + ["features", F.col(label).alias("label")]
    t = assemble(df, features).select(*cols)
    n = t.count()
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    t = t.repartition(parts, key).sortWithinPartitions(key) if key else t.repartition(parts)
    return t.cache()


def qualifying_learners(trees: int = 200, seed: int = 42) -> dict:
    """Two boosters and a forest: 'booster_a' samples 0.8 of rows and features."""
    return {
        "booster_a": GBTRegressor(maxIter=trees, maxDepth=6, stepSize=0.1, subsamplingRate=0.8,
                                  featureSubsetStrategy="0.8", seed=seed, maxBins=64),
        "booster_b": GBTRegressor(maxIter=trees, maxDepth=6, stepSize=0.1, seed=seed, maxBins=64),
        "forest": RandomForestRegressor(numTrees=trees, maxDepth=10, featureSubsetStrategy="all", seed=seed,
                                        maxBins=64),
    }


def lap_learners(trees: int = 200, seed: int = 42) -> dict:
    """Three boosters that differ in seed and sampling."""
    return {
        "model_1": GBTRegressor(maxIter=trees, maxDepth=6, stepSize=0.1, seed=seed, maxBins=64),
        "model_2": GBTRegressor(maxIter=trees, maxDepth=6, stepSize=0.1, subsamplingRate=0.8,
                                featureSubsetStrategy="0.8", seed=seed + 1, maxBins=64),
        "model_3": GBTRegressor(maxIter=trees, maxDepth=6, stepSize=0.1, subsamplingRate=0.9,
                                featureSubsetStrategy="0.9", seed=seed + 2, maxBins=64),
    }


def fit_all(learners: dict, rows: DataFrame) -> dict:
    """Fit every learner on (features, label) rows, concurrently, as independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=len(learners)) as pool:
        return dict(zip(learners, pool.map(lambda x: x.setLabelCol("label").setFeaturesCol("features").fit(rows), learners.values()), strict=True))


def fit_ensemble(train: DataFrame, valid: DataFrame, features, label: str, learners: dict, key: str,
                 blend: str = "inverse_mae") -> Ensemble:
    """Fit every learner on ``train``, measure it on ``valid`` and derive blend weights."""
    t = training_frame(train, features, label, key)
    fitted = fit_all(learners, t)
    ens = Ensemble(features=tuple(features), models=fitted)
    v = valid.select(key, label, *features)
    scored = ens.score(v, key).join(v.select(key, F.col(label).alias("y")), key)
    metrics = regression_metrics(scored, "y", "p").cache()
    weights = {r["model"]: r["weight"] for r in blend_weights(metrics, blend).collect()}
    ens.weights = weights
    ens.metrics = metrics
    for r in metrics.collect():
        log.info("validation %s: mae=%.4f rmse=%.4f r2=%s", r["model"], r["mae"], r["rmse"], r["r2"])
    t.unpersist()
    return ens


def baseline_mae(train: DataFrame, valid: DataFrame, label: str) -> float:
    """MAE on ``valid`` of predicting the training mean (the bar every model must beat)."""
    mean = train.agg(F.avg(label).alias("m"))
    return attach_scalar(valid, mean).agg(F.avg(F.abs(F.col(label) - F.col("m")))).collect()[0][0]


def ensemble_report(ens: Ensemble) -> DataFrame:
    """(model, mae, rmse, weight) per fitted model; see :func:`blend_report` for the blend row."""
    spark = ens.metrics.sparkSession
    w = spark.createDataFrame(list(ens.weights.items()), "model STRING, weight DOUBLE")
    per_model = ens.metrics.join(F.broadcast(w), "model").select("model", "mae", "rmse", "weight")
    return per_model


def blend_report(ens: Ensemble, valid: DataFrame, key: str, label: str) -> DataFrame:
    """Validation MAE and RMSE of the blended prediction, as one 'blend' row."""
    blended = ens.blended(valid, key).join(valid.select(key, F.col(label).alias("y")), key)
    m = regression_metrics(blended.withColumn("model", F.lit("blend")), "y", "blended")
    return m.select("model", "mae", "rmse", F.lit(1.0).alias("weight"))


def feature_importance(model, names) -> DataFrame:
    """(feature, importance, rank) of a fitted tree model, largest first; importances sum to 1.

    The importances are a short model attribute (one value per feature), so
    they are ranked on the driver.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    values = model.featureImportances.toArray().tolist()
    pairs = sorted(((str(n), float(v)) for n, v in zip(names, values)), key=lambda x: (-x[1], x[0]))
    rows = [(n, v, i) for i, (n, v) in enumerate(pairs, start=1)]
    return spark.createDataFrame(rows, "feature STRING, importance DOUBLE, rank INT")


def first_trees(model: GBTRegressionModel, trees: int) -> GBTRegressionModel:
    """A fitted booster cut to its first trees; boosting adds trees one by one, so it equals a shorter fit."""
    own, jvm = model._java_obj, SparkContext._active_spark_context._jvm
    kept = SparkContext._gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, trees)
    weights = SparkContext._gateway.new_array(jvm.double, trees)
    for i in range(trees):
        kept[i], weights[i] = own.getTree(i), own.treeWeights()[i]
    cut = GBTRegressionModel(jvm.org.apache.spark.ml.regression.GBTRegressionModel(model.uid, kept, weights))
    return cut.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(model.getPredictionCol())


def early_stopped_booster(train: DataFrame, valid: DataFrame, features, label: str, max_trees: int = 200,
                          patience: int = 20, seed: int = 42, key: str | None = None):
    """A booster like 'booster_a' that stops when validation error has not improved for ``patience`` trees.

    The full ensemble is fitted once; the validation error after each tree
    comes from ``evaluateEachIteration``, and the trees after the best one are cut off.
    Returns (model, trees_used).
    """
    t = training_frame(train, features, label, key)
    v = training_frame(valid, features, label, key)
    full = qualifying_learners(max_trees, seed)["booster_a"].setLabelCol("label").fit(t)
    errors = full.evaluateEachIteration(v, "squared")
    best_i, best = 0, float("inf")
    for i, e in enumerate(errors):
        if e < best:
            best, best_i = e, i
        elif i - best_i >= patience:
            break
    t.unpersist()
    v.unpersist()
    return first_trees(full, best_i + 1), best_i + 1
