"""The lap-time model as one unit: category codes, scaling and three boosted-tree models.

All of it is fitted on the training rows, saved in one folder and loaded again to score
drivers before a race, so that a forecast needs neither the past laps nor a new fit.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import models
from paddock.operators.features import LAP_MODEL_FEATURES

LABEL = "lap_time_s"
#: Of a race to come, these are taken as on an average lap.
UNKNOWN_BEFORE_RACE = ("LapNumber", "Stint", "TyreLife", "TyreLife_squared", "GridPosition")


@dataclass
class LapModel:
    """``scaling`` has the training rows' mean, deviation, least and greatest value of each feature and of the label."""

    codes: DataFrame
    scaling: dict[str, tuple[float, float, float, float]]
    models: dict[str, GBTRegressionModel]

    def scaled(self, rows: DataFrame) -> DataFrame:
        """The features in deviations from their mean; a missing value becomes the mean."""
        z = {c: F.coalesce((F.col(c) - F.lit(mean)) / F.lit(deviation or 1.0), F.lit(0.0)) for c, (mean, deviation, *_) in self.scaling.items() if c != LABEL}
        return rows.withColumns(z)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add each model's lap time in seconds, under its name, and their plain mean as ``blend``.

        A prediction is held within the lap times of the training rows, which boosted trees
        can leave. It depends on its own row alone.
        """
        _, _, shortest, longest = self.scaling[LABEL]
        out = models.assemble(self.scaled(rows), LAP_MODEL_FEATURES)
        for name, model in self.models.items():
            out = model.setPredictionCol(name).transform(out).withColumn(name, F.least(F.greatest(name, F.lit(shortest)), F.lit(longest)))
        return out.withColumn("blend", sum((F.col(name) for name in self.models), F.lit(0.0)) / len(self.models)).drop("features")

    def forecast(self, rows: DataFrame) -> DataFrame:
        """As predict, with what nobody knows before a race taken as on an average lap."""
        return self.predict(rows.withColumns({c: F.lit(None).cast("double") for c in UNKNOWN_BEFORE_RACE}))

    def save(self, path: str) -> str:
        """Write the unit to a new folder; the scaling comes last, so that a broken-off save can't be loaded."""
        self.codes.write.parquet(os.path.join(path, "codes"))
        for name, model in self.models.items():
            model.write().save(os.path.join(path, "models", name))
        rows = [(name, *values, ",".join(self.models)) for name, values in self.scaling.items()]
        self.codes.sparkSession.createDataFrame(rows, "name string, mean double, deviation double, least double, greatest double, models string").coalesce(1).write.parquet(os.path.join(path, "scaling"))
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LapModel:
        rows = spark.read.parquet(os.path.join(path, "scaling")).collect()  # a row per feature
        names = rows[0].models.split(",")
        fitted = {name: GBTRegressionModel.load(os.path.join(path, "models", name)) for name in names}
        return cls(spark.read.parquet(os.path.join(path, "codes")), {r.name: tuple(r)[1:5] for r in rows}, fitted)


def fit(laps: DataFrame, codes: DataFrame, learners: dict, key: str = "key", split: str = "split") -> LapModel:
    """Fit scaling and models on the rows of ``laps`` whose split is 'train'; ``codes`` are those used in ``laps``."""
    train = laps.filter(F.col(split) == "train")
    names = [*LAP_MODEL_FEATURES, LABEL]
    measures: list[Callable] = [F.avg, F.stddev_pop, F.min, F.max]
    found = train.agg(*(f(F.col(c).cast("double")).alias(f"{c}{i}") for c in names for i, f in enumerate(measures))).first()
    if found[f"{LABEL}0"] is None:
        raise ValueError("there are no training rows with a lap time")
    model = LapModel(codes, {c: tuple(found[f"{c}{i}"] or 0.0 for i in range(4)) for c in names}, {})
    rows = models.training_frame(model.scaled(train), LAP_MODEL_FEATURES, LABEL, key)
    model.models = models.fit_all(learners, rows)
    rows.unpersist()
    return model


def report(model: LapModel, laps: DataFrame, split: str = "split") -> DataFrame:
    """Errors on the validation rows of each model, of their blend and of the training rows' mean lap time.

    One row each, with the numbers of labelled and of validation rows; weight is a model's
    share in the blend, else NULL.
    """
    scored = model.predict(laps.filter(F.col(split) == "validation")).withColumn("baseline", F.lit(model.scaling[LABEL][0]))
    each = F.array(*(F.struct(F.lit(name).alias("model"), F.col(name).alias("p")) for name in [*model.models, "blend", "baseline"]))
    metrics = models.regression_metrics(scored.select(F.col(LABEL).alias("y"), F.inline(each)))
    labelled = laps.agg(F.count(F.lit(1)).alias("n")).scalar()
    weight = F.when(F.col("model").isin(list(model.models)), F.lit(1.0 / len(model.models)))
    return metrics.select("model", labelled.alias("labelled_rows"), F.col("n").alias("validation_rows"), "mae", "rmse", weight.alias("weight"))
