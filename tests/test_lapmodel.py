"""The saved lap-time model: errors, reloading and forecasts."""

import pytest
from pyspark.sql import functions as F

from paddock.operators import features as feat
from paddock.operators import lapmodel, models
from paddock.plans import modelling

TREES = 12


@pytest.fixture(scope="module")
def saved(spark, source):
    return modelling._saved_lap_model(spark, source, TREES)


def test_report(spark, source, saved):
    rows = {r.model: r for r in modelling.fit_lap_ensemble(spark, source, TREES).collect()}
    assert set(rows) == {"model_1", "model_2", "model_3", "blend", "baseline"}
    fitted = [rows[f"model_{i}"] for i in (1, 2, 3)]
    n, held_out = saved[1].count(), saved[1].filter("split = 'validation'").count()
    assert {(r.labelled_rows, r.validation_rows) for r in rows.values()} == {(n, held_out)} and 0.1 < held_out / n < 0.3
    assert all(r.rmse >= r.mae > 0 for r in rows.values())
    assert [r.weight for r in fitted] == [1 / 3] * 3 and rows["blend"].weight is rows["baseline"].weight is None
    assert rows["blend"].mae <= max(r.mae for r in fitted)
    assert rows["blend"].mae <= 1.3 * rows["baseline"].mae


def test_reloaded_model_gives_the_same_forecast(spark, source, saved, tmp_path):
    path, laps = saved
    first = modelling.predict_lap_times(spark, source, path).collect()
    again = lapmodel.LapModel.load(spark, path).save(str(tmp_path / "copy"))
    assert modelling.predict_lap_times(spark, source, again).collect() == first
    assert [r.position for r in first] == list(range(1, len(first) + 1))
    assert first == sorted(first, key=lambda r: (r.predicted_lap_ms, r.driver_id)) and len({r.driver_id for r in first}) == len(first)
    low, high = laps.filter("split = 'train'").agg(F.min("lap_time_s"), F.max("lap_time_s")).first()
    assert all(round(low * 1000) <= r.predicted_lap_ms <= round(high * 1000) for r in first)


def test_forecast_depends_on_its_own_row_alone(spark, source, saved):
    path, laps = saved
    model = lapmodel.LapModel.load(spark, path)
    some = laps.filter("LapNumber = 3")
    together = {r.key: r.blend for r in model.forecast(some).select("key", "blend").collect()}
    one = min(together)
    assert model.forecast(some.filter(F.col("key") == one)).first().blend == together[one]
    assert model.forecast(some.withColumn("TyreLife", F.lit(40.0)).filter(F.col("key") == one)).first().blend == together[one]


def test_fit_needs_labelled_rows(spark, saved):
    with pytest.raises(ValueError):
        lapmodel.fit(saved[1].limit(0), spark.createDataFrame([], "column_name string, value string, code int"), {})


def test_booster_cut_to_its_first_trees(spark, saved):
    rows = models.training_frame(saved[1].fillna(0.0), feat.LAP_MODEL_FEATURES, "lap_time_s", "key")
    learner = lambda n: models.qualifying_learners(n)["booster_a"].setLabelCol("label")
    cut, short = models.first_trees(learner(7).fit(rows), 4), learner(4).fit(rows)
    assert cut.getNumTrees == 4
    values = [[r.prediction for r in m.transform(rows).orderBy("key").collect()] for m in (cut, short)]
    assert values[0] == pytest.approx(values[1])


def test_errors_of_labels_with_a_large_offset(spark):
    rows = [("a", 1e9 + y, 1e9 + p) for y, p in [(1, 1.5), (2, 2), (3, 2.5), (4, 4)]] + [("b", 1e9, 1e9 + 1)] * 3
    got = {r.model: r for r in models.regression_metrics(spark.createDataFrame(rows, "model string, y double, p double").repartition(3)).collect()}
    assert (got["a"].n, got["a"].mae, got["a"].mse) == (4, 0.25, 0.125) and got["a"].r2 == pytest.approx(0.9)
    assert got["b"].r2 is None and got["b"].mae == 1
