"""Model invariants: beat the mean predictor, repeat under a seed, rank 1..n."""

import pytest
from pyspark.sql import functions as F

from paddock.operators import features as feat
from paddock.operators import models
from paddock.plans import modelling
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def fitted(spark, source):
    ts, ens = modelling.qualifying_ensemble(spark, source)
    return ts, ens


def test_qualifying_features_have_no_nulls_outside_target_label(spark, source):
    qf = modelling.qualifying_features(spark, source)
    for c in feat.QUALIFYING_FEATURE_COLUMNS:
        cond = F.col(c).isNull()
        if c == "qualifying_time_s":
            cond = cond & (F.col("year") != modelling.TARGET_YEAR)
        assert qf.filter(cond).count() == 0, c
    assert qf.filter((F.col("year") == modelling.TARGET_YEAR) & F.col("qualifying_time_s").isNotNull()).count() == 0
    ts = modelling.training_set(spark, source)
    assert ts.filter(F.col("is_target") & F.col("qualifying_time_s").isNotNull()).count() == 0
    assert ts.filter(~F.col("is_target") & F.col("qualifying_time_s").isNull()).count() == 0


def test_ensemble_beats_mean_predictor(spark, fitted):
    ts, ens = fitted
    train = ts.filter(F.col("split") == "train")
    valid = ts.filter(F.col("split") == "validation")
    bar = models.baseline_mae(train, valid, "qualifying_time_s")
    report = {r.model: r for r in modelling.fit_qualifying_ensemble(spark, data_dir()).collect()}
    assert set(report) == {"booster_a", "booster_b", "forest", "blend"}
    for name, r in report.items():
        assert r.mae < bar, name
    assert abs(sum(report[m].weight for m in ("booster_a", "booster_b", "forest")) - 1) < 1e-9


def test_feature_importance_sums_to_one(spark, fitted, tmp_path):
    imp = modelling.feature_importance(spark, data_dir(), str(tmp_path / "imp")).collect()
    assert [r.feature for r in imp] and len(imp) == 19
    assert {r.feature for r in imp} == set(feat.QUALIFYING_MODEL_FEATURES)
    assert abs(sum(r.importance for r in imp) - 1) < 1e-6
    assert [r.rank for r in imp] == list(range(1, 20))
    assert spark.read.option("header", True).csv(str(tmp_path / "imp")).count() == 19


def test_predicted_grid_positions(spark, fitted, tmp_path):
    grid = modelling.predict_qualifying(spark, data_dir(), str(tmp_path / "out")).collect()
    assert sorted(r.position for r in grid) == list(range(1, len(grid) + 1))
    assert len({r.driver_id for r in grid}) == len(grid)
    assert all(r.predicted_time_ms > 0 for r in grid)
    ordered = sorted(grid, key=lambda r: r.position)
    assert all(a.predicted_time_ms <= b.predicted_time_ms for a, b in zip(ordered, ordered[1:]))
    assert all(r.session_phase == ("Q3" if r.position <= 10 else "Q2" if r.position <= 15 else "Q1") for r in grid)
    assert spark.read.option("header", True).csv(str(tmp_path / "out" / "grid")).count() == len(grid)


def test_small_ensemble_repeats_under_seed(spark, source):
    ts = modelling.prepared_qualifying(spark, source)
    train = ts.filter(F.col("split") == "train")
    valid = ts.filter(F.col("split") == "validation")
    runs = []
    for _ in range(2):
        ens = models.fit_ensemble(train, valid, feat.QUALIFYING_MODEL_FEATURES, "qualifying_time_s",
                                  models.qualifying_learners(10, 42), "key")
        runs.append(sorted((r.model, round(r.mae, 9)) for r in ens.metrics.collect()))
    assert runs[0] == runs[1]


def test_split_share_and_stability(spark):
    big = data_dir("sf0.1")
    s = modelling.split_dataset(spark, big)
    counts = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    rest = counts.get("train", 0) + counts.get("validation", 0)
    assert rest >= 10000
    assert abs(counts["validation"] / rest - 0.2) <= 0.01
    again = modelling.split_dataset(spark, big).repartition(7)
    assert s.exceptAll(again).count() == 0


def test_blend_weights_example(spark):
    metrics = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 2.0)], "model STRING, mae DOUBLE")
    scored = spark.createDataFrame([(1, "a", 70.0), (1, "b", 72.0), (1, "c", 74.0)], "id INT, model STRING, p DOUBLE")
    assert models.blend_predictions(scored, metrics).collect()[0].blended == pytest.approx(71.5)
    zero = spark.createDataFrame([("a", 0.0), ("b", 2.0)], "model STRING, mae DOUBLE")
    w = {r.model: r.weight for r in models.blend_weights(zero).collect()}
    assert w == {"a": 1.0, "b": 0.0}


def test_race_forecast_is_ranked(spark, source):
    out = modelling.predict_race(spark, source).collect()
    timed = sorted((r for r in out if r.race_time_ms is not None), key=lambda r: r.finish_position)
    assert [r.finish_position for r in timed] == list(range(1, len(timed) + 1))
    assert all(a.race_time_ms <= b.race_time_ms for a, b in zip(timed, timed[1:]))
    assert sum(r.points for r in out) == sum([25, 18, 15, 12, 10, 8, 6, 4, 2, 1][: len(timed)])
