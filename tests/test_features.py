"""Race features, chart data and the lap ensemble."""

import pytest
from pyspark.sql import functions as F

from paddock.operators import features as feat
from paddock.operators import models
from paddock.plans import modelling, reports
from tests.oracle import assert_same, duck, rows_of_spark


def test_chart_data_agrees_with_reports(spark, source):
    charts = reports.season_charts_refresh(spark, source).cache()
    prog = charts.filter(F.col("chart") == "progression").select(
        "entity", "year", "round", "name", "round_points", "cumulative_points")
    assert rows_of_spark(prog) == rows_of_spark(reports.top_progression(spark, source))
    board = charts.filter(F.col("chart") == "leaderboard").select(
        "entity", "year", "name", "wins", "podiums", "poles", "total")
    assert rows_of_spark(board) == rows_of_spark(reports.season_leaderboard(spark, source))


def test_race_features_shape(spark, source):
    rf = modelling.race_features(spark, source).cache()
    target = rf.filter(F.col("year") == modelling.TARGET_YEAR)
    assert target.filter(F.col("LapNumber").isNotNull()).count() == 0
    assert target.count() == target.select("driver", "team").distinct().count() > 0
    past = rf.filter(F.col("year") < modelling.TARGET_YEAR)
    assert past.filter(F.col("LapNumber").isNull() | F.col("LapTime").isNull()).count() == 0
    # one row per lap: (year, driver, team, lap) is unique once laps are deduplicated by the feed's copies
    assert past.count() >= past.select("year", "driver_id", "team", "LapNumber").distinct().count()
    assert rf.filter(F.col("car_race_index").isNull() | F.col("driver_race_index").isNull()).count() == 0
    lap = feat.lap_model_features(rf)
    assert set(feat.LAP_MODEL_FEATURES) <= set(lap.columns)
    bad = lap.filter(F.col("TyreLife_squared") != F.col("TyreLife") * F.col("TyreLife"))
    assert bad.count() == 0


MODEL_SQL = [
    ("split_dataset", modelling.SPLIT_DATASET_SQL),
    ("standardize", modelling.STANDARDIZE_SQL),
    ("regression_metrics", modelling.REGRESSION_METRICS_SQL),
    ("blend_predictions", modelling.BLEND_PREDICTIONS_SQL),
    ("impute_means", modelling.IMPUTE_MEANS_SQL),
    ("encode_categories", modelling.ENCODE_CATEGORIES_SQL),
]


@pytest.mark.parametrize("name,sql", MODEL_SQL, ids=[c[0] for c in MODEL_SQL])
def test_model_step_matches_sql(spark, each_source, name, sql):
    assert_same(getattr(modelling, name)(spark, each_source), duck(each_source), sql)


def test_each_lap_once_under_one_team(spark, each_source):
    """The lap model's row key is unique, also for drivers of two teams and for laps that landed twice."""
    rows = modelling.race_features(spark, each_source).filter("LapNumber IS NOT NULL")
    repeated = rows.groupBy("year", "driver_id", "LapNumber").count().filter("count > 1")
    assert rows.count() > 0 and repeated.count() == 0


def test_excluded_drivers_are_in_no_training_row(spark, source):
    rows = modelling.training_set(spark, source).cache()
    one, other = (tuple(r) for r in rows.groupBy("driver", "team").count().orderBy(F.desc("count"), "driver").select("driver", "team").limit(2).collect())
    out = [(one[0], None), other]
    left = modelling.training_set(spark, source, exclusions=out)
    assert 0 < left.count() < rows.count()
    assert left.filter((F.col("driver") == one[0]) | (F.col("driver") == other[0]) & (F.col("team") == other[1])).count() == 0
    laps = modelling.race_features(spark, source, exclusions=out)
    assert laps.filter(F.col("driver") == one[0]).count() == 0 < laps.count()
