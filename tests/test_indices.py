import pytest
from pyspark.sql import functions as F

from paddock.operators import indices as ops
from paddock.plans import indices
from paddock.sources.tables import Catalog
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    ("exclude_entries", indices.EXCLUDE_ENTRIES_SQL),
    ("teammate_pairs", indices.TEAMMATE_PAIRS_SQL),
    ("team_qualifying_index", indices.TEAM_QUALIFYING_INDEX_SQL),
    ("team_race_index", indices.TEAM_RACE_INDEX_SQL),
    ("teammate_qualifying_index", indices.TEAMMATE_QUALIFYING_INDEX_SQL),
    ("driver_race_index", indices.DRIVER_RACE_INDEX_SQL),
    ("driver_season_summary", indices.DRIVER_SEASON_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_index_matches_sql(spark, each_source, name, sql):
    assert_same(getattr(indices, name)(spark, each_source), duck(each_source), sql)


def test_merged_sides_match_sql(spark, source):
    q = Catalog(spark, source).qualifying_results
    assert_same(ops.teammate_qualifying_index(q, merge_sides=True), duck(source),
                indices.TEAMMATE_QUALIFYING_INDEX_MERGED_SQL)


def test_worked_examples(spark):
    q = spark.createDataFrame([(2020, "A", 1), (2020, "A", 3), (2020, "A", 12)],
                              "year INT, constructor STRING, position INT")
    r = ops.team_qualifying_index(q).collect()[0]
    assert (r.total_entries, r.avg_qualifying_position, r.best_grid_position, r.qualifying_consistency,
            r.front_row_lockouts, r.q3_appearances, r.q3_percentage, r.car_quali_index) == (
        3, 5.33, 1, 4.78, 2, 2, 66.7, 98.67)
    race = spark.createDataFrame(
        [(2020, "A", 1, "Finished", 25), (2020, "A", 4, "Lapped", 12), (2020, "A", None, "Retired", None)],
        "year INT, constructor STRING, finish_position INT, status STRING, points INT",
    ).withColumn("points", F.col("points").cast("decimal(8,2)"))
    r = ops.team_race_index(race).collect()[0]
    assert (r.total_races, r.avg_finish_position, r.wins, r.podiums, r.points_finishes, r.reliability_rate,
            float(r.total_points), r.car_race_index) == (3, 2.5, 1, 1, 2, 33.3, 37.0, 78.03)


def test_exact_rounding_of_ties(spark):
    # 2.675 is a rounding tie that floating point division gets wrong.
    rows = [(2020, "T", p) for p in (2, 3, 3, 3)] + [(2020, "T", 2)] * 0
    q = spark.createDataFrame(rows + [(2020, "U", 1), (2020, "U", 4)], "year INT, constructor STRING, position INT")
    got = {r.constructor: r.avg_qualifying_position for r in ops.team_qualifying_index(q).collect()}
    assert got == {"T": 2.75, "U": 2.5}
    q = spark.createDataFrame([(2020, "V", p) for p in [1] * 3 + [3] * 1 + [4] * 36] +
                              [(2020, "W", p) for p in [2] * 5 + [3] * 3],
                              "year INT, constructor STRING, position INT")
    got = {r.constructor: r.avg_qualifying_position for r in ops.team_qualifying_index(q).collect()}
    # V: 150/40 = 3.75; W: 19/8 = 2.375 -> 2.38 (half away from zero)
    assert got == {"V": 3.75, "W": 2.38}


def test_exclusions(spark, source):
    race = Catalog(spark, source).race_results
    some = race.select("driver", "constructor").limit(1).collect()[0]
    kept = ops.exclude_entries(race, [(some.driver, some.constructor)])
    assert kept.filter((F.col("driver") == some.driver) & (F.col("constructor") == some.constructor)).count() == 0
    anywhere = ops.exclude_entries(race, [(some.driver, None)])
    assert anywhere.filter(F.col("driver") == some.driver).count() == 0
    assert rows_of_spark(ops.exclude_entries(race, [])) == rows_of_spark(race)


def test_pair_gaps_cancel(spark, source):
    idx = indices.teammate_qualifying_index(spark, source)
    total = idx.agg(F.sum(F.col("avg_gap") * F.col("races_compared"))).collect()[0][0]
    assert abs(total) < 1e-6 * max(1, idx.count()) + 0.01 * idx.count()


def test_index_jobs_apply_exclusions(spark, source):
    race = Catalog(spark, source).race_results
    some = race.groupBy("driver", "constructor").count().orderBy("driver", "constructor").first()
    pair = [(some.driver, some.constructor)]
    got = indices.driver_race_index(spark, source, pair)
    assert got.filter((F.col("driver") == some.driver) & (F.col("constructor") == some.constructor)).count() == 0
    assert got.count() == indices.driver_race_index(spark, source).count() - indices.driver_race_index(
        spark, source).filter((F.col("driver") == some.driver) & (F.col("constructor") == some.constructor)).count()
