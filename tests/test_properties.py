"""Properties: round trips, invariance under repartitioning, running totals."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions.timing import STYLES, parse_duration_ms
from paddock.operators import career, indices, season
from paddock.sources.tables import Catalog
from tests.oracle import rows_of_spark


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10 * 3600 * 1000), min_size=1, max_size=200))
def test_display_then_parse_returns_the_milliseconds(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms BIGINT")
    for style in ("mm_ss", "hh_mm_ss", "h_mm_ss", "mm_ss_micro"):
        back = df.select("ms", parse_duration_ms(STYLES[style](F.col("ms"))).alias("b")).collect()
        assert all(r.ms == r.b for r in back), style


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 59), st.integers(0, 59), st.integers(0, 999_999_999)), min_size=1,
                max_size=50))
def test_fractions_round_half_away_from_zero(spark, parts):
    texts = [(f"{m}:{s:02d}.{f:09d}",) for m, s, f in parts]
    got = spark.createDataFrame(texts, "t STRING").select(parse_duration_ms(F.col("t")).alias("ms")).collect()
    for (m, s, f), r in zip(parts, got):
        nanos = ((m * 60 + s) * 10**9) + f
        assert r.ms == (nanos + 500_000) // 1_000_000


def test_reports_survive_repartitioning(spark, source):
    t = Catalog(spark, source)
    race, quali, dc = t.race_results, t.qualifying_results, t.drivers_championship
    shuffled = race.repartition(7, "driver").sortWithinPartitions(F.rand(1))
    for op in (career.career_totals, career.career_milestones, career.career_bests, indices.team_race_index,
               indices.driver_race_index):
        assert rows_of_spark(op(race)) == rows_of_spark(op(shuffled)), op.__name__
    q2 = quali.repartition(5).sortWithinPartitions(F.rand(2))
    assert rows_of_spark(indices.teammate_qualifying_index(quali)) == rows_of_spark(indices.teammate_qualifying_index(q2))
    d2 = dc.repartition(3).sortWithinPartitions(F.rand(3))
    assert rows_of_spark(season.driver_standings(dc)) == rows_of_spark(season.driver_standings(d2))


def test_last_running_total_equals_ledger_sum(spark, source):
    t = Catalog(spark, source)
    ledger = season.points_ledger(t.race_results, t.sprint_race_results)
    prog = season.points_progression(ledger)
    last = prog.groupBy("entity", "year", "name").agg(F.max_by("cumulative_points", "round").alias("last"))
    sums = ledger.groupBy("year", F.col("driver").alias("name")).agg(
        F.sum(F.coalesce("points", F.lit(0))).cast("decimal(18,2)").alias("total"))
    joined = last.filter(F.col("entity") == "driver").join(sums, ["year", "name"])
    assert joined.filter(F.col("last") != F.col("total")).count() == 0
    assert joined.count() == sums.count()
