"""Physical plans: no Python evaluation, no cartesian or nested-loop joins, filters reach the scan."""

import pytest

from paddock.plans import careers, feed, indices, modelling, reports, timing

JOBS = {
    **{n: getattr(reports, n) for n in (
        "driver_standings", "season_calendar", "results_matrix", "points_progression", "top_progression",
        "season_leaderboard", "season_charts_refresh", "next_race", "available_seasons", "team_rosters")},
    **{n: getattr(careers, n) for n in (
        "career_totals", "career_milestones", "career_bests", "best_championship", "driver_profile", "team_profile")},
    **{n: getattr(indices, n) for n in (
        "teammate_pairs", "team_qualifying_index", "team_race_index", "teammate_qualifying_index",
        "driver_race_index", "driver_season_summary")},
    **{n: getattr(timing, n) for n in (
        "normalize_timings", "enrich_laps", "race_totals", "classify_race", "gap_to_leader", "grid_summary",
        "dedupe_entries", "pace_estimate")},
    **{n: getattr(feed, n) for n in (
        "pending_sessions", "ingest_race_results", "feed_validation", "table_stats", "high_water_marks")},
    **{n: getattr(modelling, n) for n in (
        "qualifying_features", "race_features", "standardize", "impute_means", "regression_metrics",
        "blend_predictions", "predict_race", "split_dataset")},
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, source, name):
    plan = physical(JOBS[name](spark, source))
    assert not [w for w in FORBIDDEN if w in plan], plan


def test_season_filter_reaches_the_scan(spark, source):
    from pyspark.sql import functions as F

    plan = physical(reports.driver_standings(spark, source).filter(F.col("year") == 2020))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2020)]" in plan
    plan = physical(indices.team_race_index(spark, source).filter(F.col("year") == 2020))
    assert "EqualTo(year,2020)" in plan
    assert "ReadSchema: struct<year:int,constructor:string,finish_position:int,status:string,points:decimal(8,2)>" in plan


def test_laps_of_one_circuit_are_read_alone(spark, source):
    """The events at the circuit reach the lap scan as a pushed filter, so it is below every exchange."""
    plan = modelling.race_features(spark, source)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "lap_times" in line)
    pushed = scan.split("PushedFilters: ")[1]
    assert "(round," in pushed and "Or(" in pushed
