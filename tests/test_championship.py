"""Standings, forecast tests, pit stops and corrections. All built rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import championship, repair, timing
from paddock.plans import championship as jobs
from paddock.plans import feed, modelling
from paddock.sources.tables import read_table
from tests.oracle import assert_same, duck, rows_of_spark


def results(spark, rows):
    """Race rows of (id, round, driver_id, constructor, finish_position, points) in one season."""
    names = ("id", "round", "driver_id", "constructor", "finish_position", "points")
    full = [tuple({"year": 2024, "grand_prix": "GP", "circuit": "C", "driver": "Name", "status": "Finished", **dict(zip(names, r))}.get(f.name) for f in schemas.RACE_RESULTS.fields if f.name != "points") + (r[5],) for r in rows]
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in schemas.RACE_RESULTS.fields if f.name != "points"]
    return spark.createDataFrame(full, ", ".join([*fields, "points int"])).withColumn("points", F.col("points").cast("decimal(8,2)"))


def test_standings_match_sql_and_are_written(spark, each_source, tmp_path):
    dest = str(tmp_path / "new")
    rows = jobs.refresh_standings(spark, each_source, dest)
    assert_same(rows, duck(each_source), jobs.REFRESH_STANDINGS_SQL)
    sums = {r.entity: r.points for r in rows.groupBy("entity").agg(F.sum("points").alias("points")).collect()}
    assert sums["driver"] == sums["team"]
    for entity, name in (("driver", "drivers_championship"), ("team", "constructors_championship")):
        table = read_table(spark, dest, name, schemas.STORED_TABLES[name])
        assert table.count() == table.select("id").distinct().count() == rows.filter(F.col("entity") == entity).count()


def test_a_driver_with_two_teams_has_one_position(spark):
    race = results(spark, [(1, 1, "A", "X", 1, 25), (2, 1, "B", "Y", 2, 18), (3, 1, "A", "X", 1, 25), (4, 2, "A", "Y", None, None), (5, 2, "B", "Y", 1, 25)])
    sprint = results(spark, [(1, 2, "A", "Y", 1, 8)])
    got = {(r.entity, r.driver_id, r.constructor): (r.position, int(r.points), r.wins) for r in championship.standings(race, sprint).collect()}
    assert got == {("driver", "B", "Y"): (1, 43, 1), ("driver", "A", "X"): (2, 25, 1), ("driver", "A", "Y"): (2, 8, 0),
                   ("team", None, "Y"): (1, 51, 1), ("team", None, "X"): (2, 25, 1)}


def test_forecasts_use_earlier_rounds_only(spark):
    race = [(1, 1, "A", "X", 1, 25), (2, 1, "B", "Y", 2, 18), (3, 2, "A", "X", 2, 18), (4, 2, "B", "Y", 1, 25), (5, 2, "C", "Z", None, 0)]
    sprint = [(1, 1, "B", "Y", 1, 8), (2, 2, "A", "X", 1, 8)]
    rows = {r.driver_id: r for r in championship.backtest(results(spark, race), results(spark, sprint)).collect()}
    assert {d: (r["round"], int(r.points_before), r.standing_before) for d, r in rows.items()} == {"A": (2, 25, 2), "B": (2, 26, 1), "C": (2, 0, 3)}
    # 25 for the win, 10 for the podium, 3 for the top ten, 100 for finishing, and a tenth of 25 points
    assert rows["A"].car_race_index == 140.5 and rows["C"].car_race_index == 0
    assert [rows[d].predicted_position for d in "BAC"] == [1, 2, 3] and rows["C"].position_error is None
    changed = [(*r[:4], 3, 1) if r[1] == 2 else r for r in race]
    again = {r.driver_id: r.avg_lap_s for r in championship.backtest(results(spark, changed), results(spark, sprint)).collect()}
    assert again == {d: r.avg_lap_s for d, r in rows.items()}
    (season,) = championship.forecast_accuracy(championship.backtest(results(spark, race), results(spark, sprint))).collect()
    assert (season.mean_position_error, season.winners_forecast) == (0, 1)


def test_pit_stop_rows(spark):
    at = dt.datetime(2024, 5, 1)
    def lap(n, time, into=None, out=None, tyre="soft", status="1"):
        row = {"year": 2024, "round": 1, "session": "Race", "Driver": "A", "DriverNumber": "1", "Team": "X", "LapNumber": n, "LapTime": time, "PitInTime": into,
               "PitOutTime": out, "Compound": tyre, "FreshTyre": True, "TrackStatus": status, "LapStartDate": at, "ingested_at": at}
        return tuple(row.get(f.name) for f in schemas.LAP_TIMES.fields)
    laps = [lap(1, 99_000), lap(2, 80_000), lap(3, 81_000), lap(3, 81_000), lap(4, 85_000, into=400_000), lap(5, 95_000, out=422_000, tyre=" Hard\t"), lap(6, 0), lap(7, 70_000, status="4"), lap(8, 84_000, into=800_000)]
    got = [(r.LapNumber, r.stop_number, r.pit_lane_ms, r.loss_ms, r.compound_before, r.compound_after) for r in timing.pit_stops(spark.createDataFrame(laps, schemas.LAP_TIMES)).orderBy("LapNumber").collect()]
    assert got == [(4, 1, 22_000, 19_000.0, "SOFT", "HARD"), (8, 2, None, None, "SOFT", None)]


def test_corrections(spark):
    stored = results(spark, [(1, 1, "A", "X", 1, 25), (2, 1, "B", "Y", 2, 18), (3, 1, "B", "Y", 2, None), (4, 1, "C", "Z", 3, 99), (5, 9, "A", "X", 1, 25)])
    landed = results(spark, [(0, 1, "A", "X", 2, 18), (0, 1, "B", "Y", 1, 25), (0, 1, "C", "Z", 3, 15)]).withColumn("status", F.lit(None).cast("string"))
    fixed = repair.correct(stored, landed)
    changes = sorted((r.id, r.column_name, r.old_value, r.new_value) for r in fixed.select("id", F.inline("changes")).collect())
    assert changes == [(1, "finish_position", "1", "2"), (1, "points", "25.00", "18.00"), (2, "finish_position", "2", "1"), (2, "points", "18.00", "25.00"),
                       (3, "finish_position", "2", "1"), (3, "points", None, "25.00")]
    assert fixed.count() == 5
    assert repair.correct(fixed.drop("changes"), landed).filter("size(changes) > 0").count() == 0


def test_corrected_tables_need_no_more_corrections(spark, source, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    assert feed.apply_corrections(spark, source, first).count() > 0
    for name in ("session_results", "event_schedule"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(first, f"{name}.parquet"))
    assert feed.apply_corrections(spark, first, second).count() == 0


def test_names_take_the_usual_stored_spelling(spark):
    race = results(spark, [(1, 1, "A", "Team  X", 1, 25), (2, 2, "A", "Team X", 1, 25), (3, 3, "A", "Team X", 1, 25)]).withColumn("driver", F.lit("Zoé Öst"))
    landed = spark.createDataFrame([
        (2024, 1, "A", "Zoé Öst", "Team X"), (2024, 2, " ", "  ZOÉ   öst ", "TEAM x"), (2024, 2, " ", "  ZOÉ   öst ", "TEAM x"), (2023, 2, None, "Zoé Öst", "Team X"),
        (2024, 3, "B", "Zoe Öst", "New"), (2024, 4, "C", "Zoe Öst", "New"), (2024, 5, None, "Zoe Öst", None),
    ], "year int, round int, Abbreviation string, FullName string, TeamName string")
    rows = repair.match_names(landed, race)
    changed = sorted((r["round"], r.column_name, r.old_value, r.new_value) for r in rows.select("round", F.inline("changes")).collect())
    assert changed == [(2, "Abbreviation", " ", "A"), (2, "FullName", "  ZOÉ   öst ", "Zoé Öst"), (2, "TeamName", "TEAM x", "Team X")]
    assert rows.count() == 6


def entrants(spark, *rows):
    return spark.createDataFrame(rows, "driver_id string, avg_lap_s double, dnf_probability double, points_now int").withColumn("points_now", F.col("points_now").cast("decimal(18,2)"))


def test_simulated_chances_are_near_the_exact_ones(spark):
    # Equal cars, of which B retires in half of all races: A wins three races of four.
    cars = entrants(spark, ("A", 100.0, 0.0, 0), ("B", 100.0, 0.5, 0), ("C", 200.0, None, 10))
    got = {r.driver_id: r for r in championship.simulate(cars, spark.range(1, 3).toDF("round"), 10_000, 1).collect()}
    assert got["A"].win_share == pytest.approx(0.75, abs=0.02) and got["B"].win_share == pytest.approx(0.25, abs=0.02)
    assert (got["A"].podium_share, got["A"].dnf_share, got["C"].win_share) == (1, 0, 0)
    assert got["B"].dnf_share == pytest.approx(0.5, abs=0.02)
    assert got["A"].mean_final_points == pytest.approx(2 * (0.75 * 25 + 0.25 * 18), abs=1)
    assert got["C"].mean_final_points == pytest.approx(10 + 2 * (0.5 * 15 + 0.5 * 18), abs=1)
    # A wins both races in 9 of 16 seasons and B in 1. In the other 6, A's 43 points are level with C's in 4 and with B's in 2.
    assert [got[d].title_share for d in "ABC"] == pytest.approx([12 / 16, 2 / 16, 2 / 16], abs=0.02)


def test_length_and_number_of_stops_decide_between_near_cars(spark):
    # The slower car needs 22 s more: it must stop once, the other twice, and both stops together last longer.
    cars = entrants(spark, ("A", 100.0, 0.0, 0), ("B", 100.5, 0.0, 0))
    got = {r.driver_id: r.win_share for r in championship.simulate(cars, spark.range(1).toDF("round"), 20_000, 2).collect()}
    # 2a - b > 22 for a and b even in 20 to 25: with u = a - 20 and v = b - 20, 2u - v > 2, which has a share of 11/20.
    assert got["B"] == pytest.approx(0.3 * 0.7 * 0.55, abs=0.02)


def test_a_finished_season_has_its_champions(spark):
    cars = entrants(spark, ("A", 100.0, 0.1, 30), ("B", 100.0, 0.1, 30), ("C", 100.0, 0.1, 10))
    got = {r.driver_id: tuple(r)[1:] for r in championship.simulate(cars, spark.range(0).toDF("round"), 100, 1).collect()}
    assert got == {"A": (30, None, None, None, 0.5), "B": (30, None, None, None, 0.5), "C": (10, None, None, None, 0)}


def test_races_are_drawn_within_a_row(spark):
    """A long season with many cars makes no rows for its races or their cars, only sums for each block of seasons."""
    cars = entrants(spark, *[(f"D{n}", 100.0, 0.1, 0) for n in range(200)])
    odds = championship.simulate(cars, spark.range(500).toDF("round"), 60, 3)
    assert "Generate" not in odds._jdf.queryExecution().executedPlan().toString()
    total = odds.agg(F.sum("win_share"), F.sum("podium_share"), F.sum("title_share"), F.sum("mean_final_points")).first()
    assert tuple(total) == pytest.approx((1, 3, 1, 500 * 101))


def test_odds_are_those_of_the_forecast_drivers(spark, source):
    odds = modelling.championship_odds(spark, source, runs=500)
    again = modelling.championship_odds(spark, source, runs=500)
    assert rows_of_spark(odds) == rows_of_spark(again)
    assert {r.driver_id for r in odds.collect()} == {r.driver_id for r in modelling.predict_race(spark, source).collect()}
    assert odds.agg(F.sum("title_share")).first()[0] == pytest.approx(1)


def test_a_second_weekend_update_changes_nothing(spark, each_source, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    moved = jobs.weekend_update(spark, each_source, first)
    assert moved.filter("not points_before <=> points").count() > 0
    for name in ("session_results", "event_schedule"):
        os.symlink(os.path.join(each_source, f"{name}.parquet"), os.path.join(first, f"{name}.parquet"))
    again = jobs.weekend_update(spark, first, second)
    assert again.filter("not (points_before <=> points and position_before <=> position)").count() == 0 < again.count()
    for name in ("race_results", "qualifying_results", "sprint_race_results", "sprint_qualifying_results", "drivers_championship", "constructors_championship"):
        old, new = (read_table(spark, folder, name, schemas.STORED_TABLES[name]) for folder in (first, second))
        assert old.exceptAll(new).count() == new.exceptAll(old).count() == 0
    assert spark.read.parquet(os.path.join(second, "charts")).count() > 0
