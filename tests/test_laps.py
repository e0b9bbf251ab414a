"""Lap charts and tyre wear on small tables. All laps are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import timing
from paddock.plans import timing as jobs

START = dt.datetime(2024, 5, 1, 12)


def laps(spark, *rows):
    full = [{"year": 2024, "round": 1, "session": "Race", "DriverNumber": "1", "Team": "X", "FreshTyre": True, "TrackStatus": "1",
             "LapStartDate": START, "ingested_at": START, **row} for row in rows]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schemas.LAP_TIMES.fields) for row in full], schemas.LAP_TIMES)


def lap(driver, number, start_ms, time):
    return {"Driver": driver, "LapNumber": number, "LapStartDate": START + dt.timedelta(milliseconds=start_ms), "LapTime": time}


def test_lap_chart_rows(spark):
    rows = [lap("A", 1, 0, 90_000), lap("A", 2, 90_000, 95_000), lap("A", 3, 185_000, None),
            lap("B", 1, 0, 91_000), lap("B", 1, 0, 91_000), lap("B", 2, 91_000, 0), lap("B", 3, 181_000, 90_000),
            lap("C", 1, 0, 91_000), lap("C", 3, 200_000, 80_000)]
    got = {(r.Driver, r.LapNumber): tuple(r)[6:] for r in timing.lap_chart(laps(spark, *rows)).collect()}
    assert got == {("A", 1): (1, 0, None, None), ("B", 1): (2, 1_000, 1_000, None), ("C", 1): (3, 1_000, 0, None),
                   ("B", 2): (1, 0, None, 1), ("A", 2): (2, 4_000, 4_000, -1),
                   ("B", 3): (1, 0, None, 0), ("C", 3): (2, 9_000, 9_000, None), ("A", 3): (None, None, None, None)}


def test_lap_chart_deals_rows_once(spark, source):
    plan = jobs.lap_chart(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_tasks_hold_no_more_laps_as_the_table_grows(spark):
    races = spark.range(2_000_000).select((F.col("id") / 1000).cast("int").alias("round"), (F.col("id") % 1000).cast("int").alias("LapNumber"))
    table = races.join(F.broadcast(laps(spark, lap("A", 1, 0, 90_000)).drop("round", "LapNumber"))).select(*schemas.LAP_TIMES.fieldNames())
    plan = timing.lap_chart(table)._jdf.queryExecution().executedPlan().toString()
    assert ", 20), REPARTITION_BY_NUM" in plan


def test_tasks_hold_no_more_laps_of_pit_stops_as_the_table_grows(spark):
    races = spark.range(2_000_000).select((F.col("id") / 1000).cast("int").alias("round"), (F.col("id") % 1000).cast("int").alias("LapNumber"))
    table = races.join(F.broadcast(laps(spark, lap("A", 1, 0, 90_000)).drop("round", "LapNumber"))).select(*schemas.LAP_TIMES.fieldNames())
    plan = timing.pit_stops(table)._jdf.queryExecution().executedPlan().toString()
    assert ", 20), REPARTITION_BY_NUM" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def stint(driver, number, compound, times, level=0):
    return [{"Driver": driver, "Stint": number, "Compound": compound, "LapNumber": 10 * number + age, "TyreLife": age, "LapTime": t + level} for age, t in enumerate(times, 1)]


def test_tyre_wear_slopes(spark):
    rows = [*stint("A", 1, " soft ", [80_000, 80_100, 80_200]), *stint("B", 1, "SOFT", [90_000, 90_300]), *stint("B", 2, "hard", [85_000]),
            *stint("C", 1, "unknown", [1, 2]), *stint("C", 2, None, [1, 2])]
    got = {r.compound: (r.stints, r.laps, r.wear_ms) for r in timing.tyre_wear(laps(spark, *rows)).collect()}
    # By hand: products 200 and 150, squares 2 and 0.5.
    assert got == {"SOFT": (2, 5, pytest.approx(140)), "HARD": (1, 1, None)}


def test_a_stint_that_is_slower_throughout_changes_no_wear(spark, source):
    table = spark.read.parquet(f"{source}/lap_times.parquet")
    slower = table.withColumn("LapTime", F.when(F.col("LapTime") > 0, F.col("LapTime") + F.when(F.crc32(F.concat_ws(":", "Driver", "Stint")) % 2 == 0, 7_000).otherwise(0)))
    wear = lambda t: {(r.year, r["round"], r.compound): r.wear_ms for r in timing.tyre_wear(t).collect()}
    before = wear(table)
    assert before and wear(slower) == pytest.approx(before, abs=1e-6)
