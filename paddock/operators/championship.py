"""Championship tables rebuilt from results, and race forecasts tested against past seasons."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.points import RACE_SCALE
from paddock.operators.common import count_if
from paddock.operators.indices import car_race_index
from paddock.operators.repair import first_loaded
from paddock.operators.timing import pace_estimate


def _points() -> Column:
    return F.coalesce(F.col("points"), F.lit(0).cast("decimal(8,2)"))


def standings(race: DataFrame, sprint: DataFrame) -> DataFrame:
    """Season standings of drivers (a row for each of their teams) and of teams.

    Points count from races and sprints, wins from races; a car that was loaded twice
    counts once. A driver's rows share the position of their season total.
    """
    won = F.when(F.col("finish_position") == 1, 1).otherwise(0)
    part = lambda rows, wins: first_loaded(rows).select("year", "driver_id", "driver", "constructor", _points().alias("points"), wins.alias("wins"))
    shares = part(race, won).unionByName(part(sprint, F.lit(0))).groupBy("year", "driver_id", "constructor").agg(
        F.sum("points").alias("points"), F.sum("wins").alias("wins"), F.min("driver").alias("driver"))
    season = Window.partitionBy("year", "driver_id")
    drivers = shares.withColumns({
        "driver": F.min("driver").over(season), "total": F.sum("points").over(season), "total_wins": F.sum("wins").over(season), "entity": F.lit("driver"),
    })
    teams = shares.groupBy("year", "constructor").agg(F.sum("points").alias("points"), F.sum("wins").alias("wins")).withColumns({
        "entity": F.lit("team"), "driver": F.lit(None).cast("string"), "driver_id": F.lit(None).cast("string"), "total": F.col("points"), "total_wins": F.col("wins"),
    })
    name = F.when(F.col("entity") == "team", F.col("constructor"))
    order = Window.partitionBy("entity", "year").orderBy(F.desc("total"), F.desc("total_wins"), "driver", "driver_id", name)
    return drivers.unionByName(teams).select(
        "entity", "year", F.dense_rank().over(order).cast("int").alias("position"), "driver", "driver_id", "constructor",
        F.col("points").cast("decimal(18,2)").alias("points"), F.col("wins").cast("long").alias("wins"))


def season_totals(rows: DataFrame) -> DataFrame:
    """Standings with one row per name: a driver's teams are summed."""
    name = F.when(F.col("entity") == "team", F.col("constructor")).otherwise(F.col("driver_id"))
    return rows.groupBy("entity", "year", name.alias("name")).agg(
        F.min("position").alias("position"), F.sum("points").cast("decimal(18,2)").alias("points"), F.sum("wins").alias("wins"))


def movements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Position and points of every driver and team in ``after``, beside those they had in ``before``."""
    old = season_totals(before).select("entity", "year", "name", F.col("position").alias("position_before"), F.col("points").alias("points_before"))
    return season_totals(after).join(old, ["entity", "year", "name"], "left").select(
        "entity", "year", "name", "position_before", "position", "points_before", "points", "wins")


def championship_rows(rows: DataFrame, entity: str) -> DataFrame:
    """Standings of one entity in the columns of its championship table.

    Ids count up within a season, in order of position. Results don't tell a team's
    nationality; its name serves as its id.
    """
    order = Window.partitionBy("year").orderBy("position", F.desc("points"), "constructor")
    number = F.col("year").cast("long") * 1_000_000_000 + F.row_number().over(order)
    who = ["driver", "driver_id", F.col("constructor").alias("constructors")] if entity == "driver" else [
        "constructor", F.col("constructor").alias("constructor_id"), F.lit(None).cast("string").alias("nationality")]
    return rows.filter(F.col("entity") == entity).select(
        number.alias("id"), "year", "position", *who, F.col("points").cast("decimal(8,2)").alias("points"), F.col("wins").cast("int").alias("wins"))


def backtest(race: DataFrame, sprint: DataFrame) -> DataFrame:
    """Forecast of every past race from the rounds before it in its season, beside the real finish.

    The first race of a season has nothing to go by and is left out.
    """
    cars = first_loaded(race)
    before = lambda *keys: Window.partitionBy(*keys).orderBy("round").rangeBetween(Window.unboundedPreceding, -1)
    columns = ["year", "round", "driver_id", "constructor", "finish_position"]
    scored = cars.select(*columns, _points().alias("points"), F.lit(True).alias("is_race")).unionByName(
        first_loaded(sprint).select(*columns, _points().alias("points"), F.lit(False).alias("is_race")))
    known = F.coalesce(F.sum("points").over(before("year", "driver_id")), F.lit(0)).cast("decimal(18,2)")
    entries = scored.withColumn("points_before", known).filter("is_race")

    finish = F.col("finish_position")
    counts = {"n": F.count(F.lit(1)), "wins": count_if(finish == 1), "podiums": count_if(finish <= 3), "top10": count_if(finish <= 10),
              "finished": count_if(F.col("status") == "Finished"), "tp": F.sum(_points())}
    per_race = cars.groupBy("year", "round", "constructor").agg(*[total.alias(c) for c, total in counts.items()])
    index = per_race.withColumns({c: F.sum(c).over(before("year", "constructor")) for c in counts}).select(
        "year", "round", "constructor", F.coalesce(car_race_index(), F.lit(0.0)).alias("car_race_index"))
    first = cars.groupBy("year").agg(F.min("round").alias("first_round"))

    grid = Window.partitionBy("year", "round")
    rows = entries.join(first, "year").filter("round > first_round").join(index, ["year", "round", "constructor"])
    ranked = rows.withColumn("standing_before", F.rank().over(grid.orderBy(F.desc("points_before"))).cast("int"))
    paced = pace_estimate(ranked.withColumn("championship_position", F.col("standing_before")))
    predicted = F.row_number().over(grid.orderBy("avg_lap_s", "driver_id")).cast("int")
    return paced.withColumn("predicted_position", predicted).select(
        "year", "round", "driver_id", "constructor", "points_before", "standing_before", "car_race_index", "avg_lap_s", "predicted_position",
        "finish_position", (F.col("predicted_position") - F.col("finish_position")).alias("position_error"))


def forecast_accuracy(tested: DataFrame) -> DataFrame:
    """Per season: mean absolute position error, and the share of winners that were forecast."""
    winner = F.col("finish_position") == 1
    return tested.groupBy("year").agg(
        F.avg(F.abs("position_error")).alias("mean_position_error"),
        F.avg(F.when(winner, (F.col("predicted_position") == 1).cast("double"))).alias("winners_forecast"))


SEASONS_AT_ONCE = 50
CARS_AT_ONCE = 100_000  # arrays of this length stay in a core's cache
_CHANCES = "driver_id string, runs long, races long, final long, wins long, podiums long, dnfs long, title double"


def _seasons(seed: int, laps: int):
    """Simulate each row's seasons and return every car's sums over them."""
    scoring = np.array(RACE_SCALE) * 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["cars"]:
                    yield sums(**row)

    def sums(block: int, runs: int, races: int, cars: list[dict]) -> pa.RecordBatch:
        random = np.random.Generator(np.random.SFC64([seed % 2**64, block]))  # a repeated task draws the same
        base, retires, now = (np.array([car[x] for car in cars]) for x in ("avg_lap_s", "dnf_probability", "cents"))
        n, base = len(cars), base * laps
        final, wins, podiums, dnfs = np.tile(now, runs), np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
        step, paid = max(1, CARS_AT_ONCE // n), min(n, len(scoring))
        for first in range(0, runs * races, step):
            of_run = np.arange(first, min(first + step, runs * races)) // races
            draw = lambda: random.random((len(of_run), n), np.float32)
            time = base + np.where(draw() < 0.3, 1, 2) * (20 + 5 * draw())
            retired = draw() < retires
            np.copyto(time, np.inf, where=retired)
            ahead = np.argpartition(time, paid - 1, 1)[:, :paid]
            ahead = np.take_along_axis(ahead, np.argsort(np.take_along_axis(time, ahead, 1), 1), 1)
            there = ~np.take_along_axis(retired, ahead, 1)
            np.add.at(final, (of_run[:, None] * n + ahead)[there], np.broadcast_to(scoring[:paid], ahead.shape)[there])
            wins += np.bincount(ahead[:, 0][there[:, 0]], minlength=n)
            podiums += np.bincount(ahead[:, :3][there[:, :3]], minlength=n)
            dnfs += retired.sum(0)
        final = final.reshape(runs, n)
        champions = final == final.max(1, keepdims=True)
        title = (champions / champions.sum(1, keepdims=True)).sum(0)
        return pa.record_batch({
            "driver_id": pa.array([car["driver_id"] for car in cars], pa.string()), "runs": np.full(n, runs), "races": np.full(n, runs * races),
            "final": final.sum(0), "wins": wins, "podiums": podiums, "dnfs": dnfs, "title": title})

    return run


def simulate(entrants: DataFrame, rounds: DataFrame, runs: int, seed: int, laps: int = 44) -> DataFrame:
    """Chances of every entrant over the rest of a season, from ``runs`` simulated ones.

    ``entrants`` has driver_id, avg_lap_s, dnf_probability and points_now; ``rounds`` has a column round. In each
    race a car retires by its probability, or takes its laps and one or two stops. Tasks simulate
    whole seasons, some races at once as arrays; only the sums of each block of seasons are shuffled.
    Without rounds the points of now decide, and shares per race are NULL.
    """
    pace = F.coalesce("avg_lap_s", F.lit(float("-inf")))  # NULL sorts first
    car = F.struct("driver_id", pace.alias("avg_lap_s"), F.coalesce("dnf_probability", F.lit(0.0)).alias("dnf_probability"), (F.col("points_now") * 100).cast("long").alias("cents"))
    field, left = entrants.agg(F.sort_array(F.collect_list(car))).scalar(), rounds.agg(F.count_distinct("round")).scalar()
    size = F.least(F.lit(SEASONS_AT_ONCE), F.lit(runs) - F.col("id") * SEASONS_AT_ONCE)
    blocks = entrants.sparkSession.range(-(-runs // SEASONS_AT_ONCE)).select(F.col("id").alias("block"), size.alias("runs"), left.alias("races"), field.alias("cars"))
    share = lambda c: F.try_divide(F.sum(c), F.sum("races")).alias(f"{c[:-1]}_share")
    return blocks.mapInArrow(_seasons(seed, laps), _CHANCES).groupBy("driver_id").agg(
        (F.sum("final") / F.sum("runs") / 100).alias("mean_final_points"), share("wins"), share("podiums"), share("dnfs"),
        (F.sum("title") / F.sum("runs")).alias("title_share"))
