"""Performance indices per team or driver and season.

Every index is computed from exact integer parts (counts, sums and sums of
squares) and rounded once, half away from zero: percentages to 1 place, the
rest to 2. Spreads are population standard deviations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.numeric import round_ratio, sqrt_pop_variance
from paddock.operators.common import count_if

_DEC = "decimal(38,0)"


def _d(c) -> F.Column:
    return (F.col(c) if isinstance(c, str) else c).cast(_DEC)


def exclude_entries(df: DataFrame, exclusions: list[tuple[str, str | None]] | None = None,
                    driver_col: str = "driver", team_col: str = "constructor") -> DataFrame:
    """Drop rows whose (driver, team) is listed; a NULL team excludes the driver in any team.

    The list is a parameter (bounded by its length), joined as a broadcast
    anti-join; with no exclusions the input is returned unchanged.
    """
    if not exclusions:
        return df
    spark = df.sparkSession
    listed = spark.createDataFrame(list(exclusions), "x_driver STRING, x_team STRING")
    cond = (F.col(driver_col) == F.col("x_driver")) & (
        F.col("x_team").isNull() | (F.col(team_col) == F.col("x_team"))
    )
    return df.join(F.broadcast(listed), cond, "left_anti")


def team_qualifying_index(quali: DataFrame) -> DataFrame:
    """Per (year, constructor): entries, mean and best position, spread, front-row and Q3 counts, index."""
    rows = quali.filter(F.col("position").isNotNull())
    g = rows.groupBy("year", "constructor").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("position").cast("long")).alias("s"),
        F.sum(F.col("position").cast("long") * F.col("position").cast("long")).alias("ss"),
        F.min("position").alias("best"),
        count_if(F.col("position") <= 3).alias("front"),
        count_if(F.col("position") <= 10).alias("q3"),
    )
    n, s, q3 = _d("n"), _d("s"), _d("q3")
    return g.select(
        "year", "constructor",
        F.col("n").cast("long").alias("total_entries"),
        round_ratio(s, n, 2).alias("avg_qualifying_position"),
        F.col("best").alias("best_grid_position"),
        F.round(sqrt_pop_variance(F.col("n"), F.col("s"), F.col("ss")), 2).alias("qualifying_consistency"),
        F.col("front").cast("long").alias("front_row_lockouts"),
        F.col("q3").cast("long").alias("q3_appearances"),
        round_ratio(q3 * 100, n, 1).alias("q3_percentage"),
        round_ratio(n * 100 - s + q3 * 2 * n, n, 2).alias("car_quali_index"),
    )


def team_race_index(race: DataFrame) -> DataFrame:
    """Per (year, constructor): car entries, mean finish, wins, podiums, top tens, points, reliability, index."""
    fin = F.col("finish_position")
    g = race.groupBy("year", "constructor").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(fin).alias("nf"),
        F.sum(fin.cast("long")).alias("sf"),
        count_if(fin == 1).alias("wins"),
        count_if(fin <= 3).alias("podiums"),
        count_if(fin <= 10).alias("top10"),
        count_if(F.col("status") == "Finished").alias("finished"),
        F.sum(F.coalesce(F.col("points"), F.lit(0).cast("decimal(8,2)"))).alias("tp"),
    )
    n, fin_n = _d("n"), _d("finished")
    return g.select(
        "year", "constructor",
        F.col("n").cast("long").alias("total_races"),
        round_ratio(_d("sf"), _d("nf"), 2).alias("avg_finish_position"),
        F.col("wins").cast("long").alias("wins"),
        F.col("podiums").cast("long").alias("podiums"),
        F.col("top10").cast("long").alias("points_finishes"),
        round_ratio(fin_n * 100, n, 1).alias("reliability_rate"),
        F.col("tp").cast("decimal(18,2)").alias("total_points"),
        car_race_index().alias("car_race_index"),
    )


def car_race_index() -> F.Column:
    """A car's index from columns n, wins, podiums, top10, finished and tp (points); NULL without entries."""
    n, base = _d("n"), _d("wins") * 25 + _d("podiums") * 10 + _d("top10") * 3
    # index = base + 100*finished/n + tp/10 = (1000*n*base + 100000*finished + 100*tp*n) / (1000*n)
    return round_ratio(base * 1000 * n + _d("finished") * 100000 + (F.col("tp") * 100).cast(_DEC) * n, n * 1000, 2)


def _collapsed_entries(quali: DataFrame) -> DataFrame:
    """Qualifying rows with a position, collapsed to distinct entries with their multiplicity.

    Repeated (blindly re-appended) rows pair again; carrying a count keeps the
    self-join on distinct entries while preserving that multiplicity.
    """
    return (
        quali.filter(F.col("position").isNotNull())
        .groupBy("year", "round", "constructor", "driver_id", "driver", "position")
        .agg(F.count(F.lit(1)).alias("m"))
    )


def _pairs_weighted(quali: DataFrame) -> DataFrame:
    e = _collapsed_entries(quali)
    a = e.select("year", "round", "constructor", F.col("driver").alias("driver1"),
                 F.col("driver_id").alias("driver1_id"), F.col("position").alias("driver1_position"),
                 F.col("m").alias("m1"))
    b = e.select("year", "round", "constructor", F.col("driver").alias("driver2"),
                 F.col("driver_id").alias("driver2_id"), F.col("position").alias("driver2_position"),
                 F.col("m").alias("m2"))
    return a.join(b, ["year", "round", "constructor"]).filter(F.col("driver1_id") < F.col("driver2_id")).select(
        "year", "round", "constructor", "driver1", "driver1_id", "driver1_position",
        "driver2", "driver2_id", "driver2_position", (F.col("m1") * F.col("m2")).alias("w"),
    )


def teammate_pairs(quali: DataFrame) -> DataFrame:
    """Every pair of team-mates' qualifying rows in a session, once (driver1_id < driver2_id)."""
    p = _pairs_weighted(quali)
    return p.withColumn("w", F.explode(F.sequence(F.lit(1), F.col("w")))).drop("w")


def teammate_qualifying_index(quali: DataFrame, merge_sides: bool = False) -> DataFrame:
    """Qualifying gap to team-mates per (year, driver, driver_id, constructor[, side]).

    Each pair is seen from both drivers; gap = own position minus team-mate's.
    By default a driver's rows as first and as second of a pair stay apart
    (side 'first'/'second'); ``merge_sides`` gives one row (side 'both').
    Pair multiplicities are carried as weights instead of re-expanding rows.
    """
    p = _pairs_weighted(quali)
    sides = F.array(
        F.struct(F.lit("first").alias("side"), F.col("driver1").alias("driver"), F.col("driver1_id").alias("driver_id"),
                 (F.col("driver1_position") - F.col("driver2_position")).alias("gap")),
        F.struct(F.lit("second").alias("side"), F.col("driver2").alias("driver"), F.col("driver2_id").alias("driver_id"),
                 (F.col("driver2_position") - F.col("driver1_position")).alias("gap")),
    )
    rows = p.select("year", "constructor", "w", F.inline(sides))
    if merge_sides:
        rows = rows.withColumn("side", F.lit("both"))
    gap = F.col("gap").cast("long")
    w = F.col("w").cast("long")
    g = rows.groupBy("year", "driver", "driver_id", "constructor", "side").agg(
        F.sum(w).alias("n"), F.sum(w * gap).alias("s"), F.sum(w * gap * gap).alias("ss"),
        F.sum(F.when(gap < 0, w).otherwise(F.lit(0))).alias("ahead"),
    )
    n, s = _d("n"), _d("s")
    sd = sqrt_pop_variance(F.col("n"), F.col("s"), F.col("ss"))
    mean = F.col("s").cast("double") / F.col("n").cast("double")
    return g.select(
        "year", "driver", "driver_id", "constructor", "side",
        F.col("n").cast("long").alias("races_compared"),
        round_ratio(s, n, 2).alias("avg_gap"),
        F.round(sd, 2).alias("consistency"),
        F.col("ahead").cast("long").alias("times_ahead"),
        round_ratio(_d("ahead") * 100, n, 1).alias("percent_ahead"),
        F.round(F.lit(100.0) - (mean + sd), 2).alias("driver_quali_index"),
    )


def driver_race_index(race: DataFrame) -> DataFrame:
    """Per (year, driver, driver_id, constructor) over rows with a grid slot (pit lane 0 counts)."""
    rows = race.filter(F.col("grid_position").isNotNull())
    fin = F.col("finish_position")
    gain = (F.col("grid_position") - fin).cast("long")
    g = rows.groupBy("year", "driver", "driver_id", "constructor").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(fin).alias("m"),
        F.sum(gain).alias("g"),
        count_if(fin <= 10).alias("top10"),
        count_if(fin == 1).alias("wins"),
        count_if(F.col("status") == "Finished").alias("finished"),
    )
    n, m, gsum, fin_n = _d("n"), _d("m"), _d("g"), _d("finished")
    # index = 10*g/m + 2*top10 + 5*wins + 100*finished/n, over the denominator m*n
    index_num = gsum * 10 * n + (_d("top10") * 2 + _d("wins") * 5) * m * n + fin_n * 100 * m
    return g.select(
        "year", "driver", "driver_id", "constructor",
        F.col("n").cast("long").alias("total_races"),
        round_ratio(gsum, m, 2).alias("avg_positions_gained"),
        F.col("top10").cast("long").alias("points_finishes"),
        F.col("wins").cast("long").alias("wins"),
        round_ratio(fin_n * 100, n, 1).alias("reliability_rate"),
        F.when(F.col("m") > 0, round_ratio(index_num, m * n, 2)).alias("driver_race_index"),
    )


def driver_season_summary(dc: DataFrame, quali: DataFrame, race: DataFrame) -> DataFrame:
    """Per distinct championship row: season mean qualifying and finishing positions and overall index.

    Each side is aggregated per (year, driver_id) before the joins, so a
    driver's qualifying and race rows are never multiplied against each other.
    """
    champ = dc.select("year", "driver", "driver_id", "position", "points", "constructors").distinct()
    q = quali.filter(F.col("position").isNotNull()).groupBy("year", "driver_id").agg(
        F.count(F.lit(1)).alias("nq"), F.sum(F.col("position").cast("long")).alias("sq")
    )
    r = race.filter(F.col("finish_position").isNotNull()).groupBy("year", "driver_id").agg(
        F.count(F.lit(1)).alias("nr"), F.sum(F.col("finish_position").cast("long")).alias("sr")
    )
    out = champ.join(q, ["year", "driver_id"]).join(r, ["year", "driver_id"], "left")
    nq, sq, nr, sr = _d("nq"), _d("sq"), _d("nr"), _d("sr")
    p100 = (F.col("points") * 100).cast(_DEC)
    # index = p/10 + 50 - sq/nq - sr/nr over the denominator 1000*nq*nr
    index_num = p100 * nq * nr + nq * nr * 50000 - sq * nr * 1000 - sr * nq * 1000
    return out.select(
        "year", "driver", "driver_id",
        F.col("position").alias("championship_position"),
        F.col("points").alias("championship_points"),
        F.col("constructors").alias("team"),
        round_ratio(sq, nq, 2).alias("avg_qualifying_position"),
        round_ratio(sr, nr, 2).alias("avg_race_position"),
        round_ratio(index_num, nq * nr * 1000, 2).alias("overall_driver_index"),
    )
