"""Timing tables: duration parsing and display, lap totals, grids and classifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.points import points_for
from paddock.functions.timing import STYLES, format_gap, format_h_mm_ss, format_mm_ss, parse_duration_ms
from paddock.operators.common import deal_out, truncated_int

FEED_DURATIONS = {"Q1": "q1_ms", "Q2": "q2_ms", "Q3": "q3_ms", "Time": "time_ms", "FastestLapTime": "fastest_lap_ms"}


def normalize_timings(feed: DataFrame, cols: dict[str, str] | None = None) -> DataFrame:
    """The feed's duration texts as BIGINT milliseconds; unreadable text is NULL."""
    cols = cols or FEED_DURATIONS
    return feed.select(
        "year", "round", "session", "DriverNumber", "ingested_at",
        *[parse_duration_ms(F.col(src)).alias(dst) for src, dst in cols.items()],
    )


def timing_sheet(quali: DataFrame) -> DataFrame:
    """Display texts for stored qualifying times: 'MM:SS.mmm', and 'H:MM:SS.mmm' for long Q1 times."""
    return quali.select(
        "id",
        format_mm_ss(F.col("q1_time_ms")).alias("q1_text"),
        format_mm_ss(F.col("q2_time_ms")).alias("q2_text"),
        format_mm_ss(F.col("q3_time_ms")).alias("q3_text"),
        format_h_mm_ss(F.col("q1_time_ms")).alias("q1_long"),
    )


def display_times(df: DataFrame, styles: dict[str, tuple[str, str]]) -> DataFrame:
    """Add display columns: ``{output: (millisecond column, style name)}``.

    Styles: 'mm_ss' ('MM:SS.mmm'), 'mm_ss_micro' ('MM:SS.ffffff'), 'hh_mm_ss'
    ('HH:MM:SS.mmm'), 'race_time' (the same, 'DNF' without a time) and
    'h_mm_ss' ('H:MM:SS.mmm' with hours only when non-zero). Milliseconds are
    split as integers, so no value rounds up into the next minute.
    """
    return df.withColumns({out: STYLES[style](F.col(col)) for out, (col, style) in styles.items()})


def qualifying_best_time(quali: DataFrame, q3_cut: int = 10, q2_cut: int = 15, q1_cut: int = 20) -> DataFrame:
    """Each qualifier's decisive time: Q3 for the top ``q3_cut``, Q2 to ``q2_cut``, Q1 to ``q1_cut``.

    A missing time gives NULL time and phase; there is no fallback to an earlier phase.
    """
    pos = F.col("position")
    phase = (
        F.when((pos >= 1) & (pos <= q3_cut), F.lit("Q3"))
        .when((pos > q3_cut) & (pos <= q2_cut), F.lit("Q2"))
        .when((pos > q2_cut) & (pos <= q1_cut), F.lit("Q1"))
    )
    time = (
        F.when(phase == "Q3", F.col("q3_time_ms"))
        .when(phase == "Q2", F.col("q2_time_ms"))
        .when(phase == "Q1", F.col("q1_time_ms"))
    )
    return quali.select(
        "id", "year", "round", "driver_id", "position",
        time.alias("qualifying_time_ms"),
        F.when(time.isNotNull(), phase).alias("session_phase"),
    )


def wet_sessions(weather: DataFrame) -> DataFrame:
    """1 if any weather sample of the session shows rain, else 0 (NULL samples count as dry)."""
    return weather.groupBy("year", "round", "session").agg(
        F.max(F.when(F.col("Rainfall"), F.lit(1)).otherwise(F.lit(0))).cast("int").alias("rainfall")
    )


def latest_results(feed: DataFrame) -> DataFrame:
    """One landed result per (year, round, session, Abbreviation): the latest ingested copy."""
    latest = F.max(F.struct("ingested_at", "FullName", "GridPosition", "Position", "TeamName", "DriverNumber"))
    return (
        feed.filter(F.col("Abbreviation").isNotNull())
        .groupBy("year", "round", "session", "Abbreviation")
        .agg(latest.alias("r"))
    )


def latest_laps(laps: DataFrame, *together: str) -> DataFrame:
    """One row per (year, round, session, Driver, LapNumber): the latest landing.

    With ``together``, some of these keys, rows are dealt out once by them.
    """
    keys = ["year", "round", "session", "Driver", "LapNumber"]
    rest = [c for c in laps.columns if c not in keys]
    latest = F.max(F.struct("ingested_at", *[c for c in rest if c != "ingested_at"])).alias("r")
    dealt = deal_out(laps, *together) if together else laps
    return dealt.groupBy(*keys).agg(latest).select(*keys, "r.*").select(laps.columns)


def enrich_laps(laps: DataFrame, feed: DataFrame, weather: DataFrame) -> DataFrame:
    """Laps with the driver's full name, grid and finish, pit flags and the session's rain flag."""
    res = latest_results(feed).select(
        "year", "round", "session", F.col("Abbreviation").alias("Driver"),
        F.col("r.FullName").alias("full_name"),
        truncated_int("r.GridPosition").alias("grid_position"),
        truncated_int("r.Position").alias("finish_position"),
    )
    keys = ["year", "round", "session"]
    out = laps.join(res, [*keys, "Driver"], "left").join(wet_sessions(weather), keys, "left")
    return out.select(
        "year", "round", "session", "Driver", "Team", "LapNumber", "LapTime", "Stint", "Compound", "TyreLife",
        "full_name", "grid_position", "finish_position",
        F.coalesce("rainfall", F.lit(0)).cast("int").alias("rainfall"),
        F.col("PitInTime").isNotNull().cast("int").alias("pit_in"),
        F.col("PitOutTime").isNotNull().cast("int").alias("pit_out"),
    )


def clean_lap() -> Column:
    """Laps after the first, on a clear track and without pit times."""
    return F.col("PitInTime").isNull() & F.col("PitOutTime").isNull() & (F.col("TrackStatus") == "1") & (F.col("LapNumber") > 1)


def pit_stops(laps: DataFrame) -> DataFrame:
    """Every pit stop: time in the pit lane, and time lost against the driver's clean laps of that session.

    A stop is a lap with a pit-in time; the lap after it is its out-lap. Parts that are missing,
    such as the out-lap of a car that retired in the pits, leave NULL. Clean laps are timed ones
    after the first, on a clear track and without pit times; their median is the yardstick.
    Rows are dealt once by driver and session; every later step finds its rows together.
    """
    driver = ["year", "round", "session", "Driver"]
    used = laps.select(*driver, "LapNumber", "ingested_at", "Team", "Compound", "LapTime", "PitInTime", "PitOutTime", "TrackStatus")
    rows = latest_laps(used, *driver).withColumns({
        "LapTime": F.when(F.col("LapTime") > 0, F.col("LapTime")),
        "Compound": F.upper(F.regexp_replace("Compound", r"^\s+|\s+$", "")),
    })
    session = Window.partitionBy(*driver)  # a driver's laps of one session
    in_order = session.orderBy("LapNumber")
    after = F.lead(F.struct("LapNumber", "LapTime", "PitOutTime", "Compound")).over(in_order)
    rows = rows.withColumns({
        "stop_number": F.count("PitInTime").over(in_order).cast("int"),
        "typical": F.median(F.when(clean_lap(), F.col("LapTime"))).over(session),
        "after": after,
    }).filter(F.col("PitInTime").isNotNull())
    out_lap = lambda name: F.when(F.col("after.LapNumber") == F.col("LapNumber") + 1, F.col(f"after.{name}"))
    return rows.select(
        *driver, "Team", "LapNumber", "stop_number",
        (out_lap("PitOutTime") - F.col("PitInTime")).alias("pit_lane_ms"),
        ((F.col("LapTime") + out_lap("LapTime")).cast("double") - 2 * F.col("typical")).alias("loss_ms"),
        F.col("Compound").alias("compound_before"), out_lap("Compound").alias("compound_after"),
    )


def lap_chart(laps: DataFrame) -> DataFrame:
    """Running order, gaps and places gained after every lap, by the moment at which a lap ended.

    A lap without a time ends when the driver's next one starts; without that lap its end is
    unknown, and so are its position and gaps. Cars are compared on the same lap number, so a
    lapped car is placed by when it got there. Rows are dealt once by session, which holds
    the laps of one field of cars; every later step finds its rows together.
    """
    session = ["year", "round", "session"]
    used = laps.select(*session, "Driver", "LapNumber", "ingested_at", "Team", "LapTime", "LapStartDate")
    rows = latest_laps(used, *session)
    driver = Window.partitionBy(*session, "Driver").orderBy("LapNumber")
    lap = Window.partitionBy(*session, "LapNumber").orderBy(F.col("end").asc_nulls_last(), "Driver")
    start = F.unix_micros("LapStartDate")
    after = F.lead(F.struct("LapNumber", start.alias("start"))).over(driver)
    timed = rows.withColumn("after", after).withColumn("end", F.floor(
        F.when(F.col("LapTime") > 0, start + F.col("LapTime") * 1000)
        .when(F.col("after.LapNumber") == F.col("LapNumber") + 1, F.col("after.start")) / 1000))
    placed = timed.withColumns({
        "position": F.when(F.col("end").isNotNull(), F.row_number().over(lap)).cast("int"),
        "gap_leader_ms": F.col("end") - F.first("end").over(lap),
        "gap_ahead_ms": F.col("end") - F.lag("end").over(lap),
    })
    before = F.lag(F.struct("LapNumber", "position")).over(driver)
    gained = F.when(F.col("before.LapNumber") == F.col("LapNumber") - 1, F.col("before.position") - F.col("position"))
    return placed.withColumn("before", before).select(
        *session, "Driver", "Team", "LapNumber", "position", "gap_leader_ms", "gap_ahead_ms", gained.alias("places_gained"))


def tyre_wear(laps: DataFrame) -> DataFrame:
    """Lap time that each compound loses per lap of its age, in every race.

    The least-squares slope of lap time on tyre age over clean laps, with a level of its own for
    each stint, so that fuel, traffic and pace of a driver don't count. A stint is reduced to its
    central moments before the shuffle. NULL where no stint has laps of different age.
    """
    used = laps.filter(F.col("session") == "Race").select(
        "year", "round", "session", "Driver", "LapNumber", "ingested_at", "Compound", "LapTime", "PitInTime", "PitOutTime", "TrackStatus", "Stint", "TyreLife")
    compound = F.upper(F.regexp_replace("Compound", r"^\s+|\s+$", ""))
    kept = latest_laps(used).withColumn("compound", compound).filter(
        (F.col("LapTime") > 0) & clean_lap() & F.col("Stint").isNotNull() & F.col("TyreLife").isNotNull() & ~F.col("compound").isin("", "UNKNOWN"))
    n = F.count(F.lit(1))
    stints = kept.groupBy("year", "round", "compound", "Driver", "Stint").agg(
        n.alias("laps"), (F.covar_pop("TyreLife", "LapTime") * n).alias("together"), (F.var_pop("TyreLife") * n).alias("spread"))
    return stints.groupBy("year", "round", "compound").agg(
        F.count(F.lit(1)).alias("stints"), F.sum("laps").alias("laps"),
        F.try_divide(F.sum("together"), F.sum("spread")).alias("wear_ms"))


def race_totals(laps: DataFrame) -> DataFrame:
    """Every lap with the driver's summed lap time for that session (0 when no lap has a time).

    The totals are a partially aggregated group-by joined back to the laps
    rather than a window, so a driver-session holding a large share of the
    rows is reduced map-side and, if still large, split by the adaptive
    skew-join handling instead of landing in one task.
    """
    keys = ["year", "round", "session", "Driver"]
    totals = laps.groupBy(*keys).agg(F.sum("LapTime").alias("__total"))
    return laps.join(totals, keys, "left").select(
        "year", "round", "session", "Driver", "LapNumber", "LapTime",
        F.coalesce(F.col("__total"), F.lit(0)).cast("long").alias("race_total_ms"),
    )


def dedupe_entries(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep, per key, the row that comes last in ``order`` (a list of sort columns).

    Implemented as rank 1 of the reversed order, which Spark evaluates with a
    per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*[_reverse_sort(c) for c in order])
    return df.withColumn("__rk", F.row_number().over(w)).filter(F.col("__rk") == 1).drop("__rk")


def _reverse_sort(c):
    """Reverse a sort spec given as (column, 'asc'|'desc', nulls_last: bool)."""
    col, direction, nulls_last = c
    col = F.col(col) if isinstance(col, str) else col
    if direction == "desc":
        return col.asc_nulls_first() if nulls_last else col.asc_nulls_last()
    return col.desc_nulls_first() if nulls_last else col.desc_nulls_last()


def one_race_index_per_season(index: DataFrame) -> DataFrame:
    """One race-performance row per (year, driver_id): the lowest index wins, a NULL index first."""
    return dedupe_entries(
        index, ["year", "driver_id"], [("driver_race_index", "desc", True), ("constructor", "asc", False)]
    )


def rank_grid(quali: DataFrame, q3_cut: int = 10, q2_cut: int = 15) -> DataFrame:
    """Position 1..n per (year, round) by Q1 time (ties by driver_id, id) and the phase reached."""
    rows = quali.filter(F.col("q1_time_ms").isNotNull())
    w = Window.partitionBy("year", "round").orderBy("q1_time_ms", "driver_id", "id")
    pos = F.row_number().over(w).cast("int")
    ranked = rows.select("id", "year", "round", "driver_id", "q1_time_ms", pos.alias("position"))
    phase = F.when(F.col("position") <= q3_cut, "Q3").when(F.col("position") <= q2_cut, "Q2").otherwise("Q1")
    return ranked.withColumn("phase", phase)


def grid_summary(grid: DataFrame) -> DataFrame:
    """Checks on each ranked grid: counts per phase, position and time range, pole sitter."""
    return grid.groupBy("year", "round").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count(F.when(F.col("phase") == "Q3", 1)).alias("q3_count"),
        F.count(F.when(F.col("phase") == "Q2", 1)).alias("q2_count"),
        F.count(F.when(F.col("phase") == "Q1", 1)).alias("q1_count"),
        F.count_distinct("position").alias("distinct_positions"),
        F.min("position").alias("min_position"),
        F.max("position").alias("max_position"),
        F.min("q1_time_ms").alias("min_time_ms"),
        F.max("q1_time_ms").alias("max_time_ms"),
        F.min(F.when(F.col("position") == 1, F.col("driver_id"))).alias("pole_driver_id"),
    )


def race_times_from_laps(laps: DataFrame, session: str = "Race") -> DataFrame:
    """Race times by the session clock: from the race's first lap start to the end of a car's last lap.

    NULL for cars that didn't run the full distance or whose last lap has no time. Earlier
    laps need no time, as the clock runs on. Laps are reduced to one row per car before
    the only shuffle; the window then sees the cars of one race.
    """
    last = F.max(F.struct("LapNumber", "ingested_at", "LapStartDate", "LapTime"))
    cars = laps.filter(F.col("session") == session).groupBy("year", "round", "Driver").agg(
        last.alias("last"), F.min("LapStartDate").alias("first_start"))
    race = Window.partitionBy("year", "round")
    full = F.col("last.LapNumber") == F.max("last.LapNumber").over(race)
    until_last = (F.unix_micros("last.LapStartDate") - F.unix_micros(F.min("first_start").over(race))) / F.lit(1000)
    return cars.select("year", "round", "Driver", F.when(full, F.floor(until_last) + F.col("last.LapTime")).alias("time_ms"))


def classify_race(times: DataFrame, group: tuple = ("year", "round"), driver: str = "Driver",
                  time_col: str = "time_ms", carried: tuple = ()) -> DataFrame:
    """Finishing order, race points and status from total times; cars without a time are DNF.

    ``carried`` names further columns to keep.
    """
    w = Window.partitionBy(*group).orderBy(F.col(time_col).asc_nulls_last(), F.col(driver))
    rn = F.row_number().over(w)
    pos = F.when(F.col(time_col).isNotNull(), rn).cast("int")
    out = times.withColumn("position", pos)
    return out.select(
        *group, driver, time_col, "position",
        points_for(F.col("position"), "race").alias("points"),
        F.when(F.col(time_col).isNotNull(), F.lit("Finished")).otherwise(F.lit("DNF")).alias("status"),
        *carried,
    )


def gap_to_leader(best_times: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` fastest per (year, round) with their gap to the fastest, in ms and as '+S.mmm'."""
    rows = best_times.filter(F.col("qualifying_time_ms").isNotNull())
    w = Window.partitionBy("year", "round").orderBy("qualifying_time_ms", "driver_id", "id")
    # Rank first: the k-row limit per session is applied before the shuffle,
    # and the leader (the first of the k) is read from the kept rows.
    top = rows.select("id", "year", "round", "driver_id", "qualifying_time_ms",
                      F.row_number().over(w).alias("rk")).filter(F.col("rk") <= k)
    ranked = top.withColumn("lead", F.min("qualifying_time_ms").over(Window.partitionBy("year", "round")))
    gap = (F.col("qualifying_time_ms") - F.col("lead")).cast("long")
    return ranked.select(
        "id", "year", "round", "driver_id", "qualifying_time_ms", gap.alias("gap_ms"), format_gap(gap).alias("gap_text")
    )


def pace_estimate(entrants: DataFrame, base_s: float = 108.0, laps: int = 44, pit_loss_s: float = 0.0) -> DataFrame:
    """Average lap and race time from championship position and car race index.

    ``avg_lap = base * (1 - 0.05*(25 - position)/25) * (1 - 0.03*car_race_index/1000)``;
    ``total = avg_lap * laps + pit_loss``. A ``pit_loss_s`` column on the input overrides the parameter.
    """
    pos = F.col("championship_position").cast("double")
    idx = F.col("car_race_index").cast("double")
    avg = F.lit(base_s) * (F.lit(1.0) - F.lit(0.05) * (F.lit(25.0) - pos) / F.lit(25.0)) * (
        F.lit(1.0) - F.lit(0.03) * idx / F.lit(1000.0)
    )
    pit = F.col("pit_loss_s") if "pit_loss_s" in entrants.columns else F.lit(pit_loss_s)
    return entrants.withColumn("avg_lap_s", avg).withColumn("total_s", F.col("avg_lap_s") * F.lit(laps) + pit)
