"""Ingest of the landed timing feed into the stored result tables.

The feed is mapped to result rows (event columns from the schedule, typed
positions, points, durations in milliseconds); appends add a car only when its
target lacks (year, round, driver_id), so a rerun or a restart adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions.points import points_for
from paddock.functions.timing import is_duration, is_missing_duration, parse_duration_ms, strip
from paddock.operators.common import truncated_int

DEFAULT_AS_OF = dt.date(2026, 9, 20)
DEFAULT_SPRINT_FORMATS = ("sprint", "sprint_shootout")
EMPTY_MARK = (2018, 0)
RESULT_TARGETS = ("race_results", "qualifying_results", "sprint_race_results", "sprint_qualifying_results")
SESSIONS = tuple(schemas.SESSION_TARGETS)


def schedule_events(schedule: DataFrame) -> DataFrame:
    """One event per (year, RoundNumber) of the schedule (repeated listings count once)."""
    ev = F.min(F.struct("EventName", "Location", "EventDate", "EventFormat"))
    return (
        schedule.filter(F.col("RoundNumber").isNotNull())
        .groupBy("year", F.col("RoundNumber").alias("round"))
        .agg(ev.alias("e"))
        .select("year", "round", F.col("e.EventName").alias("grand_prix"), F.col("e.Location").alias("circuit"),
                F.col("e.EventDate").alias("date"))
    )


def latest_copies(feed: DataFrame, session: str | Column | None = None) -> DataFrame:
    """Feed rows with a driver code, one per (year, round, session, Abbreviation): the latest landing."""
    rows = feed.filter(F.col("Abbreviation").isNotNull())
    if session is not None:
        rows = rows.filter(F.col("session") == session) if isinstance(session, str) else rows.filter(session)
    cols = [c for c in feed.columns if c not in ("year", "round", "session", "Abbreviation", "ingested_at")]
    latest = F.max(F.struct("ingested_at", *cols)).alias("r")
    grouped = rows.groupBy("year", "round", "session", "Abbreviation").agg(latest)
    return grouped.select("year", "round", "session", "Abbreviation", "r.*")


def ingest_race_results(feed: DataFrame, schedule: DataFrame, sprint: bool = False, keep: tuple = ()) -> DataFrame:
    """Landed race (or sprint) rows as race-result rows with points and fastest-lap columns, and the feed's columns ``keep``."""
    session = "Sprint" if sprint else "Race"
    rows = latest_copies(feed, session).join(schedule_events(schedule), ["year", "round"])
    finish = truncated_int("Position")
    return rows.select(
        "year", "round", "grand_prix", "circuit", "date",
        F.col("FullName").alias("driver"), F.col("Abbreviation").alias("driver_id"),
        F.col("TeamName").alias("constructor"),
        truncated_int("GridPosition").alias("grid_position"),
        finish.alias("finish_position"),
        "Status",
        points_for(finish, "sprint" if sprint else "race").cast("decimal(8,2)").alias("points"),
        truncated_int("FastestLap").alias("fastest_lap_rank"),
        parse_duration_ms(F.col("FastestLapTime")).alias("fastest_lap_time_ms"),
        F.when(~F.isnan("FastestLapSpeed"), F.round(F.col("FastestLapSpeed").cast("decimal(20,10)"), 3))
        .cast("decimal(6,3)").alias("fastest_lap_speed_kph"),
        *keep,
    ).withColumnRenamed("Status", "status")


def ingest_qualifying_results(feed: DataFrame, schedule: DataFrame, sprint: bool = False, keep: tuple = ()) -> DataFrame:
    """Landed qualifying (or sprint qualifying) rows as qualifying-result rows, and the feed's columns ``keep``; one schema for both."""
    session = "Sprint Qualifying" if sprint else "Qualifying"
    rows = latest_copies(feed, session).join(schedule_events(schedule), ["year", "round"])
    return rows.select(
        "year", "round", "grand_prix", "circuit", "date",
        F.col("FullName").alias("driver"), F.col("Abbreviation").alias("driver_id"),
        F.col("TeamName").alias("constructor"),
        truncated_int("Position").alias("position"),
        parse_duration_ms(F.col("Q1")).alias("q1_time_ms"),
        parse_duration_ms(F.col("Q2")).alias("q2_time_ms"),
        parse_duration_ms(F.col("Q3")).alias("q3_time_ms"),
        *keep,
    )


def ingest_session(feed: DataFrame, schedule: DataFrame, target: str, keep: tuple = ()) -> DataFrame:
    """Mapped rows for one target table."""
    return {
        "race_results": lambda: ingest_race_results(feed, schedule, False, keep),
        "sprint_race_results": lambda: ingest_race_results(feed, schedule, True, keep),
        "qualifying_results": lambda: ingest_qualifying_results(feed, schedule, False, keep),
        "sprint_qualifying_results": lambda: ingest_qualifying_results(feed, schedule, True, keep),
    }[target]()


def high_water_marks(spark: SparkSession, newest: dict[str, tuple[int, int] | None]) -> DataFrame:
    """Latest (year, round) of each result table as rows; (2018, 0) for an empty one."""
    rows = [(name, *(newest[name] or EMPTY_MARK)) for name in RESULT_TARGETS]
    return spark.createDataFrame(rows, "target string, year int, round int")


def pending_sessions(schedule: DataFrame, marks: DataFrame | None, feed: DataFrame,
                     as_of: dt.date = DEFAULT_AS_OF, sprint_formats: tuple = DEFAULT_SPRINT_FORMATS,
                     backfill: bool = False) -> DataFrame:
    """Sessions the catch-up load would fetch now: past events above their table's mark with landed rows.

    With ``backfill`` the marks are ignored (and may be None), so rounds
    behind them are fetched too.
    """
    cand = schedule.filter(
        F.col("RoundNumber").isNotNull() & (F.col("EventFormat") != "testing")
        & (F.col("EventDate").isNull() | (F.col("EventDate") < F.lit(as_of)))
    )
    sprint_ok = F.col("EventFormat").isin(*sprint_formats)
    sessions = F.when(sprint_ok, F.array(*[F.lit(s) for s in SESSIONS])).otherwise(
        F.array(F.lit("Qualifying"), F.lit("Race"))
    )
    target_map = F.create_map(*[x for kv in schema_targets() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    events = cand.select("year", F.col("RoundNumber").alias("round"), F.explode(sessions).alias("session")).distinct()
    events = events.withColumn("target", target_map[F.col("session")])
    if not backfill:
        # The marks table has exactly one row per target table (four rows).
        m = F.broadcast(marks.select("target", F.col("year").alias("mark_year"), F.col("round").alias("mark_round")))
        above = (F.col("year") > F.col("mark_year")) | (
            (F.col("year") == F.col("mark_year")) & (F.col("round") > F.col("mark_round"))
        )
        events = events.join(m, "target").filter(above)
    landed = feed.select("year", "round", "session").distinct()
    return events.join(landed, ["year", "round", "session"], "left_semi").select("year", "round", "session", "target")


def schema_targets():
    return list(schemas.SESSION_TARGETS.items())


def feed_validation(feed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Landed rows ingest cannot use, one row per (row, reason); exact repeats give one row.

    Of a feed read from text, which has a column ``error``, broken records have that as their reason.
    """
    known = schedule.filter(F.col("RoundNumber").isNotNull()).select(
        "year", F.col("RoundNumber").alias("round"), F.lit(True).alias("known_event")
    ).distinct()
    rows = feed.join(known, ["year", "round"], "left")
    bad_time = F.lit(False)
    for c in ("Q1", "Q2", "Q3", "Time", "FastestLapTime"):
        bad_time = bad_time | (~is_missing_duration(F.col(c)) & ~is_duration(F.col(c)))
    reasons = F.array(
        F.when(F.col("Abbreviation").isNull() | (strip(F.col("Abbreviation")) == ""), F.lit("missing_driver_code")),
        F.when(~F.col("session").isin(*SESSIONS), F.lit("unknown_session")),
        F.when(F.col("known_event").isNull(), F.lit("unknown_event")),
        F.when(bad_time, F.lit("bad_time")),
    )
    if "error" in feed.columns:
        reasons = F.when(F.col("error").isNotNull(), F.array("error")).otherwise(reasons)
    flagged = rows.select(
        "year", "round", "session", "DriverNumber", "ingested_at",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
    )
    return flagged.distinct()


def usable_feed(feed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Feed rows that pass :func:`feed_validation`, to pass on to ingest."""
    bad = feed_validation(feed, schedule).select("year", "round", "session", "DriverNumber", "ingested_at").distinct()
    return feed.join(bad, ["year", "round", "session", "DriverNumber", "ingested_at"], "left_anti")


def new_rows(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch rows whose (year, round, driver_id) the target lacks.

    The stored keys are first limited to the batch's seasons (a semi join on
    ``year``), which lets Spark prune the season partitions of the target
    instead of reading every stored key.
    """
    seasons = batch.select("year").distinct()
    stored = target.select("year", "round", "driver_id").join(seasons, "year", "left_semi")
    return batch.join(stored, ["year", "round", "driver_id"], "left_anti")


def assign_ids(rows: DataFrame, start_after: int | None) -> DataFrame:
    """Give rows distinct ids above ``start_after`` (the greatest existing id), deterministically.

    Ids are numbered per (year, round) by driver_id; each session's offset is a
    running count over the (small) per-session counts, so no global sort or
    single-partition window over the rows is needed.
    """
    keyed = rows.withColumn("__local", F.row_number().over(Window.partitionBy("year", "round").orderBy("driver_id")))
    counts = rows.groupBy("year", "round").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "year", "round",
        (F.sum("__n").over(Window.orderBy("year", "round").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    out = keyed.join(offsets, ["year", "round"])
    ident = F.lit(start_after or 0) + F.coalesce("__off", F.lit(0)) + F.col("__local")
    return out.withColumn("id", ident.cast("long")).drop("__local", "__off")
