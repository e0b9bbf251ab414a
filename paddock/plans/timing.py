"""Timing jobs over a table folder: each takes ``(spark, source)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import indices, season, timing
from paddock.plans.reports import AS_OF
from paddock.sources.tables import Catalog

QUALIFYING_BEST_TIME_SQL = """
SELECT id, year, round, driver_id, position,
       CASE WHEN position BETWEEN 1 AND 10 THEN q3_time_ms WHEN position BETWEEN 11 AND 15 THEN q2_time_ms
            WHEN position BETWEEN 16 AND 20 THEN q1_time_ms END AS qualifying_time_ms,
       CASE WHEN position BETWEEN 1 AND 10 AND q3_time_ms IS NOT NULL THEN 'Q3'
            WHEN position BETWEEN 11 AND 15 AND q2_time_ms IS NOT NULL THEN 'Q2'
            WHEN position BETWEEN 16 AND 20 AND q1_time_ms IS NOT NULL THEN 'Q1' END AS session_phase
FROM qualifying_results
"""

WET_SESSIONS_SQL = """
SELECT year, round, session, CAST(max(CASE WHEN Rainfall THEN 1 ELSE 0 END) AS INTEGER) AS rainfall
FROM weather_samples GROUP BY year, round, session
"""

RACE_TOTALS_SQL = """
SELECT year, round, session, Driver, LapNumber, LapTime,
       CAST(coalesce(sum(LapTime) OVER (PARTITION BY year, round, session, Driver), 0) AS BIGINT) AS race_total_ms
FROM lap_times
"""

RANK_GRID_SQL = """
SELECT id, year, round, driver_id, q1_time_ms, CAST(rn AS INTEGER) AS position,
       CASE WHEN rn <= 10 THEN 'Q3' WHEN rn <= 15 THEN 'Q2' ELSE 'Q1' END AS phase
FROM (
  SELECT id, year, round, driver_id, q1_time_ms,
         row_number() OVER (PARTITION BY year, round ORDER BY q1_time_ms, driver_id, id) AS rn
  FROM qualifying_results WHERE q1_time_ms IS NOT NULL
)
"""

GRID_SUMMARY_SQL = """
WITH g AS (""" + RANK_GRID_SQL + """)
SELECT year, round, count(*) AS drivers,
       count(*) FILTER (WHERE phase = 'Q3') AS q3_count, count(*) FILTER (WHERE phase = 'Q2') AS q2_count,
       count(*) FILTER (WHERE phase = 'Q1') AS q1_count, count(DISTINCT position) AS distinct_positions,
       min(position) AS min_position, max(position) AS max_position,
       min(q1_time_ms) AS min_time_ms, max(q1_time_ms) AS max_time_ms,
       min(driver_id) FILTER (WHERE position = 1) AS pole_driver_id
FROM g GROUP BY year, round
"""

GAP_TO_LEADER_SQL = """
WITH b AS (""" + QUALIFYING_BEST_TIME_SQL + """), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, round ORDER BY qualifying_time_ms, driver_id, id) AS rk,
         min(qualifying_time_ms) OVER (PARTITION BY year, round) AS lead
  FROM b WHERE qualifying_time_ms IS NOT NULL
)
SELECT id, year, round, driver_id, qualifying_time_ms, qualifying_time_ms - lead AS gap_ms,
       '+' || CAST((qualifying_time_ms - lead) // 1000 AS VARCHAR) || '.'
           || lpad(CAST((qualifying_time_ms - lead) % 1000 AS VARCHAR), 3, '0') AS gap_text
FROM r WHERE rk <= 5
"""

CLASSIFY_RACE_SQL = """
WITH laps AS (
  SELECT DISTINCT year, round, Driver, LapNumber, LapTime, LapStartDate FROM lap_times WHERE session = 'Race'
), race AS (
  SELECT year, round, min(LapStartDate) AS start, max(LapNumber) AS distance FROM laps GROUP BY year, round
), car AS (
  SELECT year, round, Driver, max(LapNumber) AS last_lap FROM laps GROUP BY year, round, Driver
), t AS (
  SELECT car.year, car.round, car.Driver,
         CASE WHEN last_lap = distance THEN (epoch_us(laps.LapStartDate) - epoch_us(start)) // 1000 + laps.LapTime END AS time_ms
  FROM car JOIN race USING (year, round)
  JOIN laps ON laps.year = car.year AND laps.round = car.round AND laps.Driver = car.Driver AND laps.LapNumber = last_lap
), ranked AS (
  SELECT *, CASE WHEN time_ms IS NOT NULL THEN
           row_number() OVER (PARTITION BY year, round ORDER BY time_ms ASC NULLS LAST, Driver) END AS position
  FROM t
)
SELECT year, round, Driver, time_ms, CAST(position AS INTEGER) AS position,
       CAST(coalesce(list_extract([25, 18, 15, 12, 10, 8, 6, 4, 2, 1],
            CASE WHEN position BETWEEN 1 AND 10 THEN position END), 0) AS INTEGER) AS points,
       CASE WHEN time_ms IS NOT NULL THEN 'Finished' ELSE 'DNF' END AS status
FROM ranked
"""

ENRICH_LAPS_SQL = """
WITH res AS (
  SELECT year, round, session, Abbreviation,
         arg_max({'f': FullName, 'g': GridPosition, 'p': Position},
                 {'t': ingested_at, 'f': FullName, 'g': GridPosition, 'p': Position}) AS r
  FROM session_results WHERE Abbreviation IS NOT NULL GROUP BY ALL
), wet AS (""" + WET_SESSIONS_SQL + """)
SELECT l.year, l.round, l.session, l.Driver, l.Team, l.LapNumber, l.LapTime, l.Stint, l.Compound, l.TyreLife,
       res.r.f AS full_name, CAST(trunc(res.r.g) AS INTEGER) AS grid_position,
       CAST(trunc(res.r.p) AS INTEGER) AS finish_position,
       coalesce(wet.rainfall, 0) AS rainfall,
       CASE WHEN l.PitInTime IS NOT NULL THEN 1 ELSE 0 END AS pit_in,
       CASE WHEN l.PitOutTime IS NOT NULL THEN 1 ELSE 0 END AS pit_out
FROM lap_times l
LEFT JOIN res ON res.year = l.year AND res.round = l.round AND res.session = l.session AND res.Abbreviation = l.Driver
LEFT JOIN wet ON wet.year = l.year AND wet.round = l.round AND wet.session = l.session
"""

PIT_STOPS_SQL = """
WITH laps AS (
  SELECT * REPLACE (CASE WHEN LapTime > 0 THEN LapTime END AS LapTime, upper(trim(Compound)) AS Compound) FROM lap_times
  QUALIFY row_number() OVER (
    PARTITION BY year, round, session, Driver, LapNumber
    ORDER BY ingested_at DESC NULLS LAST, Team DESC NULLS LAST, lap_times.Compound DESC NULLS LAST, lap_times.LapTime DESC NULLS LAST,
             PitInTime DESC NULLS LAST, PitOutTime DESC NULLS LAST, TrackStatus DESC NULLS LAST) = 1
), typical AS (
  SELECT year, round, session, Driver, median(LapTime) AS t FROM laps
  WHERE PitInTime IS NULL AND PitOutTime IS NULL AND TrackStatus = '1' AND LapNumber > 1 GROUP BY ALL
)
SELECT i.year, i.round, i.session, i.Driver, i.Team, i.LapNumber,
       CAST(row_number() OVER (PARTITION BY i.year, i.round, i.session, i.Driver ORDER BY i.LapNumber) AS INTEGER) AS stop_number,
       o.PitOutTime - i.PitInTime AS pit_lane_ms, CAST(i.LapTime + o.LapTime - 2 * t AS DOUBLE) AS loss_ms,
       i.Compound AS compound_before, o.Compound AS compound_after
FROM laps i
LEFT JOIN laps o ON o.year = i.year AND o.round = i.round AND o.session = i.session AND o.Driver = i.Driver AND o.LapNumber = i.LapNumber + 1
LEFT JOIN typical y ON y.year = i.year AND y.round = i.round AND y.session = i.session AND y.Driver = i.Driver
WHERE i.PitInTime IS NOT NULL
"""

LAP_CHART_SQL = """
WITH laps AS (
  SELECT year, round, session, Driver, Team, LapNumber, LapTime, epoch_us(LapStartDate) AS start FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY year, round, session, Driver, LapNumber
                             ORDER BY ingested_at DESC NULLS LAST, Team DESC NULLS LAST, LapTime DESC NULLS LAST, LapStartDate DESC NULLS LAST) = 1
), ended AS (
  SELECT l.*, CASE WHEN l.LapTime > 0 THEN l.start + l.LapTime * 1000 ELSE n.start END // 1000 AS e
  FROM laps l LEFT JOIN laps n
    ON n.year = l.year AND n.round = l.round AND n.session = l.session AND n.Driver = l.Driver AND n.LapNumber = l.LapNumber + 1
), placed AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS position, e - min(e) OVER w AS gap_leader_ms, e - lag(e) OVER w AS gap_ahead_ms
  FROM ended WHERE e IS NOT NULL WINDOW w AS (PARTITION BY year, round, session, LapNumber ORDER BY e, Driver)
)
SELECT l.year, l.round, l.session, l.Driver, l.Team, l.LapNumber, p.position, p.gap_leader_ms, p.gap_ahead_ms, b.position - p.position AS places_gained
FROM laps l
LEFT JOIN placed p ON p.year = l.year AND p.round = l.round AND p.session = l.session AND p.Driver = l.Driver AND p.LapNumber = l.LapNumber
LEFT JOIN placed b ON b.year = l.year AND b.round = l.round AND b.session = l.session AND b.Driver = l.Driver AND b.LapNumber = l.LapNumber - 1
"""

TYRE_WEAR_SQL = """
WITH laps AS (
  SELECT *, upper(trim(Compound)) AS tyre FROM lap_times WHERE session = 'Race'
  QUALIFY row_number() OVER (
    PARTITION BY year, round, Driver, LapNumber
    ORDER BY ingested_at DESC NULLS LAST, Compound DESC NULLS LAST, LapTime DESC NULLS LAST, PitInTime DESC NULLS LAST,
             PitOutTime DESC NULLS LAST, TrackStatus DESC NULLS LAST, Stint DESC NULLS LAST, TyreLife DESC NULLS LAST) = 1
), clean AS (
  SELECT year, round, tyre, Driver, Stint, LapTime - avg(LapTime) OVER s AS t, TyreLife - avg(TyreLife) OVER s AS age
  FROM laps
  WHERE LapTime > 0 AND PitInTime IS NULL AND PitOutTime IS NULL AND TrackStatus = '1' AND LapNumber > 1
    AND Stint IS NOT NULL AND TyreLife IS NOT NULL AND tyre NOT IN ('', 'UNKNOWN')
  WINDOW s AS (PARTITION BY year, round, tyre, Driver, Stint)
)
SELECT year, round, tyre AS compound, count(DISTINCT (Driver, Stint)) AS stints, count(*) AS laps, sum(age * t) / nullif(sum(age * age), 0) AS wear_ms
FROM clean GROUP BY year, round, tyre
"""

DEDUPE_ENTRIES_SQL = """
WITH idx AS (
  SELECT year, driver, driver_id, constructor,
         round(10 * avg(grid_position - finish_position) + 2 * count(*) FILTER (WHERE finish_position <= 10)
               + 5 * count(*) FILTER (WHERE finish_position = 1)
               + 100.0 * count(*) FILTER (WHERE status = 'Finished') / count(*), 2) AS driver_race_index
  FROM race_results WHERE grid_position IS NOT NULL GROUP BY ALL
)
SELECT year, driver_id, constructor, driver_race_index FROM (
  SELECT *, row_number() OVER (PARTITION BY year, driver_id
                               ORDER BY driver_race_index ASC NULLS FIRST, constructor DESC) AS rk
  FROM idx
) WHERE rk = 1
"""

PACE_ESTIMATE_SQL = """
WITH tri AS (
  SELECT year, constructor,
         round(25 * count(*) FILTER (WHERE finish_position = 1)
             + 10 * count(*) FILTER (WHERE finish_position <= 3)
             + 3 * count(*) FILTER (WHERE finish_position <= 10)
             + 100.0 * count(*) FILTER (WHERE status = 'Finished') / count(*)
             + CAST(sum(coalesce(points, 0)) AS DOUBLE) / 10, 2) AS car_race_index
  FROM race_results GROUP BY year, constructor
)
SELECT d.id, d.year, d.driver_id, d.position AS championship_position, t.car_race_index,
       108.0 * (1 - 0.05 * (25 - d.position) / 25.0) * (1 - 0.03 * t.car_race_index / 1000.0) AS avg_lap_s,
       108.0 * (1 - 0.05 * (25 - d.position) / 25.0) * (1 - 0.03 * t.car_race_index / 1000.0) * 44 + 0.0
           AS total_s
FROM drivers_championship d LEFT JOIN tri t ON t.year = d.year AND t.constructor = d.constructors
"""


def normalize_timings(spark: SparkSession, source: str) -> DataFrame:
    return timing.normalize_timings(Catalog(spark, source).session_results)


def timing_sheet(spark: SparkSession, source: str) -> DataFrame:
    return timing.timing_sheet(Catalog(spark, source).qualifying_results)


def qualifying_best_time(spark: SparkSession, source: str) -> DataFrame:
    return timing.qualifying_best_time(Catalog(spark, source).qualifying_results)


def wet_sessions(spark: SparkSession, source: str) -> DataFrame:
    return timing.wet_sessions(Catalog(spark, source).weather_samples)


def enrich_laps(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return timing.enrich_laps(t.lap_times, t.session_results, t.weather_samples)


def pit_stops(spark: SparkSession, source: str) -> DataFrame:
    """Every pit stop with the time it cost."""
    return timing.pit_stops(Catalog(spark, source).lap_times)


def lap_chart(spark: SparkSession, source: str) -> DataFrame:
    """Running order and gaps after every lap."""
    return timing.lap_chart(Catalog(spark, source).lap_times)


def tyre_wear(spark: SparkSession, source: str) -> DataFrame:
    """Lap time lost per lap of tyre age, by race and compound."""
    return timing.tyre_wear(Catalog(spark, source).lap_times)


def race_totals(spark: SparkSession, source: str) -> DataFrame:
    return timing.race_totals(Catalog(spark, source).lap_times)


def dedupe_entries(spark: SparkSession, source: str) -> DataFrame:
    """One race-performance row per driver and season: the lowest index (a NULL index first)."""
    kept = timing.one_race_index_per_season(indices.driver_race_index(Catalog(spark, source).race_results))
    return kept.select("year", "driver_id", "constructor", "driver_race_index")


def rank_grid(spark: SparkSession, source: str) -> DataFrame:
    return timing.rank_grid(Catalog(spark, source).qualifying_results)


def grid_summary(spark: SparkSession, source: str) -> DataFrame:
    return timing.grid_summary(timing.rank_grid(Catalog(spark, source).qualifying_results))


def classify_race(spark: SparkSession, source: str) -> DataFrame:
    """Classification of every race from total times by the session clock."""
    return timing.classify_race(timing.race_times_from_laps(Catalog(spark, source).lap_times))


def gap_to_leader(spark: SparkSession, source: str) -> DataFrame:
    return timing.gap_to_leader(timing.qualifying_best_time(Catalog(spark, source).qualifying_results), 5)


def pace_estimate(spark: SparkSession, source: str) -> DataFrame:
    """Estimated lap and race time of every championship entrant."""
    t = Catalog(spark, source)
    tri = indices.team_race_index(t.race_results).select(
        "year", F.col("constructor").alias("constructors"), "car_race_index"
    )
    entrants = t.drivers_championship.join(tri, ["year", "constructors"], "left").select(
        "id", "year", "driver_id", F.col("position").alias("championship_position"), "car_race_index"
    )
    return timing.pace_estimate(entrants)
