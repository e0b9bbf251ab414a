"""Performance-index jobs over a table folder: each takes ``(spark, source)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import indices
from paddock.sources.tables import Catalog

EXCLUDE_ENTRIES_SQL = """
SELECT id, year, round, driver, driver_id, constructor FROM race_results
"""

TEAMMATE_PAIRS_SQL = """
SELECT a.year, a.round, a.constructor,
       a.driver AS driver1, a.driver_id AS driver1_id, a.position AS driver1_position,
       b.driver AS driver2, b.driver_id AS driver2_id, b.position AS driver2_position
FROM qualifying_results a JOIN qualifying_results b
  ON a.year = b.year AND a.round = b.round AND a.constructor = b.constructor AND a.driver_id < b.driver_id
WHERE a.position IS NOT NULL AND b.position IS NOT NULL
"""

TEAM_QUALIFYING_INDEX_SQL = """
SELECT year, constructor, count(*) AS total_entries,
       round(avg(position), 2) AS avg_qualifying_position,
       min(position) AS best_grid_position,
       round(stddev_pop(position), 2) AS qualifying_consistency,
       count(*) FILTER (WHERE position <= 3) AS front_row_lockouts,
       count(*) FILTER (WHERE position <= 10) AS q3_appearances,
       round(100.0 * count(*) FILTER (WHERE position <= 10) / count(*), 1) AS q3_percentage,
       round(100 - avg(position) + 2 * count(*) FILTER (WHERE position <= 10), 2) AS car_quali_index
FROM qualifying_results WHERE position IS NOT NULL
GROUP BY year, constructor
"""

TEAM_RACE_INDEX_SQL = """
SELECT year, constructor, count(*) AS total_races,
       round(avg(finish_position), 2) AS avg_finish_position,
       count(*) FILTER (WHERE finish_position = 1) AS wins,
       count(*) FILTER (WHERE finish_position <= 3) AS podiums,
       count(*) FILTER (WHERE finish_position <= 10) AS points_finishes,
       round(100.0 * count(*) FILTER (WHERE status = 'Finished') / count(*), 1) AS reliability_rate,
       CAST(sum(coalesce(points, 0)) AS DECIMAL(18,2)) AS total_points,
       round(25 * count(*) FILTER (WHERE finish_position = 1)
             + 10 * count(*) FILTER (WHERE finish_position <= 3)
             + 3 * count(*) FILTER (WHERE finish_position <= 10)
             + 100.0 * count(*) FILTER (WHERE status = 'Finished') / count(*)
             + CAST(sum(coalesce(points, 0)) AS DOUBLE) / 10, 2) AS car_race_index
FROM race_results GROUP BY year, constructor
"""

_SIDES_SQL = """
WITH pairs AS (""" + TEAMMATE_PAIRS_SQL + """), sides AS (
  SELECT year, driver1 AS driver, driver1_id AS driver_id, constructor, {first} AS side,
         driver1_position - driver2_position AS gap FROM pairs
  UNION ALL
  SELECT year, driver2, driver2_id, constructor, {second}, driver2_position - driver1_position FROM pairs
)
SELECT year, driver, driver_id, constructor, side, count(*) AS races_compared,
       round(avg(gap), 2) AS avg_gap, round(stddev_pop(gap), 2) AS consistency,
       count(*) FILTER (WHERE gap < 0) AS times_ahead,
       round(100.0 * count(*) FILTER (WHERE gap < 0) / count(*), 1) AS percent_ahead,
       round(100 - (avg(gap) + stddev_pop(gap)), 2) AS driver_quali_index
FROM sides GROUP BY year, driver, driver_id, constructor, side
"""
TEAMMATE_QUALIFYING_INDEX_SQL = _SIDES_SQL.format(first="'first'", second="'second'")
TEAMMATE_QUALIFYING_INDEX_MERGED_SQL = _SIDES_SQL.format(first="'both'", second="'both'")

DRIVER_RACE_INDEX_SQL = """
SELECT year, driver, driver_id, constructor, count(*) AS total_races,
       round(avg(grid_position - finish_position), 2) AS avg_positions_gained,
       count(*) FILTER (WHERE finish_position <= 10) AS points_finishes,
       count(*) FILTER (WHERE finish_position = 1) AS wins,
       round(100.0 * count(*) FILTER (WHERE status = 'Finished') / count(*), 1) AS reliability_rate,
       round(10 * avg(grid_position - finish_position) + 2 * count(*) FILTER (WHERE finish_position <= 10)
             + 5 * count(*) FILTER (WHERE finish_position = 1)
             + 100.0 * count(*) FILTER (WHERE status = 'Finished') / count(*), 2) AS driver_race_index
FROM race_results WHERE grid_position IS NOT NULL
GROUP BY year, driver, driver_id, constructor
"""

DRIVER_SEASON_SUMMARY_SQL = """
WITH champ AS (
  SELECT DISTINCT year, driver, driver_id, position, points, constructors FROM drivers_championship
), q AS (
  SELECT year, driver_id, avg(position) AS aq FROM qualifying_results WHERE position IS NOT NULL GROUP BY ALL
), r AS (
  SELECT year, driver_id, avg(finish_position) AS ar FROM race_results
  WHERE finish_position IS NOT NULL GROUP BY ALL
)
SELECT c.year, c.driver, c.driver_id, c.position AS championship_position, c.points AS championship_points,
       c.constructors AS team, round(q.aq, 2) AS avg_qualifying_position, round(r.ar, 2) AS avg_race_position,
       round(CAST(c.points AS DOUBLE) / 10 + (25 - q.aq) + (25 - r.ar), 2) AS overall_driver_index
FROM champ c JOIN q ON q.year = c.year AND q.driver_id = c.driver_id
LEFT JOIN r ON r.year = c.year AND r.driver_id = c.driver_id
"""


def exclude_entries(spark: SparkSession, source: str, exclusions: list | None = None) -> DataFrame:
    """Race rows left after dropping listed (driver, team) pairs (none by default)."""
    race = Catalog(spark, source).race_results
    kept = indices.exclude_entries(race, exclusions)
    return kept.select("id", "year", "round", "driver", "driver_id", "constructor")


def _excluded(spark: SparkSession, source: str, exclusions: list | None):
    """Race, qualifying and championship rows without the listed (driver, team) pairs."""
    t = Catalog(spark, source)
    race = indices.exclude_entries(t.race_results, exclusions)
    quali = indices.exclude_entries(t.qualifying_results, exclusions)
    dc = indices.exclude_entries(t.drivers_championship, exclusions, team_col="constructors")
    return race, quali, dc


def teammate_pairs(spark: SparkSession, source: str, exclusions: list | None = None) -> DataFrame:
    return indices.teammate_pairs(_excluded(spark, source, exclusions)[1])


def team_qualifying_index(spark: SparkSession, source: str, exclusions: list | None = None) -> DataFrame:
    return indices.team_qualifying_index(_excluded(spark, source, exclusions)[1])


def team_race_index(spark: SparkSession, source: str, exclusions: list | None = None) -> DataFrame:
    return indices.team_race_index(_excluded(spark, source, exclusions)[0])


def teammate_qualifying_index(spark: SparkSession, source: str, exclusions: list | None = None) -> DataFrame:
    return indices.teammate_qualifying_index(_excluded(spark, source, exclusions)[1])


def driver_race_index(spark: SparkSession, source: str, exclusions: list | None = None) -> DataFrame:
    return indices.driver_race_index(_excluded(spark, source, exclusions)[0])


def driver_season_summary(spark: SparkSession, source: str, exclusions: list | None = None) -> DataFrame:
    """Season summary; exclusions apply to the championship rows only (qualifying and race means use all rows)."""
    t = Catalog(spark, source)
    dc = indices.exclude_entries(t.drivers_championship, exclusions, team_col="constructors")
    return indices.driver_season_summary(dc, t.qualifying_results, t.race_results)
