"""Season report jobs over a table folder: each takes ``(spark, source)``.

``source`` is the folder holding ``{table}.parquet`` for the stored tables.
Each ``*_SQL`` constant states the same report in plain SQL over the stored
tables (used by the tests as an independent check).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import season
from paddock.sources.tables import Catalog

AS_OF = dt.date(2026, 9, 20)

DRIVER_STANDINGS_SQL = """
WITH per_team AS (
  SELECT year, driver, driver_id, constructors, min(id) AS first_id
  FROM drivers_championship GROUP BY ALL
), teams AS (
  SELECT year, driver, driver_id,
         string_agg(constructors, '/' ORDER BY first_id) AS team
  FROM per_team WHERE constructors IS NOT NULL GROUP BY ALL
), sums AS (
  SELECT year, driver, driver_id,
         CAST(sum(points) AS DECIMAL(18,2)) AS points, CAST(sum(wins) AS BIGINT) AS wins
  FROM drivers_championship GROUP BY ALL
)
SELECT s.year,
       CAST(row_number() OVER (PARTITION BY s.year ORDER BY s.points DESC NULLS LAST,
            s.wins DESC NULLS LAST, s.driver, s.driver_id) AS INTEGER) AS position,
       s.driver, s.driver_id, t.team, s.points, s.wins
FROM sums s LEFT JOIN teams t
  ON s.year = t.year AND s.driver = t.driver AND s.driver_id = t.driver_id
"""

CONSTRUCTOR_STANDINGS_SQL = """
SELECT id, year, position, constructor AS team, points, wins, constructor_id
FROM constructors_championship
"""

CALENDAR_STATUS_SQL = """
SELECT year, round, GrandPrix AS grand_prix, circuit, date,
       CASE WHEN date > DATE '2026-09-20' THEN 'TBA' ELSE PoleSitter END AS pole_sitter,
       CASE WHEN date > DATE '2026-09-20' THEN 'TBA' ELSE Winner END AS winner,
       CASE WHEN date > DATE '2026-09-20' THEN 'Scheduled'
            WHEN status = 'Completed' THEN 'Completed' ELSE 'Scheduled' END AS status
FROM race_calendar
"""

NEXT_RACE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY year
    ORDER BY CASE WHEN date > DATE '2026-09-20' THEN 0 ELSE 1 END,
             CASE WHEN date > DATE '2026-09-20' THEN date END ASC NULLS LAST,
             CASE WHEN date <= DATE '2026-09-20' THEN date END DESC NULLS LAST,
             round ASC NULLS LAST, GrandPrix ASC NULLS FIRST) AS rn
  FROM race_calendar WHERE year IS NOT NULL AND date IS NOT NULL
)
SELECT year, round, GrandPrix AS grand_prix, circuit, strftime(date, '%Y-%m-%d') AS date_text
FROM ranked WHERE rn = 1
"""

GRAND_PRIX_RESULTS_SQL = """
SELECT year, round, grand_prix, circuit, driver, driver_id, constructor, finish_position, grid_position
FROM race_results
"""

GRAND_PRIX_QUALIFYING_SQL = """
SELECT year, round, grand_prix, driver, driver_id, constructor, position, q1_time_ms, q2_time_ms, q3_time_ms
FROM qualifying_results
"""

CHAMPIONSHIP_RESULTS_SQL = """
SELECT id, year, round, grand_prix, driver, driver_id, constructor, finish_position, grid_position
FROM race_results r
WHERE EXISTS (SELECT 1 FROM drivers_championship d WHERE d.year = r.year AND d.driver_id = r.driver_id)
"""

SEASON_WINNERS_SQL = """
SELECT 'driver' AS entity, id, year, driver AS name, wins FROM drivers_championship WHERE wins >= 1
UNION ALL
SELECT 'team' AS entity, id, year, constructor AS name, wins FROM constructors_championship WHERE wins >= 1
"""

POLE_COUNTS_SQL = """
SELECT 'driver' AS entity, year, driver AS name, count(*) AS poles
FROM race_results WHERE grid_position = 1 GROUP BY year, driver
UNION ALL
SELECT 'team', year, constructor, count(*) FROM race_results WHERE grid_position = 1 GROUP BY year, constructor
"""

PODIUM_COUNTS_SQL = """
SELECT 'driver' AS entity, year, driver AS name, count(*) AS podiums
FROM race_results WHERE finish_position <= 3 GROUP BY year, driver
UNION ALL
SELECT 'team', year, constructor, count(*) FROM race_results WHERE finish_position <= 3 GROUP BY year, constructor
"""

TEAM_ROSTERS_SQL = """
WITH r AS (
  SELECT year, constructors AS team, list_sort(list(DISTINCT driver)) AS ds
  FROM drivers_championship WHERE constructors IS NOT NULL GROUP BY year, constructors
)
SELECT r.year, r.team, array_to_string(r.ds, ', ') AS drivers,
       coalesce((SELECT min(colour) FROM team_colours t WHERE t.constructor = r.team), '#808080') AS colour
FROM r
"""

POINTS_LEDGER_SQL = """
SELECT year, round, driver, constructor, points FROM race_results
UNION ALL
SELECT year, round, driver, constructor, points FROM sprint_race_results
"""

POINTS_PROGRESSION_SQL = """
WITH ledger AS (
  SELECT year, round, driver, constructor, coalesce(points, 0) AS p FROM race_results
  UNION ALL
  SELECT year, round, driver, constructor, coalesce(points, 0) FROM sprint_race_results
), per_round AS (
  SELECT 'driver' AS entity, year, round, driver AS name, sum(p) AS rp FROM ledger GROUP BY year, round, driver
  UNION ALL
  SELECT 'team', year, round, constructor, sum(p) FROM ledger GROUP BY year, round, constructor
)
SELECT entity, year, round, name, CAST(rp AS DECIMAL(18,2)) AS round_points,
       CAST(sum(rp) OVER (PARTITION BY entity, year, name ORDER BY round
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cumulative_points
FROM per_round
"""

TOP_PROGRESSION_SQL = """
WITH prog AS (""" + POINTS_PROGRESSION_SQL + """), best AS (
  SELECT entity, year, name, max(cumulative_points) AS top FROM prog GROUP BY ALL
), leaders AS (
  SELECT entity, year, name FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, year ORDER BY top DESC NULLS LAST, name) AS rk FROM best
  ) WHERE rk <= 5
)
SELECT p.* FROM prog p JOIN leaders l USING (entity, year, name)
"""

SEASON_LEADERBOARD_SQL = """
WITH parts AS (
  SELECT entity, year, name, wins, 0 AS podiums, 0 AS poles FROM (""" + SEASON_WINNERS_SQL + """)
  UNION ALL
  SELECT entity, year, name, 0, podiums, 0 FROM (""" + PODIUM_COUNTS_SQL + """)
  UNION ALL
  SELECT entity, year, name, 0, 0, poles FROM (""" + POLE_COUNTS_SQL + """)
), totals AS (
  SELECT entity, year, name, CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(podiums) AS BIGINT) AS podiums,
         CAST(sum(poles) AS BIGINT) AS poles
  FROM parts GROUP BY ALL
)
SELECT entity, year, name, wins, podiums, poles, total FROM (
  SELECT *, wins + podiums + poles AS total,
         row_number() OVER (PARTITION BY entity, year ORDER BY wins + podiums + poles DESC, name) AS rk
  FROM totals
) WHERE rk <= 10
"""

AWARD_POINTS_SQL = """
SELECT 'race' AS scale, id, finish_position,
       CAST(coalesce(list_extract([25, 18, 15, 12, 10, 8, 6, 4, 2, 1],
            CASE WHEN finish_position BETWEEN 1 AND 10 THEN finish_position END), 0) AS INTEGER) AS awarded
FROM race_results
UNION ALL
SELECT 'sprint', id, finish_position,
       CAST(coalesce(list_extract([8, 7, 6, 5, 4, 3, 2, 1],
            CASE WHEN finish_position BETWEEN 1 AND 8 THEN finish_position END), 0) AS INTEGER)
FROM sprint_race_results
"""

AVAILABLE_SEASONS_SQL = """
SELECT DISTINCT year, (SELECT max(year) FROM race_results) AS latest_race_year
FROM drivers_championship WHERE year IS NOT NULL
"""


def driver_standings(spark: SparkSession, source: str) -> DataFrame:
    """Driver standings of every season, recomputed from championship rows."""
    return season.driver_standings(Catalog(spark, source).drivers_championship)


def constructor_standings(spark: SparkSession, source: str) -> DataFrame:
    """Published constructor standings of every season."""
    return season.constructor_standings(Catalog(spark, source).constructors_championship)


def season_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Every calendar round with pole sitter and winner from the result tables."""
    t = Catalog(spark, source)
    return season.season_calendar(t.race_calendar, t.qualifying_results, t.race_results)


def calendar_status(spark: SparkSession, source: str) -> DataFrame:
    """The calendar as shown on a given day."""
    return season.calendar_status(Catalog(spark, source).race_calendar, AS_OF)


def next_race(spark: SparkSession, source: str) -> DataFrame:
    """The next race of each season after the reporting date."""
    return season.next_race(Catalog(spark, source).race_calendar, AS_OF)


def grand_prix_results(spark: SparkSession, source: str) -> DataFrame:
    """Result sheets of every race."""
    return season.grand_prix_results(Catalog(spark, source).race_results)


def grand_prix_qualifying(spark: SparkSession, source: str) -> DataFrame:
    """Qualifying sheets of every grand prix."""
    return season.grand_prix_qualifying(Catalog(spark, source).qualifying_results)


def championship_results(spark: SparkSession, source: str) -> DataFrame:
    """Race rows of drivers in that season's championship."""
    t = Catalog(spark, source)
    return season.championship_results(t.race_results, t.drivers_championship, "race")


def results_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Race result grids of every season (a row per driver and team, cells in round order)."""
    t = Catalog(spark, source)
    return season.results_matrix(t.race_results, t.race_calendar, t.drivers_championship, "race")


def season_winners(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return season.season_winners(t.drivers_championship, t.constructors_championship)


def pole_counts(spark: SparkSession, source: str) -> DataFrame:
    return season.pole_counts(Catalog(spark, source).race_results)


def podium_counts(spark: SparkSession, source: str) -> DataFrame:
    return season.podium_counts(Catalog(spark, source).race_results)


def team_rosters(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return season.team_rosters(t.drivers_championship, t.team_colours)


def points_ledger(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return season.points_ledger(t.race_results, t.sprint_race_results)


def points_progression(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return season.points_progression(season.points_ledger(t.race_results, t.sprint_race_results))


def top_progression(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return season.top_progression(season.points_progression(season.points_ledger(t.race_results,
                                                                                  t.sprint_race_results)))


def season_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    winners = season.season_winners(t.drivers_championship, t.constructors_championship)
    return season.season_leaderboard(winners, season.podium_counts(t.race_results), season.pole_counts(t.race_results))


def season_charts_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Chart data of every season: top-five progressions and the leaderboards, in one table."""
    t = Catalog(spark, source)
    winners = season.season_winners(t.drivers_championship, t.constructors_championship)
    return season.season_charts(season.points_ledger(t.race_results, t.sprint_race_results), winners, t.race_results)


def award_points(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return season.award_points(t.race_results, "race").unionByName(season.award_points(t.sprint_race_results, "sprint"))


def available_seasons(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return season.available_seasons(t.drivers_championship, t.race_results)


RESULTS_MATRIX_SQL = """
WITH cal AS (
  SELECT year, GrandPrix AS grand_prix, min(round) AS round FROM race_calendar
  WHERE year IS NOT NULL AND GrandPrix IS NOT NULL GROUP BY year, GrandPrix
), cells AS (
  SELECT year, driver, driver_id, constructor, grand_prix, arg_min(finish_position, id) AS position
  FROM race_results r
  WHERE finish_position IS NOT NULL
    AND EXISTS (SELECT 1 FROM drivers_championship d WHERE d.year = r.year AND d.driver_id = r.driver_id)
    AND EXISTS (SELECT 1 FROM cal c WHERE c.year = r.year AND c.grand_prix = r.grand_prix)
  GROUP BY year, driver, driver_id, constructor, grand_prix
), grid_rows AS (
  SELECT DISTINCT year, driver, driver_id, constructor FROM cells
), grid AS (
  SELECT g.year, g.driver, g.driver_id, g.constructor,
         list({'grand_prix': c.grand_prix, 'position': x.position}
              ORDER BY coalesce(c.round, 2147483647), c.grand_prix) AS cells
  FROM grid_rows g JOIN cal c ON c.year = g.year
  LEFT JOIN cells x ON x.year = g.year AND x.driver = g.driver AND x.driver_id = g.driver_id
                   AND x.constructor = g.constructor AND x.grand_prix = c.grand_prix
  GROUP BY g.year, g.driver, g.driver_id, g.constructor
), standing AS (""" + DRIVER_STANDINGS_SQL + """)
SELECT g.year, s.position AS standing, g.driver, g.driver_id, g.constructor AS team, g.cells
FROM grid g LEFT JOIN standing s ON s.year = g.year AND s.driver = g.driver AND s.driver_id = g.driver_id
"""

SEASON_CHARTS_REFRESH_SQL = """
SELECT 'progression' AS chart, entity, year, name, round, round_points, cumulative_points,
       CAST(NULL AS BIGINT) AS wins, CAST(NULL AS BIGINT) AS podiums, CAST(NULL AS BIGINT) AS poles,
       CAST(NULL AS BIGINT) AS total
FROM (""" + TOP_PROGRESSION_SQL + """)
UNION ALL
SELECT 'leaderboard', entity, year, name, CAST(NULL AS INTEGER), CAST(NULL AS DECIMAL(18,2)),
       CAST(NULL AS DECIMAL(18,2)), wins, podiums, poles, total
FROM (""" + SEASON_LEADERBOARD_SQL + """)
"""

CHAMPIONSHIP_QUALIFYING_SQL = """
SELECT id, year, round, grand_prix, driver, driver_id, constructor, position
FROM qualifying_results q
WHERE EXISTS (SELECT 1 FROM drivers_championship d WHERE d.year = q.year AND d.driver_id = q.driver_id)
"""

QUALIFYING_MATRIX_SQL = (
    RESULTS_MATRIX_SQL.replace("arg_min(finish_position, id)", "arg_min(position, id)")
    .replace("FROM race_results r\n  WHERE finish_position IS NOT NULL", "FROM qualifying_results r\n  WHERE position IS NOT NULL")
)


def championship_qualifying(spark: SparkSession, source: str) -> DataFrame:
    """Qualifying rows of drivers in that season's championship."""
    t = Catalog(spark, source)
    return season.championship_results(t.qualifying_results, t.drivers_championship, "qualifying")


def qualifying_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Qualifying result grids of every season (a row per driver and team, cells in round order)."""
    t = Catalog(spark, source)
    return season.results_matrix(t.qualifying_results, t.race_calendar, t.drivers_championship, "qualifying")
