"""Career report jobs over a table folder: each takes ``(spark, source)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import career
from paddock.sources.tables import Catalog

_ENTITY_ROWS = """
  SELECT 'driver' AS entity, driver_id AS name, * FROM race_results
  UNION ALL
  SELECT 'team' AS entity, constructor AS name, * FROM race_results
"""

CAREER_TOTALS_SQL = """
SELECT 'driver' AS entity, driver_id AS name, count(*) AS entries,
       count(*) FILTER (WHERE finish_position = 1) AS wins,
       count(*) FILTER (WHERE grid_position = 1) AS poles,
       count(*) FILTER (WHERE finish_position <= 3) AS podiums
FROM race_results GROUP BY driver_id
UNION ALL
SELECT 'team', constructor, count(DISTINCT {'g': grand_prix, 'y': year}),
       count(*) FILTER (WHERE finish_position = 1),
       count(*) FILTER (WHERE grid_position = 1),
       count(*) FILTER (WHERE finish_position <= 3)
FROM race_results GROUP BY constructor
"""

_MILESTONE_FILTERS = {"race": "TRUE", "podium": "finish_position <= 3", "win": "finish_position = 1",
                      "pole": "grid_position = 1"}

CAREER_MILESTONES_SQL = "WITH e AS (" + _ENTITY_ROWS + "), m AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT entity, name, '{edge}_{kind}' AS milestone, year, grand_prix,\n"
    f"         row_number() OVER (PARTITION BY entity, name ORDER BY {order}) AS rn\n"
    f"  FROM e WHERE {cond}"
    for kind, cond in _MILESTONE_FILTERS.items()
    for edge, order in (("first", "date ASC NULLS FIRST, id ASC"), ("last", "date DESC NULLS LAST, id DESC"))
) + "\n)\nSELECT entity, name, milestone, year, grand_prix FROM m WHERE rn = 1\n"

CAREER_BESTS_SQL = "WITH e AS (" + _ENTITY_ROWS + """), b AS (
  SELECT entity, name, min(grid_position) FILTER (WHERE grid_position > 0) AS bg,
         min(finish_position) FILTER (WHERE finish_position > 0) AS bf
  FROM e GROUP BY entity, name
)
SELECT b.entity, b.name, b.bg AS best_grid,
       count(*) FILTER (WHERE e.grid_position = b.bg) AS best_grid_count,
       b.bf AS best_finish,
       count(*) FILTER (WHERE e.finish_position = b.bf) AS best_finish_count
FROM b JOIN e ON e.entity = b.entity AND e.name = b.name
GROUP BY b.entity, b.name, b.bg, b.bf
"""

BEST_CHAMPIONSHIP_SQL = """
WITH r AS (
  SELECT 'driver' AS entity, driver_id AS name, position, year FROM drivers_championship
  UNION ALL
  SELECT 'team', constructor, position, year FROM constructors_championship
), b AS (SELECT entity, name, min(position) AS bp FROM r GROUP BY entity, name)
SELECT b.entity, b.name, b.bp AS best_position,
       string_agg(CAST(r.year AS VARCHAR), ',' ORDER BY r.year) AS years
FROM b JOIN r ON r.entity = b.entity AND r.name = b.name AND r.position = b.bp
GROUP BY b.entity, b.name, b.bp
"""

DRIVER_TEAM_HISTORY_SQL = """
SELECT driver_id, constructor, string_agg(CAST(year AS VARCHAR), ',' ORDER BY year) AS years
FROM (SELECT DISTINCT driver_id, constructor, year FROM race_results)
GROUP BY driver_id, constructor
"""


def career_totals(spark: SparkSession, source: str) -> DataFrame:
    return career.career_totals(Catalog(spark, source).race_results)


def career_milestones(spark: SparkSession, source: str) -> DataFrame:
    return career.career_milestones(Catalog(spark, source).race_results)


def career_bests(spark: SparkSession, source: str) -> DataFrame:
    return career.career_bests(Catalog(spark, source).race_results)


def best_championship(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return career.best_championship(t.drivers_championship, t.constructors_championship)


def driver_team_history(spark: SparkSession, source: str) -> DataFrame:
    return career.driver_team_history(Catalog(spark, source).race_results)


def driver_profile(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return career.driver_profile(t.race_results, t.drivers_championship)


def team_profile(spark: SparkSession, source: str, prefixes: list[str] | None = None) -> DataFrame:
    """Profiles of team-name prefixes: the given ones, or by default every team with a display colour.

    A prefix covers every team whose name starts with it, ignoring case and accents.
    """
    t = Catalog(spark, source)
    if prefixes is None:
        wanted = t.team_colours.select(F.col("constructor").alias("prefix"))
    else:
        wanted = spark.createDataFrame([(p,) for p in prefixes], "prefix STRING")
    return career.team_profile(t.race_results, t.constructors_championship, wanted)


def _pivot_milestones(rows_sql: str, key: str) -> str:
    cols = ",\n       ".join(
        f"max(CASE WHEN milestone = '{m}' THEN {{'year': year, 'grand_prix': grand_prix}} END) AS {m}"
        for m in career.MILESTONES
    )
    return f"SELECT name AS {key},\n       {cols}\nFROM ({rows_sql}) GROUP BY name"


_MS_COLS = ", ".join(f"ms.{m}" for m in career.MILESTONES)

DRIVER_PROFILE_SQL = f"""
WITH names AS (SELECT driver_id, arg_min(driver, id) AS driver FROM race_results GROUP BY driver_id),
tot AS (SELECT name AS driver_id, entries, wins, poles, podiums FROM ({CAREER_TOTALS_SQL}) WHERE entity = 'driver'),
ms AS ({_pivot_milestones(f"SELECT * FROM ({CAREER_MILESTONES_SQL}) WHERE entity = 'driver'", "driver_id")}),
b AS (SELECT name AS driver_id, best_grid, best_grid_count, best_finish, best_finish_count
      FROM ({CAREER_BESTS_SQL}) WHERE entity = 'driver'),
ch AS (SELECT name AS driver_id, best_position, years FROM ({BEST_CHAMPIONSHIP_SQL}) WHERE entity = 'driver'),
h AS (SELECT driver_id, list({{'constructor': constructor, 'years': years}} ORDER BY constructor) AS teams
      FROM ({DRIVER_TEAM_HISTORY_SQL}) GROUP BY driver_id)
SELECT n.driver_id, n.driver, tot.entries, tot.wins, tot.poles, tot.podiums, {_MS_COLS},
       b.best_grid, b.best_grid_count, b.best_finish, b.best_finish_count,
       ch.best_position AS best_championship, ch.years AS championship_years, h.teams
FROM names n JOIN tot USING (driver_id) LEFT JOIN ms USING (driver_id) LEFT JOIN b USING (driver_id)
LEFT JOIN ch USING (driver_id) LEFT JOIN h USING (driver_id)
"""

TEAM_PROFILE_SQL = f"""
WITH prefixes AS (SELECT DISTINCT constructor AS prefix FROM team_colours),
names AS (SELECT constructor FROM race_results UNION SELECT constructor FROM constructors_championship),
m AS (
  SELECT p.prefix, n.constructor FROM prefixes p JOIN names n
    ON starts_with(lower(strip_accents(n.constructor)), lower(strip_accents(p.prefix)))
),
rows AS (SELECT m.prefix AS entity, m.prefix AS name, r.* FROM race_results r JOIN m USING (constructor)),
tot AS (
  SELECT name AS prefix, count(DISTINCT {{'g': grand_prix, 'y': year}}) AS entries,
         count(*) FILTER (WHERE finish_position = 1) AS wins, count(*) FILTER (WHERE grid_position = 1) AS poles,
         count(*) FILTER (WHERE finish_position <= 3) AS podiums
  FROM rows GROUP BY name
),
ms AS ({_pivot_milestones(CAREER_MILESTONES_SQL.replace(_ENTITY_ROWS, " SELECT * FROM rows "), "prefix")}),
b AS (SELECT name AS prefix, best_grid, best_grid_count, best_finish, best_finish_count
      FROM ({CAREER_BESTS_SQL.replace(_ENTITY_ROWS, " SELECT * FROM rows ")})),
cr AS (SELECT m.prefix, c.position, c.year FROM constructors_championship c JOIN m USING (constructor)),
cb AS (SELECT prefix, min(position) AS bp FROM cr GROUP BY prefix),
ch AS (
  SELECT cb.prefix, cb.bp, string_agg(CAST(cr.year AS VARCHAR), ',' ORDER BY cr.year) AS years
  FROM cb JOIN cr ON cr.prefix = cb.prefix AND cr.position = cb.bp GROUP BY cb.prefix, cb.bp
)
SELECT p.prefix, coalesce(tot.entries, 0) AS entries, coalesce(tot.wins, 0) AS wins,
       coalesce(tot.poles, 0) AS poles, coalesce(tot.podiums, 0) AS podiums, {_MS_COLS},
       b.best_grid, coalesce(b.best_grid_count, 0) AS best_grid_count, b.best_finish,
       coalesce(b.best_finish_count, 0) AS best_finish_count, ch.bp AS best_championship,
       ch.years AS championship_years
FROM prefixes p LEFT JOIN tot USING (prefix) LEFT JOIN ms USING (prefix) LEFT JOIN b USING (prefix)
LEFT JOIN ch USING (prefix)
"""
