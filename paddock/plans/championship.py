"""Championship jobs over a table folder: each takes ``(spark, source)``.

Written tables and reports go to the given folder, by default a new one under the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import championship
from paddock.operators.ingest import DEFAULT_AS_OF
from paddock.plans.feed import apply_corrections, dedupe_result_tables
from paddock.plans.loading import incremental_load
from paddock.plans.reports import season_charts_refresh
from paddock.sources import sinks
from paddock.sources.tables import Catalog, table_path
from paddock.session import scratch_path

_CARS_SQL = """
race AS (SELECT * FROM race_results QUALIFY row_number() OVER (PARTITION BY year, round, driver_id ORDER BY id) = 1),
sprint AS (SELECT * FROM sprint_race_results QUALIFY row_number() OVER (PARTITION BY year, round, driver_id ORDER BY id) = 1)
"""

REFRESH_STANDINGS_SQL = "WITH " + _CARS_SQL + """
, cars AS (
  SELECT year, driver_id, driver, constructor, coalesce(points, 0) AS p, CASE WHEN finish_position = 1 THEN 1 ELSE 0 END AS w FROM race
  UNION ALL SELECT year, driver_id, driver, constructor, coalesce(points, 0), 0 FROM sprint
), people AS (
  SELECT year, driver_id, min(driver) AS driver,
         row_number() OVER (PARTITION BY year ORDER BY sum(p) DESC, sum(w) DESC, min(driver), driver_id) AS position
  FROM cars GROUP BY year, driver_id
)
SELECT 'driver' AS entity, c.year, CAST(position AS INTEGER) AS position, people.driver, c.driver_id, constructor,
       CAST(sum(p) AS DECIMAL(18,2)) AS points, CAST(sum(w) AS BIGINT) AS wins
FROM cars c JOIN people ON people.year = c.year AND people.driver_id = c.driver_id
GROUP BY c.year, position, people.driver, c.driver_id, constructor
UNION ALL
SELECT 'team', year, CAST(row_number() OVER (PARTITION BY year ORDER BY sum(p) DESC, sum(w) DESC, constructor) AS INTEGER),
       NULL, NULL, constructor, CAST(sum(p) AS DECIMAL(18,2)), CAST(sum(w) AS BIGINT)
FROM cars GROUP BY year, constructor
"""


def refresh_standings(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    """Rebuild both championship tables in ``dest`` from the result tables; returns the standings."""
    t, dest = Catalog(spark, source), dest or scratch_path(spark, "championships")
    kept = os.path.join(dest, "standings")
    championship.standings(t.race_results, t.sprint_race_results).write.parquet(kept)
    rows = spark.read.parquet(kept)
    for entity, name in (("driver", "drivers_championship"), ("team", "constructors_championship")):
        championship.championship_rows(rows, entity).write.parquet(table_path(dest, name))
    return rows


def backtest_race_forecast(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    """Test the race forecast on every past race; writes its accuracy per season as a report."""
    t, dest = Catalog(spark, source), dest or scratch_path(spark, "forecast-backtest")
    kept = os.path.join(dest, "races")
    championship.backtest(t.race_results, t.sprint_race_results).write.parquet(kept)
    rows = spark.read.parquet(kept)
    sinks.export_report(championship.forecast_accuracy(rows), os.path.join(dest, "accuracy"), "csv")
    return rows


def weekend_update(spark: SparkSession, source: str, dest: str | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The whole update after a race weekend, from the stored tables and the feed in ``source`` to new tables in ``dest``.

    Repeated rows are dropped, pending sessions loaded and changed results corrected; then both championship
    tables and the chart data (``charts``) are rebuilt. Returns how every driver and team moved.
    A failed run leaves ``source`` as it was and is repeated with another ``dest``.
    """
    feed, dest = Catalog(spark, source), dest or scratch_path(spark, "weekend")
    loaded = scratch_path(spark, "weekend-loaded")
    dedupe_result_tables(spark, source, loaded)
    incremental_load(spark, feed.session_results, feed.event_schedule, loaded, as_of)
    apply_corrections(spark, loaded, dest, landed=source)
    after = refresh_standings(spark, dest, dest)
    season_charts_refresh(spark, dest).write.parquet(os.path.join(dest, "charts"))
    return championship.movements(championship.standings(feed.race_results, feed.sprint_race_results), after)
