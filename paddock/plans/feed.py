"""Feed, ingest and catalog jobs over a table folder: each takes ``(spark, source)``.

Jobs that write take the destination folder as an argument; when none is
given they write under the session's checkpoint folder (a shared folder on a
cluster).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import catalog, ingest, repair, season
from paddock.plans.loading import stored_marks
from paddock.session import scratch_path
from paddock.sources import sinks
from paddock.sources.tables import Catalog, load_tables as scan_table, read_session_feed as scan_feed
from paddock.sources.tables import read_table, table_path
from paddock.sources.textfeeds import read_text_feed
from paddock.streaming import sync
from paddock.streaming.catchup import landed_sessions

LOAD_TABLES_SQL = "SELECT * FROM race_results"

READ_SESSION_FEED_SQL = """
SELECT * FROM event_schedule
WHERE EventFormat <> 'testing' AND (RoundNumber IS NULL OR RoundNumber <> 0)
"""

HIGH_WATER_MARKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS target, coalesce(max(year), 2018) AS year,
       coalesce((SELECT max(round) FROM {t} WHERE year = (SELECT max(year) FROM {t})), 0) AS round
FROM {t}"""
    for t in ingest.RESULT_TARGETS
)

PENDING_SESSIONS_SQL = """
WITH marks AS (""" + HIGH_WATER_MARKS_SQL + """), events AS (
  SELECT DISTINCT year, RoundNumber AS round, EventFormat FROM event_schedule
  WHERE RoundNumber IS NOT NULL AND EventFormat <> 'testing'
    AND (EventDate IS NULL OR EventDate < DATE '2026-09-20')
), sessions AS (
  SELECT year, round, 'Qualifying' AS session, 'qualifying_results' AS target FROM events
  UNION ALL SELECT year, round, 'Race', 'race_results' FROM events
  UNION ALL SELECT year, round, 'Sprint Qualifying', 'sprint_qualifying_results' FROM events
    WHERE EventFormat IN ('sprint', 'sprint_shootout')
  UNION ALL SELECT year, round, 'Sprint', 'sprint_race_results' FROM events
    WHERE EventFormat IN ('sprint', 'sprint_shootout')
)
SELECT DISTINCT s.year, s.round, s.session, s.target
FROM sessions s JOIN marks m ON m.target = s.target
WHERE (s.year > m.year OR (s.year = m.year AND s.round > m.round))
  AND EXISTS (SELECT 1 FROM session_results f WHERE f.year = s.year AND f.round = s.round AND f.session = s.session)
"""

TABLE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    + ("min(year), max(year)" if t in catalog.YEAR_RANGE_TABLES else "CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)")
    + f" FROM {t}"
    for t in schemas.STORED_TABLES
)

# A question the chat assistant asks: race wins per driver in all seasons, and how many since one that is a bound parameter.
WINS_SINCE_SQL = """
SELECT driver, count(*) AS wins, count(CASE WHEN year >= :since THEN 1 END) AS wins_since
FROM race_results
WHERE finish_position = 1
GROUP BY driver
"""
WINS_SINCE_ARGS = {"since": 2010}
# Questions and mistakes of an assistant; the third only looks like a command.
ASSISTANT_SCRIPT = (
    "SELECT * FROM race_results WHERE year = :year",
    "WITH w AS (SELECT driver_id FROM race_results WHERE finish_position = 1) SELECT DISTINCT driver_id FROM w",
    "SELECT 'DROP TABLE race_results' AS note",
    "DROP TABLE race_results",
    "INSERT INTO race_results SELECT * FROM race_results",
    "create table copied as select * from race_results",
    "SELECT * FROM no_such_table",
    "SELECT count(*) FROM race_results",
)
REPAIR_FEED_NAMES_SQL = r"""
WITH feed AS (
  SELECT DISTINCT *, lower(trim(regexp_replace(FullName, '[\s\p{Z}]+', ' ', 'g'))) AS name_key,
         lower(trim(regexp_replace(TeamName, '[\s\p{Z}]+', ' ', 'g'))) AS team_key,
         CASE WHEN regexp_matches(Abbreviation, '[^\s\p{Z}]') THEN Abbreviation END AS code
  FROM session_results
), names AS (
  SELECT lower(trim(regexp_replace(driver, '[\s\p{Z}]+', ' ', 'g'))) AS key, driver AS stored FROM race_results GROUP BY driver
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, driver) = 1
), teams AS (
  SELECT lower(trim(regexp_replace(constructor, '[\s\p{Z}]+', ' ', 'g'))) AS key, constructor AS stored FROM race_results GROUP BY constructor
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, constructor) = 1
), codes AS (
  SELECT year, name_key, min(code) AS only_code FROM feed GROUP BY ALL HAVING count(DISTINCT code) = 1
), changes AS (
  SELECT year, round, session, DriverNumber, ingested_at, 'Abbreviation' AS column_name, Abbreviation AS old_value, only_code AS new_value
  FROM feed JOIN codes USING (year, name_key) WHERE code IS NULL
  UNION ALL SELECT year, round, session, DriverNumber, ingested_at, 'FullName', FullName, stored FROM feed JOIN names ON key = name_key
  UNION ALL SELECT year, round, session, DriverNumber, ingested_at, 'TeamName', TeamName, stored FROM feed JOIN teams ON key = team_key
)
SELECT * FROM changes WHERE old_value IS DISTINCT FROM new_value
"""
READ_ONLY_CHECK_SQL = """
SELECT 1 AS number, 'answered' AS verdict, count(*) AS row_count FROM race_results WHERE year = 2025
UNION ALL SELECT 2, 'answered', count(DISTINCT driver_id) FROM race_results WHERE finish_position = 1
UNION ALL VALUES (3, 'answered', 1), (4, 'refused', NULL), (5, 'refused', NULL), (6, 'refused', NULL), (7, 'failed', NULL), (8, 'answered', 1)
"""
WINS_SINCE_CHECK_SQL = WINS_SINCE_SQL.replace(":since", "2010")


def load_tables(spark: SparkSession, source: str) -> DataFrame:
    """Typed scan of race_results (every season)."""
    return scan_table(spark, source, "race_results")


def read_session_feed(spark: SparkSession, source: str) -> DataFrame:
    """The landed event schedule without testing events."""
    return scan_feed(spark, source, "event_schedule")


def landed_text_feeds(spark: SparkSession, folders: dict[str, str], quarantine: str | None = None) -> DataFrame:
    """Session results from text feeds, ``{format: folder}``, with ``format`` and ``error``.

    The text of every broken record is written to ``quarantine`` with its format and reason.
    """
    rows = None
    for fmt, path in folders.items():
        part = read_text_feed(spark, path, fmt).withColumn("format", F.lit(fmt))
        rows = part if rows is None else rows.unionByName(part)
    rows.filter(F.col("error").isNotNull()).select("format", "error", "broken_text").write.mode("append").parquet(quarantine or scratch_path(spark, "broken-records"))
    return rows.select("format", *schemas.SESSION_RESULTS.fieldNames(), "error")


def repair_feed_names(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    """Write the landed results to ``dest`` with names as stored and missing driver codes filled in.

    Returns a row per changed value. The landed feed stays as it is.
    """
    t, dest = Catalog(spark, source), dest or scratch_path(spark, "repaired-feed")
    rows = repair.match_names(t.session_results, t.race_results)
    rows.drop("changes").write.parquet(table_path(dest, "session_results"))
    return rows.select("year", "round", "session", "DriverNumber", "ingested_at", F.inline("changes"))


def _targets(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    t = Catalog(spark, source)
    return {name: t.table(name) for name in ingest.RESULT_TARGETS}


def high_water_marks(spark: SparkSession, source: str) -> DataFrame:
    return stored_marks(spark, source)


def pending_sessions(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    marks = stored_marks(spark, source)
    return ingest.pending_sessions(t.event_schedule, marks, t.session_results, ingest.DEFAULT_AS_OF)


def ingest_race_results(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return ingest.ingest_race_results(t.session_results, t.event_schedule, sprint=False)


def ingest_qualifying_results(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return ingest.ingest_qualifying_results(t.session_results, t.event_schedule, sprint=False)


def feed_validation(spark: SparkSession, source: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine landed rows ingest cannot use, with the reason.

    The flagged rows are written to ``quarantine`` (by default a fresh folder
    under the checkpoint folder) and returned as read back from it;
    :func:`paddock.operators.ingest.usable_feed` passes the other rows on.
    """
    t = Catalog(spark, source)
    bad = ingest.feed_validation(t.session_results, t.event_schedule)
    quarantine = quarantine or scratch_path(spark, "quarantine")
    bad.write.mode("append").parquet(quarantine)
    return spark.read.schema(bad.schema).parquet(quarantine)


def _own_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The seven stored tables in a session of their own, so that views made there don't replace the caller's."""
    t = Catalog(spark.newSession(), source)
    return {name: t.table(name) for name in schemas.STORED_TABLES}


def run_sql(spark: SparkSession, source: str, sql: str = WINS_SINCE_SQL, args: dict | None = None) -> DataFrame:
    """Ad-hoc SQL with named parameters over the seven stored tables; it can only read."""
    return catalog.run_sql(_own_tables(spark, source), sql, WINS_SINCE_ARGS if args is None else args)


def read_only_sql(spark: SparkSession, source: str, statements: tuple = ASSISTANT_SCRIPT, args: dict | None = None) -> DataFrame:
    """Verdict on each statement of a chat assistant's script, and how many rows the answered ones return."""
    found = catalog.run_script(_own_tables(spark, source), list(statements), {"year": 2025} if args is None else args)
    return spark.createDataFrame(found, "number int, verdict string, row_count long")


def describe_tables(spark: SparkSession, source: str, samples: str | None = None) -> DataFrame:
    """Columns and types of the seven stored tables (each scan checks the stored schema).

    Three sample rows of each table are written as JSON to ``samples``, by default a new scratch folder.
    """
    t = Catalog(spark, source)
    sinks.export_report(table_samples(spark, source), samples or scratch_path(spark, "table-samples"), "json")
    return catalog.describe_tables({name: t.table(name) for name in schemas.STORED_TABLES})


def table_samples(spark: SparkSession, source: str) -> DataFrame:
    """Three sample rows per stored table, lowest first-column values first."""
    t = Catalog(spark, source)
    return catalog.table_samples({name: t.table(name) for name in schemas.STORED_TABLES})


def table_stats(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return catalog.table_stats({name: t.table(name) for name in schemas.STORED_TABLES})


def export_report(spark: SparkSession, source: str, path: str | None = None, fmt: str = "csv") -> DataFrame:
    """Write driver standings as a report and return it read back with the report's schema."""
    report = season.driver_standings(Catalog(spark, source).drivers_championship)
    path = path or scratch_path(spark, f"driver-standings-{fmt}")
    sinks.export_report(report, path, fmt)
    return sinks.read_report(spark, path, report.schema, fmt)


def dedupe_result_tables(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    """Rewrite the four result tables into ``dest`` keeping the first loaded row per car and session.

    Returns (target, id) of the kept rows, read back from the rewritten tables.
    """
    dest = dest or scratch_path(spark, "deduped")

    def rewrite(name: str) -> DataFrame:
        declared = schemas.STORED_TABLES[name]
        kept = repair.first_loaded(read_table(spark, source, name, declared))
        sinks.write_result_table(kept.select(*declared.fieldNames()), dest, name)
        return read_table(spark, dest, name, declared).select(F.lit(name).alias("target"), "id")

    # The four tables are independent; their rewrites run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(ingest.RESULT_TARGETS)) as pool:
        parts = list(pool.map(rewrite, ingest.RESULT_TARGETS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def apply_corrections(spark: SparkSession, source: str, dest: str | None = None, landed: str | None = None) -> DataFrame:
    """Write the four result tables to ``dest`` with the values that changed since they were loaded.

    The feed is read from ``landed``, by default the folder of the tables.
    Returns a row per replaced value: (target, id, column_name, old_value, new_value).
    """
    t, feed, dest = Catalog(spark, source), Catalog(spark, landed or source), dest or scratch_path(spark, "corrected")

    def rewrite(name: str) -> DataFrame:
        rows = repair.correct(t.table(name), ingest.ingest_session(feed.session_results, feed.event_schedule, name))
        sinks.write_result_table(rows.drop("changes"), dest, name)
        return rows.select(F.lit(name).alias("target"), "id", F.inline("changes"))

    with ThreadPoolExecutor(max_workers=len(ingest.RESULT_TARGETS)) as pool:
        parts = list(pool.map(rewrite, ingest.RESULT_TARGETS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def live_results_sync(spark: SparkSession, source: str, log: str | None = None, dest: str | None = None) -> DataFrame:
    """Bring the four result tables in step with the landed sessions, read as a stream.

    Writes them to ``dest`` and returns the cars added and corrected. With the ``log`` of an earlier
    run, only files that landed since are read.
    """
    log, dest = log or scratch_path(spark, "results-sync"), dest or scratch_path(spark, "synced-results")
    return sync.sync_results(spark, landed_sessions(source), Catalog(spark, source).event_schedule, _targets(spark, source), log, dest)
