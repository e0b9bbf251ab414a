"""The catch-up load of the four result tables from the landed feed (batch)."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import ingest
from paddock.sources.footers import newest_round
from paddock.sources.sinks import append_results
from paddock.sources.tables import read_table


def target_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, warehouse, t, schemas.STORED_TABLES[t]) for t in ingest.RESULT_TARGETS}


def stored_marks(spark: SparkSession, source: str) -> DataFrame:
    """High-water marks of the result tables under ``source``, from their Parquet footers."""
    return ingest.high_water_marks(spark, {t: newest_round(spark, source, t) for t in ingest.RESULT_TARGETS})


def incremental_load(spark: SparkSession, feed: DataFrame, schedule: DataFrame, warehouse: str,
                     as_of: dt.date = ingest.DEFAULT_AS_OF, backfill: bool = False,
                     sprint_formats: tuple = ingest.DEFAULT_SPRINT_FORMATS,
                     usable_only: bool = False) -> DataFrame:
    """Catch up the result tables under ``warehouse`` from the landed feed.

    Finds pending sessions (above each table's high-water mark unless
    ``backfill``), maps them to result rows with points and appends each car
    once. Rows without a driver code are rejected; repeated landings count once
    (latest wins). Returns (target, year, round, driver_id) of appended rows; a
    second run appends nothing. With ``usable_only``, rows that feed validation
    rejects are left out; else, unreadable values of theirs become NULL.
    """
    feed = ingest.usable_feed(feed, schedule) if usable_only else feed
    marks = None if backfill else stored_marks(spark, warehouse)
    pending = ingest.pending_sessions(schedule, marks, feed, as_of, sprint_formats, backfill).cache()

    def load(target: str) -> DataFrame:
        due = pending.filter(F.col("target") == target).select("year", "round", "session")
        rows = feed.join(due, ["year", "round", "session"], "left_semi")
        batch = ingest.ingest_session(rows, schedule, target)
        return append_results(spark, batch, warehouse, target).select(
            F.lit(target).alias("target"), "year", "round", "driver_id"
        )

    # Each target table has its own single writer, so the four appends run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(schemas.SESSION_TARGETS)) as pool:
        parts = list(pool.map(load, schemas.SESSION_TARGETS.values()))
    pending.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
