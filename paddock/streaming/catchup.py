"""The feed catch-up run continuously over landed session files.

``session_results`` files are read as a stream; every micro-batch is loaded
with the batch job in backfill mode (marks ignored), so late sessions and
rounds missed earlier are appended, never a car already stored. Progress is
kept in a checkpoint folder, and the key-based anti-join makes a replayed
micro-batch append nothing, so a stop and restart neither loses nor repeats
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import ingest
from paddock.plans.loading import incremental_load, target_tables


def landed_sessions(feed: str) -> str:
    """The session table of a feed folder for a stream, whether it is stored as one file or as a folder of parts.

    It is a path pattern, since Spark streams a single file only when a pattern names it.
    """
    return f"{feed}/session_results.parque[t]"


def start_catchup_stream(spark: SparkSession, landing: str, schedule: DataFrame, warehouse: str, checkpoint: str,
                         as_of: dt.date = ingest.DEFAULT_AS_OF,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream over ``landing``, a Parquet folder, file or path pattern; returns the StreamingQuery."""
    reader = spark.readStream.schema(schemas.SESSION_RESULTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        # The micro-batch feeds five scans (pending sessions and four targets); keep it once.
        batch.persist()
        try:
            incremental_load(spark, batch, schedule, warehouse, as_of=as_of, backfill=True)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def max_ids(spark: SparkSession, warehouse: str) -> dict[str, int | None]:
    """Greatest id of each result table (one scalar per table)."""
    tables = target_tables(spark, warehouse)
    return {name: df.agg(F.max("id")).collect()[0][0] for name, df in tables.items()}


def rows_since(spark: SparkSession, warehouse: str, before: dict[str, int | None]) -> DataFrame:
    """(target, year, round, driver_id) of rows appended after ``before`` was taken."""
    out = None
    for name, df in target_tables(spark, warehouse).items():
        start = before.get(name)
        part = df if start is None else df.filter(F.col("id") > F.lit(start))
        part = part.select(F.lit(name).alias("target"), "year", "round", "driver_id")
        out = part if out is None else out.unionByName(part)
    return out


def incremental_load_stream(spark: SparkSession, landing: str, schedule: DataFrame, warehouse: str,
                            checkpoint: str, as_of: dt.date = ingest.DEFAULT_AS_OF) -> DataFrame:
    """Run the stream until every landed file is processed; return the rows it appended."""
    before = max_ids(spark, warehouse)
    query = start_catchup_stream(spark, landing, schedule, warehouse, checkpoint, as_of)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return rows_since(spark, warehouse, before)
