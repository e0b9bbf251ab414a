"""Stored results kept in step with the landing feed, also when corrected copies of a session land.

The stream keeps one state row for each car and session: its copy with the latest landing
time. A micro-batch passes on the cars that it brought copies of, and these are added to a
log. What the result tables should hold follows from the stored tables and the latest logged
copies alone. So it doesn't matter how the feed was cut into batches, in which order copies
landed, or whether a batch was repeated after a stop.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import schemas
from paddock.operators import ingest, repair
from paddock.session import ensure_checkpoint_dir
from paddock.sources.footers import greatest
from paddock.sources.sinks import write_result_table

KEYS = ["year", "round", "driver_id"]
LOGGED = T.StructType([*schemas.SESSION_RESULTS.fields, T.StructField("batch", T.LongType())])


def addable(copies: DataFrame, schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """(year, round, target) of the landed sessions whose cars may be added: past events that have such a session."""
    return ingest.pending_sessions(schedule, None, copies, as_of, backfill=True).select("year", "round", "target")


def result_changes(stored: dict[str, DataFrame], copies: DataFrame, schedule: DataFrame, as_of: dt.date = ingest.DEFAULT_AS_OF) -> DataFrame:
    """One row per car that the copies add to a table ('added') or whose stored values they change ('corrected').

    Has the landing time, position and points of the copy that counts. Only seasons that the
    copies touch are read from the stored tables.
    """
    parts, may_add, seasons = None, addable(copies, schedule, as_of), copies.select("year").distinct()
    for target in schemas.SESSION_TARGETS.values():
        landed = ingest.ingest_session(copies, schedule, target, keep=("ingested_at",))
        own = stored[target].join(seasons, "year", "left_semi").select(stored[target].columns)
        differs = repair.correct(own, landed).groupBy(*KEYS).agg(F.max(F.size("changes") > 0).alias("differs"))
        is_race = "finish_position" in landed.columns
        both = landed.join(differs, KEYS, "left").join(may_add.filter(F.col("target") == target), ["year", "round"], "left")
        change = F.when(F.col("differs"), "corrected").when(F.col("differs").isNull() & F.col("target").isNotNull(), "added")
        part = both.select(
            F.lit(target).alias("target"), *KEYS, change.alias("change"), "ingested_at", F.col("finish_position" if is_race else "position").alias("position"),
            (F.col("points") if is_race else F.lit(None)).cast("decimal(8,2)").alias("points")).filter(F.col("change").isNotNull())
        parts = part if parts is None else parts.unionByName(part)
    return parts


def start_sync(spark: SparkSession, landing: str, schedule: DataFrame, stored: dict[str, DataFrame], log: str,
               as_of: dt.date = ingest.DEFAULT_AS_OF, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream over the session files in ``landing``; returns the StreamingQuery.

    ``log`` is a shared folder for progress, the latest copies (``copies``) and the changes as they are
    noticed (``changes``). Starting again with the same folder goes on where the stream stopped.
    """
    copies = os.path.join(log, "copies")
    spark.createDataFrame([], LOGGED).write.mode("append").partitionBy("batch").parquet(copies)  # there may be no file to read
    reader = spark.readStream.schema(schemas.SESSION_RESULTS)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader
    latest = ingest.latest_copies(reader.parquet(landing)).select(*schemas.SESSION_RESULTS.fieldNames())

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch").parquet(copies)
        logged = spark.read.schema(LOGGED).parquet(copies).filter(F.col("batch") == batch_id)
        noticed = result_changes(stored, logged.drop("batch"), schedule, as_of).withColumn("batch", F.lit(batch_id))
        noticed.write.mode("append").parquet(os.path.join(log, "changes"))

    writer = latest.writeStream.outputMode("update").foreachBatch(record).option("checkpointLocation", os.path.join(log, "progress"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def write_synced_tables(spark: SparkSession, copies: DataFrame, schedule: DataFrame, stored: dict[str, DataFrame], dest: str, as_of: dt.date = ingest.DEFAULT_AS_OF) -> None:
    """Write the four result tables, with the copies' corrections and new cars, to the new folder ``dest``."""
    may_add = addable(copies, schedule, as_of)

    def write(target: str) -> None:
        landed, old = ingest.ingest_session(copies, schedule, target), stored[target]
        missing = ingest.new_rows(landed, old).join(may_add.filter(F.col("target") == target), ["year", "round"], "left_semi")
        added = ingest.assign_ids(missing, greatest(old, "id")).select(*[F.col(f.name).cast(f.dataType) for f in old.schema.fields])
        write_result_table(repair.correct(old, landed).drop("changes").unionByName(added), dest, target)

    with ThreadPoolExecutor(max_workers=len(stored)) as pool:
        list(pool.map(write, stored))


def sync_results(spark: SparkSession, landing: str, schedule: DataFrame, stored: dict[str, DataFrame], log: str, dest: str,
                 as_of: dt.date = ingest.DEFAULT_AS_OF, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read all landed files, write the updated result tables to ``dest`` and return what changed.

    The changes are those since the ``stored`` tables, over all runs with this ``log``; see
    result_changes. An exact repeat of a copy changes nothing.
    """
    query = start_sync(spark, landing, schedule, stored, log, as_of, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    ensure_checkpoint_dir(spark)
    copies = ingest.latest_copies(spark.read.schema(LOGGED).parquet(os.path.join(log, "copies")).drop("batch")).select(*schemas.SESSION_RESULTS.fieldNames()).checkpoint()
    write_synced_tables(spark, copies, schedule, stored, dest, as_of)
    return result_changes(stored, copies, schedule, as_of)

