"""Typed scans of the stored tables and the landed feed.

Each table lives at ``{source}/{name}.parquet`` (a file or a folder of files).
Scans check the stored schema against the declared one and fail on a missing
or mistyped column instead of reading NULLs; the returned DataFrame is a plain
Parquet scan, so Catalyst prunes columns and pushes filters into the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(source: str, name: str) -> str:
    return os.path.join(source, f"{name}.parquet")


def _check_schema(name: str, actual: T.StructType, declared: T.StructType, optional: tuple = ()) -> list[str]:
    found = {f.name: f.dataType for f in actual.fields}
    missing = []
    for field in declared.fields:
        if field.name not in found:
            if field.name in optional:
                missing.append(field.name)
                continue
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return missing


def read_table(spark: SparkSession, source: str, name: str, declared: T.StructType | None = None,
               optional: tuple = ()) -> DataFrame:
    """Scan one table with its declared columns, in declared order."""
    declared = declared if declared is not None else schemas.ALL_TABLES[name]
    df = spark.read.parquet(table_path(source, name))
    missing = _check_schema(name, df.schema, declared, optional)
    cols = [
        F.lit(None).cast(f.dataType).alias(f.name) if f.name in missing else F.col(f.name)
        for f in declared.fields
    ]
    return df.select(*cols)


def load_tables(spark: SparkSession, source: str, table: str = "race_results", year: int | None = None) -> DataFrame:
    """Typed scan of one stored table, optionally of one season.

    The season filter reaches the Parquet reader as a pushed filter (and prunes
    ``year=`` partitions when the table is partitioned by season).
    """
    if table not in schemas.STORED_TABLES:
        raise KeyError(f"{table} is not a stored table")
    df = read_table(spark, source, table, schemas.STORED_TABLES[table])
    if year is not None:
        df = df.filter(F.col("year") == F.lit(year))
    return df


def read_session_feed(spark: SparkSession, source: str, kind: str = "event_schedule") -> DataFrame:
    """Read one landed feed with its fixed schema.

    ``kind`` is ``event_schedule``, ``session_results``, ``lap_times`` or
    ``weather_samples``. The schedule leaves out testing events (format
    ``testing`` or round 0); a NULL round is kept. Absent optional result
    columns read as NULL.
    """
    if kind not in schemas.FEED_TABLES:
        raise KeyError(f"{kind} is not a feed")
    df = read_table(spark, source, kind, schemas.FEED_TABLES[kind], schemas.OPTIONAL_FEED_COLUMNS.get(kind, ()))
    if kind == "event_schedule":
        df = df.filter(non_testing_event())
    return df


def non_testing_event() -> Column:
    return (F.col("EventFormat") != F.lit("testing")) & (
        F.col("RoundNumber").isNull() | (F.col("RoundNumber") != F.lit(0))
    )


class Catalog:
    """Lazily scanned tables of one folder, each scanned once per catalog."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(
                self.spark, self.source, name, schemas.ALL_TABLES[name], schemas.OPTIONAL_FEED_COLUMNS.get(name, ())
            )
        return self._cache[name]
