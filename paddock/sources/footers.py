"""Greatest values of stored tables from the statistics in their Parquet footers, without reading any rows.

Spark answers MIN, MAX and COUNT from footers when the table is scanned by its newer
Parquet reader. That is a setting of the session, so these scans have a session of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.tables import table_path

SETTINGS = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}


def footer_scan(spark: SparkSession, source: str, table: str) -> DataFrame:
    """A scan of a stored table whose plain MIN, MAX and COUNT are read from its footers."""
    session = spark.newSession()
    for name, value in SETTINGS.items():
        session.conf.set(name, value)
    return session.read.parquet(table_path(source, table))


def greatest(rows: DataFrame, column: str) -> int | None:
    """The greatest value of a column; None for an empty table."""
    return rows.agg(F.max(column)).first()[0]


def newest_round(spark: SparkSession, source: str, table: str) -> tuple[int, int] | None:
    """Greatest year of a result table and greatest round within it.

    In tables partitioned by year, both come from footers. Otherwise the second reads the
    newest season, whose row groups the footers point out.
    """
    rows = footer_scan(spark, source, table)
    year = greatest(rows, "year")
    return None if year is None else (year, greatest(rows.filter(F.col("year") == year), "round"))
