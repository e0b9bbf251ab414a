"""Shared building blocks for the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row by construction).
    It is evaluated once as a scalar subquery and inlined into the projection,
    so no join (and no cartesian or nested-loop plan) is involved.
    """
    cols = one_row.columns
    scalar = one_row.select(F.struct(*[F.col(c) for c in cols]).alias("__scalar")).scalar()
    return df.withColumn("__scalar", scalar).select(
        *[F.col(c) for c in df.columns], *[F.col("__scalar")[c].alias(c) for c in cols]
    )


def by_entity(df: DataFrame, driver_name: str, team_name: str, *cols: str) -> DataFrame:
    """One row per input row and entity: ('driver', driver_name) and ('team', team_name).

    Lets one scan and one shuffle serve the driver and the team version of a report.
    """
    pairs = F.array(
        F.struct(F.lit("driver").alias("entity"), F.col(driver_name).alias("name")),
        F.struct(F.lit("team").alias("entity"), F.col(team_name).alias("name")),
    )
    return df.select(F.inline(pairs), *cols)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def join_sorted_ints(arr: Column, sep: str = ",") -> Column:
    """Sort an array of integers ascending and join it as text."""
    return F.array_join(F.transform(F.array_sort(arr), lambda x: x.cast("string")), sep)


def truncated_int(column: str) -> Column:
    """A DOUBLE position truncated to INT; NULL, NaN or out of range give NULL."""
    v = F.col(column)
    return F.when(v.isNotNull() & ~F.isnan(v), v.try_cast("int"))


def deal_out(rows: DataFrame, *keys: str, at_once: int = 100_000) -> DataFrame:
    """Rows with equal keys together, in partitions of about ``at_once`` rows, or fewer to use all cores.

    Later windows and groups by these keys need no other shuffle, and the memory that a task
    sorts in stays the same as the table grows. Rows of a stored table are counted from its footers.
    """
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // at_once)), *keys)
