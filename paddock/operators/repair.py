"""Repair of the stored result tables: blind re-appends, and values that changed after loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_loaded(df: DataFrame, keys: tuple = ("year", "round", "driver_id")) -> DataFrame:
    """Keep the lowest-id row per car and session; other copies are dropped whatever their values.

    A rank-1 window per key: Spark applies the group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy("id")
    return df.withColumn("__rk", F.row_number().over(w)).filter(F.col("__rk") == 1).drop("__rk")


RACE_VALUES = ("grid_position", "finish_position", "status", "fastest_lap_time_ms")
QUALIFYING_VALUES = ("position", "q1_time_ms", "q2_time_ms", "q3_time_ms")


def correct(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored rows with the values of their car's landed row, and ``changes``, an array of what was replaced.

    ``landed`` has one row per (year, round, driver_id), mapped to the stored columns. Its
    NULLs replace nothing. Points follow only where the finishing position was replaced.
    """
    keys = ["year", "round", "driver_id"]
    is_race = "finish_position" in stored.columns
    values = RACE_VALUES if is_race else QUALIFYING_VALUES
    new = {c: F.col(f"__new_{c}") for c in (*values, *(["points"] if is_race else []))}
    replaced = {c: value.isNotNull() & ~F.col(c).eqNullSafe(value) for c, value in new.items()}
    if is_race:
        replaced["points"] = replaced["finish_position"] & replaced["points"]
    both = stored.join(landed.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in new]), keys, "left")
    changes = F.array(*[
        F.when(replaced[c], F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), value.cast("string").alias("new_value")))
        for c, value in new.items()
    ])
    corrected = {c: F.when(replaced[c], value).otherwise(F.col(c)).alias(c) for c, value in new.items()}
    return both.select(*[corrected.get(c, F.col(c)) for c in stored.columns], F.array_compact(changes).alias("changes"))


def name_key(name: Column) -> Column:
    """What two spellings of a name share: no outer white space, single inner spaces, no case. Accents count."""
    return F.lower(F.trim(F.regexp_replace(name, r"[\s\p{Z}]+", " ")))


def _spellings(race: DataFrame, column: str, landed: str) -> DataFrame:
    """The most frequent stored spelling of every name, by the key of a landed one."""
    counts = race.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    usual = F.min_by(column, F.struct(-F.col("n"), F.col(column)))
    return counts.groupBy(name_key(F.col(column)).alias(f"{landed}_key")).agg(usual.alias(f"{landed}_stored"))


def match_names(feed: DataFrame, race: DataFrame) -> DataFrame:
    """Landed rows with driver and team names as stored, missing driver codes filled in, and ``changes``.

    A code is taken from rows of the same name and season, if they agree on one. Names that
    no stored row has stay as landed. Exact repeats of a row count once.
    """
    blank = lambda c: F.coalesce(F.trim(F.regexp_replace(c, r"[\s\p{Z}]+", " ")) == "", F.lit(True))
    rows = feed.distinct().withColumns({f"{c}_key": name_key(F.col(c)) for c in ("FullName", "TeamName")})
    code = F.col("Abbreviation")
    codes = feed.filter(~blank(code)).groupBy("year", name_key(F.col("FullName")).alias("FullName_key")).agg(
        F.min(code).alias("code"), F.max(code).alias("last_code")).filter("code = last_code").drop("last_code")
    found = rows.join(_spellings(race, "driver", "FullName"), "FullName_key", "left").join(
        _spellings(race, "constructor", "TeamName"), "TeamName_key", "left").join(codes, ["year", "FullName_key"], "left")
    new = {"Abbreviation": F.when(blank(code), F.coalesce("code", code)).otherwise(code)} | {
        c: F.coalesce(f"{c}_stored", c) for c in ("FullName", "TeamName")}
    changes = F.array(*[
        F.when(~F.col(c).eqNullSafe(value), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), value.alias("new_value")))
        for c, value in new.items()
    ])
    return found.select(*[new[c].alias(c) if c in new else F.col(c) for c in feed.columns], F.array_compact(changes).alias("changes"))
