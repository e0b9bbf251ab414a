"""Career figures that are stored and grow with each load, without reading old sessions again.

Counts add up, best positions and milestones merge as least or greatest values. Only a
team's number of entries needs more: a grand prix counts once, however its cars were
loaded. So the (team, season, grand prix) triples are stored too, by season, and
those of the new rows are looked up there.

A store is a folder that only grows. Every update appends its triples and then all
figures under the next version; the figures are one small file, so a version is there as a
whole or not at all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import schemas
from paddock.operators import career

NAME = ["entity", "name"]
COUNTS = ("entries", "wins", "poles", "podiums")
BESTS = ("best_grid", "best_finish")


def career_figures(race: DataFrame) -> DataFrame:
    """Totals, bests and milestones of every driver and team, a row each."""
    rows = career._race_rows(race)
    totals = career._totals(rows, NAME, F.col("entity") == "team", with_milestones=True)
    return totals.join(career._bests(rows, NAME), NAME)


def _team_entries(race: DataFrame) -> DataFrame:
    return race.select(F.col("constructor").alias("name"), "year", "grand_prix").distinct()


def _append(entries: DataFrame, figures: DataFrame, store: str, version: int) -> None:
    entries.withColumn("version", F.lit(version)).hint("rebalance", "year").write.mode("append").partitionBy("version", "year").parquet(os.path.join(store, "entries"))
    figures.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").partitionBy("version").parquet(os.path.join(store, "figures"))


def create(race: DataFrame, store: str) -> None:
    """Store the career figures of all race rows in a new folder."""
    _append(_team_entries(race), career_figures(race), store, 0)


def stored_figures(spark: SparkSession, store: str) -> tuple[DataFrame, int]:
    """The latest figures and their version."""
    kind = career_figures(spark.createDataFrame([], schemas.STORED_TABLES["race_results"])).schema
    figures = spark.read.schema(kind.add("version", T.IntegerType())).parquet(os.path.join(store, "figures"))  # none of an empty table
    version = figures.agg(F.max("version")).first()[0] or 0
    return figures.filter(F.col("version") == version).drop("version"), version


def _merged(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` with ``old`` figures as a struct (null for a new name) and ``now``, those of both together."""
    both = new.select(*NAME, F.struct(*new.columns).alias("n")).join(old.select(*NAME, F.struct(*old.columns).alias("o")), NAME, "left")
    now = {c: (F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.col(f"n.{c}")).alias(c) for c in COUNTS}
    for c in BESTS:
        best = F.least(f"o.{c}", f"n.{c}")
        reached = [F.when(F.col(f"{side}.{c}") == best, F.col(f"{side}.{c}_count")).otherwise(0) for side in "on"]
        now |= {c: best.alias(c), f"{c}_count": sum(reached, F.lit(0)).cast("long").alias(f"{c}_count")}
    now |= {m: (F.least if m.startswith("first") else F.greatest)(f"o.{m}", f"n.{m}").alias(m) for m in career.MILESTONES}
    return both.select(*NAME, "o", F.struct(*[now[c] for c in new.columns if c not in NAME]).alias("now"))


def _texts(side: str) -> F.Column:
    """A struct's figures as (name, text): numbers as digits, milestones as season and grand prix."""
    numbers = [*COUNTS, *(c for b in BESTS for c in (b, f"{b}_count"))]
    texts = {c: F.col(f"{side}.{c}").cast("string") for c in numbers}
    texts |= {m: F.concat_ws(" ", F.col(f"{side}.{m}.year").cast("string"), F.col(f"{side}.{m}.grand_prix")) for m in career.MILESTONES}
    return F.array(*(F.when(F.col(f"{side}.{c}").isNotNull(), text) for c, text in texts.items()))


def update(spark: SparkSession, store: str, new_rows: DataFrame) -> DataFrame:
    """Add new race rows to the stored figures; returns a row per figure that changed, with both values as text.

    Reads the new rows, the stored figures and the stored triples of the new rows' seasons.
    """
    old, version = stored_figures(spark, store)
    new_rows = new_rows.checkpoint()
    triples = _team_entries(new_rows)
    known = spark.read.schema("name string, grand_prix string, version int, year int").parquet(os.path.join(store, "entries")).filter(F.col("version") <= version)
    known = triples.join(known, ["name", "year", "grand_prix"], "left_semi").groupBy("name").agg(F.count(F.lit(1)).alias("known"))
    new = career_figures(new_rows).join(known.withColumn("entity", F.lit("team")), NAME, "left")
    new = new.withColumn("entries", F.col("entries") - F.coalesce("known", F.lit(0))).drop("known")
    merged = _merged(old, new).checkpoint()
    figures = old.join(merged, NAME, "left_anti").unionByName(merged.select(*NAME, "now.*"))
    _append(triples, figures.select(old.columns), store, version + 1)
    names = [*COUNTS, *(c for b in BESTS for c in (b, f"{b}_count")), *career.MILESTONES]
    pairs = F.arrays_zip(F.array(*map(F.lit, names)).alias("figure"), _texts("o").alias("old_value"), _texts("now").alias("new_value"))
    return merged.select(*NAME, F.inline(pairs)).toDF(*NAME, "figure", "old_value", "new_value").filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
