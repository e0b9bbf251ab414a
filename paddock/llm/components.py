"""Connected components of links between ids, by rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link each id's neighbours to the smallest of them and itself: the larger neighbours only, or the others."""
    both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    if larger:
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (a, b: long, never null) reaches, as (a, b).

    Alternates between linking larger neighbours and smaller ones to the smallest
    neighbour, which halves distances, until nothing changes. Every round is
    written to the checkpoint folder; the driver sees one checksum a round.
    An id that only links to itself has no row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links, before = links.filter("a <> b").distinct(), None
    while True:
        links = _to_least(_to_least(links, True), False).checkpoint()
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links
        before = now
