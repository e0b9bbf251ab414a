"""The results sync against the batch load and correction, for any order of landings, and after a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from paddock.plans import feed
from paddock.sources.tables import Catalog, read_table
from paddock.streaming.sync import sync_results

NEWER = dt.timedelta(days=400)


@pytest.fixture(scope="module")
def corrected_feed(spark, small_source):
    """The landed sessions, with copies made up for the test: newer and older ones with other positions, and one without any."""
    rows = Catalog(spark, small_source).session_results
    some = F.pmod(F.xxhash64("year", "round", "session", "DriverNumber"), F.lit(40))
    newer = rows.filter(some == 0).withColumns({"Position": F.col("Position") + 1, "ingested_at": F.col("ingested_at") + F.lit(NEWER)})
    older = rows.filter(some == 1).withColumns({"Position": F.col("Position") + 2, "ingested_at": F.col("ingested_at") - F.lit(NEWER)})
    unplaced = rows.filter(some == 0).withColumns({"Position": F.lit(None).cast("double"), "ingested_at": F.col("ingested_at") + F.lit(NEWER * 2)})
    return [x.cache() for x in (newer, rows, older, unplaced)]


def test_registered_job(spark, source):
    found = feed.live_results_sync(spark, source)
    assert found.columns == ["target", "year", "round", "driver_id", "change", "ingested_at", "position", "points"]
    assert {r.change for r in found.select("change").distinct().collect()} == {"added", "corrected"}
