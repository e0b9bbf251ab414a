import os

import pytest
from pyspark.sql import functions as F

from paddock import schemas
from paddock.plans import feed, reports
from paddock.sources.tables import Catalog, SchemaMismatch, load_tables
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    ("load_tables", feed.LOAD_TABLES_SQL),
    ("read_session_feed", feed.READ_SESSION_FEED_SQL),
    ("high_water_marks", feed.HIGH_WATER_MARKS_SQL),
    ("pending_sessions", feed.PENDING_SESSIONS_SQL),
    ("table_stats", feed.TABLE_STATS_SQL),
    ("run_sql", feed.WINS_SINCE_CHECK_SQL),
    ("repair_feed_names", feed.REPAIR_FEED_NAMES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_job_matches_sql(spark, each_source, name, sql):
    assert_same(getattr(feed, name)(spark, each_source), duck(each_source), sql)


def test_wins_of_all_seasons_are_counted(spark, source):
    won = load_tables(spark, source, "race_results").filter("finish_position = 1")
    counted = feed.run_sql(spark, source).agg(F.sum("wins"), F.sum("wins_since")).first()
    assert tuple(counted) == (won.count(), won.filter("year >= 2010").count()) and counted[0] > counted[1]


def test_load_tables_rejects_missing_or_mistyped_columns(spark, tmp_path, source):
    race = spark.read.parquet(os.path.join(source, "race_results.parquet"))
    race.drop("status").write.parquet(str(tmp_path / "a" / "race_results.parquet"))
    with pytest.raises(SchemaMismatch):
        load_tables(spark, str(tmp_path / "a"), "race_results")
    race.withColumn("round", F.col("round").cast("string")).write.parquet(str(tmp_path / "b" / "race_results.parquet"))
    with pytest.raises(SchemaMismatch):
        load_tables(spark, str(tmp_path / "b"), "race_results")
    one = load_tables(spark, source, "race_results", year=2020)
    assert one.filter(F.col("year") != 2020).count() == 0 and one.count() > 0


def test_describe_tables_lists_declared_types(spark, source):
    rows = feed.describe_tables(spark, source).collect()
    assert len(rows) == sum(len(s.fields) for s in schemas.STORED_TABLES.values())
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("race_results", "points")] == "decimal(8,2)"
    assert types[("qualifying_results", "q1_time_ms")] == "bigint"
    assert types[("race_calendar", "date")] == "date"
    samples = feed.table_samples(spark, source).groupBy("table_name").count().collect()
    assert all(r["count"] == 3 for r in samples) and len(samples) == 7


def test_ingest_race_results_keys_and_points(spark, source):
    df = feed.ingest_race_results(spark, source)
    assert df.count() == df.select("year", "round", "driver_id").distinct().count()
    assert df.filter(F.col("driver_id").isNull()).count() == 0
    bad = df.filter(
        (F.col("finish_position") == 1) & (F.col("points") != 25)
        | (F.col("finish_position") > 10) & (F.col("points") != 0)
        | F.col("finish_position").isNull() & (F.col("points") != 0)
    )
    assert bad.count() == 0
    q = feed.ingest_qualifying_results(spark, source)
    assert q.count() == q.select("year", "round", "driver_id").distinct().count()
    assert q.filter(F.col("q1_time_ms") < 10000).count() == 0


def test_feed_validation_reasons(spark, source):
    bad = feed.feed_validation(spark, source)
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"missing_driver_code", "unknown_session", "unknown_event", "bad_time"}
    assert "bad_time" in reasons
    assert bad.count() == bad.distinct().count()


def test_export_report_round_trip(spark, source, tmp_path):
    want = rows_of_spark(reports.driver_standings(spark, source))
    for fmt in ("csv", "json"):
        back = feed.export_report(spark, source, str(tmp_path / fmt), fmt)
        assert rows_of_spark(back) == want


def test_dedupe_result_tables_keeps_lowest_id(spark, source, tmp_path):
    kept = feed.dedupe_result_tables(spark, source, str(tmp_path / "w"))
    con = duck(source)
    for name in ("race_results", "qualifying_results"):
        got = {r.id for r in kept.filter(F.col("target") == name).collect()}
        want = {r[0] for r in con.execute(f"SELECT min(id) FROM {name} GROUP BY year, round, driver_id").fetchall()}
        assert got == want
    again = feed.dedupe_result_tables(spark, str(tmp_path / "w"), str(tmp_path / "w2"))
    assert rows_of_spark(again) == rows_of_spark(kept)


def test_a_repaired_feed_needs_no_repair(spark, each_source, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    assert feed.repair_feed_names(spark, each_source, first).count() > 0
    os.symlink(os.path.join(each_source, "race_results.parquet"), os.path.join(first, "race_results.parquet"))
    assert feed.repair_feed_names(spark, first, second).count() == 0
    landed = Catalog(spark, each_source).session_results
    repaired = Catalog(spark, first).session_results
    assert repaired.count() == landed.distinct().count() and repaired.columns == landed.columns
