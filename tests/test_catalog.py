"""Ad-hoc SQL can only read."""

import pytest

from paddock.operators import catalog
from paddock.plans import feed
from tests.oracle import assert_same, duck

REFUSED = [
    "DROP TABLE race_results", "  /* tidy up */ drop view race_results", "-- note\nINSERT INTO race_results SELECT * FROM race_results",
    "CREATE OR REPLACE TEMP VIEW race_results AS SELECT 1", "SET spark.sql.shuffle.partitions = 1", "RESET", "CACHE TABLE race_results",
    "WITH w AS (SELECT 1) INSERT INTO race_results SELECT * FROM w", "FROM race_results INSERT INTO race_results SELECT *", "EXECUTE IMMEDIATE 'DROP VIEW race_results'",
    "USE default", "ADD JAR 'x.jar'", "SELECT reflect('java.lang.System', 'setProperty', 'a', 'b')",
    "SELECT * FROM (SELECT 1 WHERE EXISTS (SELECT java_method('java.lang.System', 'gc')))", "WITH w AS (SELECT Reflect('java.lang.System', 'gc') AS x) SELECT * FROM w",
]
ALLOWED = ["select 1", " /* DROP */ SELECT 'INSERT INTO x'", "(SELECT 1) UNION ALL (SELECT 2)", "VALUES (1), (2)", "TABLE race_results", "FROM race_results SELECT year LIMIT 1"]


def test_script_matches_sql(spark, each_source):
    assert_same(feed.read_only_sql(spark, each_source), duck(each_source), feed.READ_ONLY_CHECK_SQL)


@pytest.mark.parametrize("sql", REFUSED)
def test_refuses_all_but_queries(spark, small_source, sql):
    with pytest.raises(catalog.RefusedStatement):
        feed.run_sql(spark, small_source, sql)


def test_answers_queries_and_leaves_the_callers_views(spark, small_source):
    spark.createDataFrame([(7,)], "mine int").createOrReplaceTempView("race_results")
    assert [v for _, v, _ in catalog.run_script(feed._own_tables(spark, small_source), ALLOWED)] == ["answered"] * len(ALLOWED)
    assert feed.run_sql(spark, small_source, "SELECT DISTINCT year FROM race_results WHERE year = :y", {"y": 2020}).first().year == 2020
    assert spark.table("race_results").columns == ["mine"]
    assert feed.read_only_sql(spark, small_source, ("SELEC 1", "SELECT 1")).collect()[0].verdict == "failed"
    spark.catalog.dropTempView("race_results")
