import pytest
from pyspark.sql import functions as F

from paddock.plans import careers
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    ("career_totals", careers.CAREER_TOTALS_SQL),
    ("career_milestones", careers.CAREER_MILESTONES_SQL),
    ("career_bests", careers.CAREER_BESTS_SQL),
    ("best_championship", careers.BEST_CHAMPIONSHIP_SQL),
    ("driver_team_history", careers.DRIVER_TEAM_HISTORY_SQL),
    ("driver_profile", careers.DRIVER_PROFILE_SQL),
    ("team_profile", careers.TEAM_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_career_report_matches_sql(spark, each_source, name, sql):
    assert_same(getattr(careers, name)(spark, each_source), duck(each_source), sql)


def test_driver_profile_agrees_with_parts(spark, source):
    profile = careers.driver_profile(spark, source)
    totals = careers.career_totals(spark, source).filter(F.col("entity") == "driver")
    got = profile.select(F.col("driver_id").alias("name"), "entries", "wins", "poles", "podiums")
    assert rows_of_spark(got) == rows_of_spark(totals.drop("entity"))
    bests = careers.career_bests(spark, source).filter(F.col("entity") == "driver").drop("entity")
    got = profile.select(F.col("driver_id").alias("name"), "best_grid", "best_grid_count", "best_finish",
                         "best_finish_count")
    assert rows_of_spark(got) == rows_of_spark(bests)
    first = careers.career_milestones(spark, source).filter(
        (F.col("entity") == "driver") & (F.col("milestone") == "first_win")
    ).select("name", "year", "grand_prix")
    got = profile.filter(F.col("first_win").isNotNull()).select(
        F.col("driver_id").alias("name"), "first_win.year", "first_win.grand_prix"
    )
    assert rows_of_spark(got) == rows_of_spark(first)
    assert profile.count() == profile.select("driver_id").distinct().count()


def test_team_profile_prefix_covers_longer_names(spark, source):
    rows = {r["prefix"]: r for r in careers.team_profile(spark, source).collect()}
    # 'Aurora' also covers 'Aurora Racing', so it has at least as many wins.
    assert rows["Aurora"]["wins"] >= rows["Aurora Racing"]["wins"]
    assert rows["Kestrel"]["entries"] >= rows["Kestrel GP"]["entries"]


def test_team_profile_for_given_prefixes(spark, source):
    # 'cobalt' is matched without regard to case; 'Nobody%' matches no team ('%' is literal).
    rows = {r.prefix: r for r in careers.team_profile(spark, source, ["cobalt", "Nobody%"]).collect()}
    assert rows["cobalt"].entries > 0 and rows["cobalt"].best_championship is not None
    none = rows["Nobody%"]
    assert (none.entries, none.wins, none.best_grid_count) == (0, 0, 0)
    assert none.first_race is None and none.best_championship is None
