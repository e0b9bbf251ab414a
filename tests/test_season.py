import pytest

from paddock.plans import reports
from tests.oracle import assert_same, duck

CASES = [
    ("driver_standings", reports.DRIVER_STANDINGS_SQL),
    ("constructor_standings", reports.CONSTRUCTOR_STANDINGS_SQL),
    ("calendar_status", reports.CALENDAR_STATUS_SQL),
    ("next_race", reports.NEXT_RACE_SQL),
    ("grand_prix_results", reports.GRAND_PRIX_RESULTS_SQL),
    ("grand_prix_qualifying", reports.GRAND_PRIX_QUALIFYING_SQL),
    ("championship_results", reports.CHAMPIONSHIP_RESULTS_SQL),
    ("season_winners", reports.SEASON_WINNERS_SQL),
    ("pole_counts", reports.POLE_COUNTS_SQL),
    ("podium_counts", reports.PODIUM_COUNTS_SQL),
    ("team_rosters", reports.TEAM_ROSTERS_SQL),
    ("points_ledger", reports.POINTS_LEDGER_SQL),
    ("points_progression", reports.POINTS_PROGRESSION_SQL),
    ("top_progression", reports.TOP_PROGRESSION_SQL),
    ("season_leaderboard", reports.SEASON_LEADERBOARD_SQL),
    ("award_points", reports.AWARD_POINTS_SQL),
    ("available_seasons", reports.AVAILABLE_SEASONS_SQL),
    ("results_matrix", reports.RESULTS_MATRIX_SQL),
    ("season_charts_refresh", reports.SEASON_CHARTS_REFRESH_SQL),
    ("championship_qualifying", reports.CHAMPIONSHIP_QUALIFYING_SQL),
    ("qualifying_matrix", reports.QUALIFYING_MATRIX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, each_source, name, sql):
    assert_same(getattr(reports, name)(spark, each_source), duck(each_source), sql)
