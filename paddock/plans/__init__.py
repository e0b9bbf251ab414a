"""End-to-end jobs: each takes ``(spark, table_folder)`` and returns a DataFrame.

``JOBS`` names every job for the command line (``python -m paddock``).
"""

from __future__ import annotations

from paddock.plans import careers, championship, feed, indices, modelling, reports, timing


def _jobs() -> dict:
    groups = {
        reports: ("driver_standings", "constructor_standings", "season_calendar", "calendar_status", "next_race",
                  "grand_prix_results", "grand_prix_qualifying", "championship_results", "results_matrix",
                  "season_winners", "pole_counts", "podium_counts", "team_rosters", "points_ledger",
                  "points_progression", "top_progression", "season_leaderboard", "season_charts_refresh",
                  "award_points", "available_seasons", "championship_qualifying", "qualifying_matrix"),
        careers: ("career_totals", "career_milestones", "career_bests", "best_championship", "driver_team_history",
                  "driver_profile", "team_profile"),
        indices: ("exclude_entries", "teammate_pairs", "team_qualifying_index", "team_race_index",
                  "teammate_qualifying_index", "driver_race_index", "driver_season_summary"),
        timing: ("normalize_timings", "timing_sheet", "qualifying_best_time", "wet_sessions", "enrich_laps",
                 "race_totals", "dedupe_entries", "rank_grid", "grid_summary", "classify_race", "gap_to_leader",
                 "pace_estimate", "pit_stops", "lap_chart", "tyre_wear"),
        championship: ("refresh_standings", "backtest_race_forecast", "weekend_update"),
        feed: ("load_tables", "read_session_feed", "high_water_marks", "pending_sessions", "ingest_race_results",
               "ingest_qualifying_results", "feed_validation", "dedupe_result_tables", "export_report", "run_sql",
               "describe_tables", "table_samples", "table_stats", "apply_corrections", "live_results_sync", "read_only_sql",
               "repair_feed_names"),
        modelling: ("qualifying_features", "race_features", "training_set", "encode_categories", "impute_means",
                    "lap_model_features", "split_dataset", "standardize", "regression_metrics",
                    "blend_predictions", "fit_qualifying_ensemble", "fit_qualifying_single", "fit_lap_ensemble", "predict_lap_times",
                    "feature_importance", "predict_qualifying", "predict_race", "championship_odds"),
    }
    return {name: getattr(module, name) for module, names in groups.items() for name in names}


JOBS = _jobs()
