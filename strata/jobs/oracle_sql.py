"""Reference SQL per job name, for comparing each Spark job with DuckDB."""

from . import markets_sql as M
from . import issues_sql as I
from . import telemetry_sql as T
from . import text_sql as X

ORACLES = {
    "wide_to_long": M.HOME_PANEL_LONG_SQL,
    "panel_ingest": M.BOTH_PANELS_LONG_SQL,
    "panel_left_join": M.JOINED_PANEL_SQL,
    "rolling_mean": M.MOVING_AVERAGES_SQL,
    "pct_change_mom": M.MONTHLY_CHANGE_SQL,
    "pct_change_yoy": M.YEARLY_CHANGE_SQL,
    "series_diff": M.ACCELERATION_SQL,
    "ma_crossover": M.CROSSOVER_FLAGS_SQL,
    "ma_stack_signal": M.STACK_SIGNAL_SQL,
    "recovery_signal": M.RECOVERY_SIGNAL_SQL,
    "early_pickup_signal": M.PICKUP_SIGNAL_SQL,
    "gross_rent_yield": M.RENT_YIELD_SQL,
    "momentum_features": M.MOMENTUM_FEATURES_SQL,
    "rent_features": M.RENT_FEATURES_SQL,
    "latest_snapshot": M.LATEST_SNAPSHOT_SQL,
    "pct_rank": M.SNAPSHOT_RANKS_SQL,
    "momentum_score": M.MOMENTUM_SCORE_SQL,
    "investment_score": M.INVESTMENT_SCORE_SQL,
    "pickup_score": M.PICKUP_SCORE_SQL,
    "market_screener": M.MARKET_REPORT_SQL,
    "rank_top_n": M.TOP_MARKETS_SQL,
    "report_csv_export": M.REPORT_CSV_SQL,
    "market_history_backtest": M.HISTORY_BACKTEST_SQL,
    "signal_outcomes": M.SIGNAL_OUTCOMES_SQL,
    "state_market_summary": M.STATE_SUMMARY_SQL,
    "panel_coverage": M.PANEL_COVERAGE_SQL,
    "telemetry_ingest": T.CLEAN_TRACE_SQL,
    "central_gradient": T.GRADIENT_SQL,
    "table_profile": T.TABLE_PROFILE_SQL,
    "geo_centroid": T.CENTROID_SQL,
    "heat_grid": T.HEAT_GRID_SQL,
    "trajectory_path": T.TRAJECTORY_SQL,
    "series_head_tail": T.HEAD_TAIL_SQL,
    "standard_scale": T.STANDARD_SCALE_SQL,
    "goal_progress": T.GOAL_PROGRESS_SQL,
    "cumulative_sum": T.ODOMETER_SQL,
    "trip_summary": T.TRIP_SUMMARY_SQL,
    "vehicle_daily_activity": T.DAILY_ACTIVITY_SQL,
    "late_arrival_report": T.LATE_ARRIVALS_SQL,
    "csv_sink": T.RAW_SAMPLES_SQL,
    "issue_pages_flatten": I.FLATTEN_SQL,
    "issue_union": I.FLATTEN_SQL,
    "project_summary": I.PROJECT_SUMMARY_SQL,
    "project_status_counts": I.PROJECT_STATUS_COUNTS_SQL,
    "project_resolve": I.PROJECT_RESOLVE_SQL,
    "transition_resolve": I.TRANSITION_RESOLVE_SQL,
    "quota_assign": I.QUOTA_SQL,
    "status_apply": I.STATUS_APPLY_SQL,
    "status_randomize_run": I.STATUS_RUN_SQL,
    "status_summary": I.STATUS_SUMMARY_SQL,
    "link_fan_out": I.FAN_OUT_SQL,
    "link_fan_in": I.FAN_IN_SQL,
}
