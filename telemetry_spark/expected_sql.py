"""SQL stating the expected result of the jobs whose result SQL can express.

Each entry is plain SQL over the stored tables registered as views under
their names (``api_requests``, ..., ``staff_directory``). The statements are
written for DuckDB and are used by the tests to check the Spark jobs.
"""

from telemetry_spark.operators import activity, adoption, cost, errors, overview, report, sessions, tools, turns, users
from telemetry_spark.plans import adhoc
from telemetry_spark.models import features
from telemetry_spark.sources import ingest, replays, session_table, staff, telemetry
from telemetry_spark.streaming import ingest as streams

EXPECTED_SQL = {
    "overview_stats": overview.OVERVIEW_STATS_SQL,
    "kpi_cards": overview.KPI_CARDS_SQL,
    "quick_stats": overview.QUICK_STATS_SQL,
    "filtered_overview": overview.FILTERED_OVERVIEW_SQL,
    "filter_options": overview.FILTER_OPTIONS_SQL,
    "daily_trends": cost.DAILY_TRENDS_SQL,
    "token_analysis": cost.TOKEN_ANALYSIS_SQL,
    "avg_daily_cache_hit": cost.AVG_DAILY_CACHE_HIT_SQL,
    "cost_by_model": cost.COST_BY_MODEL_SQL,
    "cost_by_practice": cost.COST_BY_PRACTICE_SQL,
    "cost_by_level": cost.COST_BY_LEVEL_SQL,
    "model_usage_over_time": cost.MODEL_USAGE_OVER_TIME_SQL,
    "model_comparison": cost.MODEL_COMPARISON_SQL,
    "practice_comparison": cost.PRACTICE_COMPARISON_SQL,
    "cache_hit_by_model": cost.CACHE_HIT_BY_MODEL_SQL,
    "cost_trend": cost.COST_TREND_SQL,
    "week_over_week": cost.WEEK_OVER_WEEK_SQL,
    "cost_change_drivers": cost.COST_CHANGE_DRIVERS_SQL,
    "usage_cube": cost.USAGE_CUBE_SQL,
    "recent_daily_cost": cost.RECENT_DAILY_COST_SQL,
    "tool_usage": tools.TOOL_USAGE_SQL,
    "tool_performance": tools.TOOL_PERFORMANCE_SQL,
    "tool_decisions_summary": tools.TOOL_DECISIONS_SUMMARY_SQL,
    "decision_source_totals": tools.DECISION_SOURCE_TOTALS_SQL,
    "top_tool_decisions": tools.TOP_TOOL_DECISIONS_SQL,
    "tool_chains": tools.TOOL_CHAINS_SQL,
    "top_tools_by_usage": tools.TOP_TOOLS_BY_USAGE_SQL,
    "top_tools_by_reliability": tools.TOP_TOOLS_BY_RELIABILITY_SQL,
    "decision_automation_share": tools.DECISION_AUTOMATION_SHARE_SQL,
    "error_breakdown": errors.ERROR_BREAKDOWN_SQL,
    "error_analysis": errors.ERROR_ANALYSIS_SQL,
    "error_kpis": errors.ERROR_KPIS_SQL,
    "errors_by_type": errors.ERRORS_BY_TYPE_SQL,
    "errors_by_category": errors.ERRORS_BY_CATEGORY_SQL,
    "errors_by_status": errors.ERRORS_BY_STATUS_SQL,
    "errors_by_model_category": errors.ERRORS_BY_MODEL_CATEGORY_SQL,
    "error_rate_by_model": errors.ERROR_RATE_BY_MODEL_SQL,
    "user_rankings": users.USER_RANKINGS_SQL,
    "user_performance": users.USER_PERFORMANCE_SQL,
    "top_users_by_cost": users.TOP_USERS_BY_COST_SQL,
    "top_users_by_efficiency": users.TOP_USERS_BY_EFFICIENCY_SQL,
    "sessions_per_user_histogram": users.SESSIONS_PER_USER_HISTOGRAM_SQL,
    "session_summary": sessions.SESSION_SUMMARY_SQL,
    "session_stats": sessions.SESSION_STATS_SQL,
    "session_analysis": sessions.SESSION_ANALYSIS_SQL,
    "avg_session_cost_by_level": sessions.AVG_SESSION_COST_BY_LEVEL_SQL,
    "avg_session_cost_by_practice": sessions.AVG_SESSION_COST_BY_PRACTICE_SQL,
    "hourly_activity": activity.HOURLY_ACTIVITY_SQL,
    "activity_heatmap": activity.ACTIVITY_HEATMAP_SQL,
    "error_rate_trend": errors.ERROR_RATE_TREND_SQL,
    "cost_by_terminal_type": cost.COST_BY_TERMINAL_TYPE_SQL,
    "scope_version_adoption": activity.SCOPE_VERSION_ADOPTION_SQL,
    "session_duration_histogram": sessions.SESSION_DURATION_HISTOGRAM_SQL,
    "concurrent_sessions": sessions.CONCURRENT_SESSIONS_SQL,
    "retry_distribution": errors.RETRY_DISTRIBUTION_SQL,
    "retries_by_model": errors.RETRIES_BY_MODEL_SQL,
    "error_incidents": errors.ERROR_INCIDENTS_SQL,
    "user_retention": adoption.USER_RETENTION_SQL,
    "unmatched_usage": adoption.UNMATCHED_USAGE_SQL,
    "prompt_turns": turns.PROMPT_TURNS_SQL,
    "replay_cleanup": replays.REPLAY_CLEANUP_SQL,
    "decoded_events": telemetry.DECODED_EVENTS_SQL,
    "ingest_counts": telemetry.INGEST_COUNTS_SQL,
    "ingest_rejects": telemetry.INGEST_REJECTS_SQL,
    "reject_summary": telemetry.REJECT_SUMMARY_SQL,
    "drop_partition_impact": telemetry.DROP_PARTITION_IMPACT_SQL,
    "api_requests_load": telemetry.API_REQUESTS_LOAD_SQL,
    "tool_decisions_load": telemetry.TOOL_DECISIONS_LOAD_SQL,
    "tool_results_load": telemetry.TOOL_RESULTS_LOAD_SQL,
    "user_prompts_load": telemetry.USER_PROMPTS_LOAD_SQL,
    "api_errors_load": telemetry.API_ERRORS_LOAD_SQL,
    "telemetry_ingest": ingest.TELEMETRY_INGEST_SQL,
    "incremental_ingest": ingest.INCREMENTAL_INGEST_SQL,
    "session_table_update": session_table.SESSION_TABLE_UPDATE_SQL,
    "stream_ingest": telemetry.DECODED_EVENTS_SQL,
    "stream_daily_cost_by_model": streams.STREAM_DAILY_COST_BY_MODEL_SQL,
    "stream_session_activity": streams.STREAM_SESSION_ACTIVITY_SQL,
    "summary_report": report.SUMMARY_REPORT_SQL,
    "adhoc_sql": adhoc.EXAMPLE_QUESTION_SQL,
    "employee_key_check": staff.EMPLOYEE_KEY_CHECK_SQL,
    "staff_directory_load": staff.STAFF_DIRECTORY_LOAD_SQL,
    "load_reconciliation": ingest.LOAD_RECONCILIATION_SQL,
    "session_features": features.SESSION_FEATURES_SQL,
    "standardize_features": features.STANDARDIZE_FEATURES_SQL,
}

# Jobs whose result has no defined row order; compare them as sets of rows.
UNORDERED = {
    "usage_cube",
    "cost_change_drivers",
    "prompt_turns",
    "replay_cleanup",
    "session_features",
    "standardize_features",
    "session_summary",
    "session_table_update",
    "staff_directory_load",
    "decoded_events",
    "api_requests_load",
    "tool_decisions_load",
    "tool_results_load",
    "user_prompts_load",
    "api_errors_load",
    "stream_ingest",
    "stream_session_activity",
    "ingest_rejects",
}
