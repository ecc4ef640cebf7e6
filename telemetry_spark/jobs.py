"""Runnable jobs: each takes a Spark session and the folder of a telemetry store.

Jobs whose metric honours filters also take an optional ``Filters``; each
applies only the filters in its metric's scope (see ``functions.filters``).

A store folder holds ``api_requests``, ``tool_decisions``, ``tool_results``,
``user_prompts``, ``api_errors``, ``staff_directory`` and ``telemetry_lines``
as ``<name>.parquet``. Every job returns a DataFrame; jobs that write tables
write them below the session's shared checkpoint folder and return what they
wrote. The operators behind the jobs take DataFrames and can be composed
directly; these functions only bind them to a store.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from telemetry_spark.functions.filters import Filters
from telemetry_spark.models import classifier, forecast, isolation_forest, kmeans, pca, pipeline, stored
from telemetry_spark.models import features as features_mod
from telemetry_spark.operators import activity, adoption, approx, cost, errors, overview, report, sessions, tools, turns, users
from telemetry_spark.plans import adhoc
from telemetry_spark.schemas import INGEST_REJECTS
from telemetry_spark.session import shared_path, use_utc
from telemetry_spark.sources import ingest, replays, session_table, staff, telemetry
from telemetry_spark.sources.versions import current_version, input_state
from telemetry_spark.streaming import ingest as streams
from telemetry_spark.tables import Tables, load_tables, read_table, table_path

def overview_stats(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Headline totals over requests and the four other event tables."""
    return overview.overview_stats(load_tables(spark, folder), filters)


def kpi_cards(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Overview plus cache hit ratio, token efficiency, tokens per request and error rate in percent."""
    return overview.kpi_cards(load_tables(spark, folder), filters)


def quick_stats(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Ten KPI values in long form ``(position, metric, value)``."""
    return overview.quick_stats(load_tables(spark, folder), filters)


def filtered_overview(
    spark: SparkSession,
    folder: str,
    practice: str = overview.REPORT_PRACTICE,
    date_from: str = overview.REPORT_DATE_FROM,
    date_to: str = overview.REPORT_DATE_TO,
) -> DataFrame:
    """Overview for one practice and an inclusive date range."""
    return overview.filtered_overview(load_tables(spark, folder), practice, date_from, date_to)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Values offered for each filter, as ``(field, value)`` rows."""
    return overview.filter_options(load_tables(spark, folder))


def daily_trends(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Daily request cost, count and token sums; days without requests are absent."""
    return cost.daily_trends(load_tables(spark, folder), filters)


def token_analysis(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Daily trends plus the day's cache hit ratio and output-to-input efficiency."""
    return cost.token_analysis(load_tables(spark, folder), filters)


def avg_daily_cache_hit(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Unweighted mean of the daily cache hit ratios (one weight per day)."""
    return cost.avg_daily_cache_hit(load_tables(spark, folder), filters)


def cost_by_model(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Cost, requests, mean cost and share of total cost per model, costliest first."""
    return cost.cost_by_model(load_tables(spark, folder), filters)


def cost_by_practice(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Which team spent the most: cost, active users, requests, cost per request and share."""
    return cost.cost_by_practice(load_tables(spark, folder), filters)


def cost_by_level(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Cost, active users, cost per user, requests and share per seniority level."""
    return cost.cost_by_level(load_tables(spark, folder), filters)


def model_usage_over_time(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Requests and cost per UTC date and model."""
    return cost.model_usage_over_time(load_tables(spark, folder), filters)


def model_comparison(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Per-model cost figures plus mean requests over the days the model was used."""
    return cost.model_comparison(load_tables(spark, folder), filters)


def practice_comparison(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Cost and request count per practice in long form, for a grouped bar chart."""
    return cost.practice_comparison(load_tables(spark, folder), filters)


def cache_hit_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cache hit ratio per model."""
    return cost.cache_hit_by_model(load_tables(spark, folder))


def cost_trend(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Daily trends with 7-row trailing means and the running cost."""
    return cost.cost_trend(load_tables(spark, folder), filters)


def week_over_week(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """The last 7 active days against the 7 before; all zero with fewer than 14 days."""
    return cost.week_over_week(load_tables(spark, folder), filters)


def cost_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why cost changed since the week before, per practice: users, requests each, or cost per request."""
    return cost.cost_change_drivers(load_tables(spark, folder))


def cost_by_terminal_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cost, requests, active users and sessions per terminal type, costliest first."""
    return cost.cost_by_terminal_type(load_tables(spark, folder))


def recent_daily_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trends for the ``days`` calendar days ending at the latest request date."""
    return cost.recent_daily_cost(load_tables(spark, folder))


def tool_usage(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Uses, mean duration, successes, failures and success rate per tool."""
    return tools.tool_usage(load_tables(spark, folder), filters)


def tool_performance(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Tool usage with usage share, a reliability score and a reliability rank."""
    return tools.tool_performance(load_tables(spark, folder), filters)


def tool_decisions_summary(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Permission decisions per (tool, decision, source), most frequent first."""
    return tools.tool_decisions_summary(load_tables(spark, folder), filters)


def decision_source_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions per decision source."""
    return tools.decision_source_totals(load_tables(spark, folder))


def top_tool_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The decision breakdown of the ``k`` tools with the most decisions."""
    return tools.top_tool_decisions(load_tables(spark, folder))


def tool_chains(spark: SparkSession, folder: str, min_support: float = 0.05) -> DataFrame:
    """Tools that many sessions use one after another in the same order."""
    return tools.tool_chains(load_tables(spark, folder), min_support)


def top_tools_by_usage(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` most used tools."""
    return tools.top_tools_by_usage(load_tables(spark, folder))


def top_tools_by_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """The tools ranked 1..k by reliability."""
    return tools.top_tools_by_reliability(load_tables(spark, folder))


def decision_automation_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of decisions made by configuration (``automatic``) versus by a person."""
    return tools.decision_automation_share(load_tables(spark, folder))


def error_breakdown(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Errors per (message, status code, model) with mean duration and mean attempt."""
    return errors.error_breakdown(load_tables(spark, folder), filters)


def error_analysis(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Error breakdown plus a category from the status code and a severity from mean attempts."""
    return errors.error_analysis(load_tables(spark, folder), filters)


def error_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Error count, error rate, distinct messages and the unweighted mean of group attempts."""
    return errors.error_kpis(load_tables(spark, folder))


def errors_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per message, with the message cut to ``width`` characters plus ``...``."""
    return errors.errors_by_type(load_tables(spark, folder))


def errors_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per category (client, server, timeout, other)."""
    return errors.errors_by_category(load_tables(spark, folder))


def errors_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per status code text."""
    return errors.errors_by_status(load_tables(spark, folder))


def errors_by_model_category(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per model and category."""
    return errors.errors_by_model_category(load_tables(spark, folder))


def error_rate_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per request for each model that has requests."""
    return errors.error_rate_by_model(load_tables(spark, folder))


def error_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily requests, errors and errors per request, for every date with a request or an error."""
    return errors.error_rate_trend(load_tables(spark, folder))


def retry_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per retry attempt number, with each attempt's share of all errors."""
    return errors.retry_distribution(load_tables(spark, folder))


def retries_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per day, model and status code, with their mean and largest retry attempt."""
    return errors.retries_by_model(load_tables(spark, folder))


def error_incidents(spark: SparkSession, folder: str, min_errors: int = 3, factor: float = 3) -> DataFrame:
    """Spells in which a model failed far more often than usual, with the people affected."""
    return errors.error_incidents(load_tables(spark, folder), min_errors, factor)


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active users of each weekly cohort in each later week."""
    return adoption.user_retention(load_tables(spark, folder))


def unmatched_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage and cost of users that the directory lacks, with the email probably meant."""
    return adoption.unmatched_usage(load_tables(spark, folder))


def user_rankings(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Per-user cost, sessions, requests and tokens with directory attributes, costliest first."""
    return users.user_rankings(load_tables(spark, folder), filters)


def user_performance(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """User rankings plus output tokens per dollar and tokens per session."""
    return users.user_performance(load_tables(spark, folder), filters)


def top_users_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` costliest users."""
    return users.top_users_by_cost(load_tables(spark, folder))


def top_users_by_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` users with the most output tokens per dollar."""
    return users.top_users_by_efficiency(load_tables(spark, folder))


def sessions_per_user_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many users have how many sessions, in equal-width bins."""
    return users.sessions_per_user_histogram(load_tables(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session of directory users: who, team, start, end, calls, cost and tokens."""
    return sessions.session_summary(load_tables(spark, folder))


def session_stats(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Session summary plus duration, prompt count and tool counts, newest first."""
    return sessions.session_stats(load_tables(spark, folder), filters)


def session_analysis(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Session stats plus cost per minute, tools per prompt and tool success rate."""
    return sessions.session_analysis(load_tables(spark, folder), filters)


def session_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many sessions last how long: equal-width bins of ``duration_minutes``, empty bins included."""
    return sessions.session_duration_histogram(load_tables(spark, folder))


def concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """How many sessions run at the same time, per organisation and date."""
    return sessions.concurrent_sessions(load_tables(spark, folder))


def avg_session_cost_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Mean session cost per seniority level."""
    return sessions.avg_session_cost_by_level(load_tables(spark, folder))


def avg_session_cost_by_practice(spark: SparkSession, folder: str, practices: list[str] | None = None) -> DataFrame:
    """Mean session cost for each chosen practice (all practices by default)."""
    return sessions.avg_session_cost_by_practice(load_tables(spark, folder), practices)


def prompt_turns(spark: SparkSession, folder: str) -> DataFrame:
    """What each prompt set off until its session's next prompt."""
    return turns.prompt_turns(load_tables(spark, folder))


def hourly_activity(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Requests per UTC weekday (0 = Sunday) and hour; only cells with requests."""
    return activity.hourly_activity(load_tables(spark, folder), filters)


def activity_heatmap(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """Weekday by hour matrix of request counts, Monday first; empty cells are 0."""
    return activity.activity_heatmap(load_tables(spark, folder), filters)


def scope_version_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct users per client version and UTC date, to follow upgrades."""
    return activity.scope_version_adoption(load_tables(spark, folder))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per event date across all five fact tables."""
    return approx.approx_daily_active_users(load_tables(spark, folder))


def approx_tool_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile tool duration per tool."""
    return approx.approx_tool_duration_quantiles(load_tables(spark, folder))


def tool_latency_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Uses, mean duration and approximate 90th percentile duration per tool and UTC date."""
    return approx.tool_latency_by_day(load_tables(spark, folder))


def approx_distinct_sessions_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct sessions and users per model, with exact request counts."""
    return approx.approx_distinct_sessions_by_model(load_tables(spark, folder))


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs, cost by model, cost by practice and the ten most used tools."""
    return report.summary_report(load_tables(spark, folder))


def adhoc_sql(spark: SparkSession, folder: str, sql: str = adhoc.EXAMPLE_QUESTION) -> DataFrame:
    """Runs a read-only query over the store's views (an example question by default)."""
    return adhoc.adhoc_sql(spark, load_tables(spark, folder), sql)


# Raw inputs: the staff directory and the log lines.


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "telemetry_lines")


# Version of the layout of written outputs; a new layout gets new folders, so
# checkpoints and manifests written by an older layout are never resumed.
OUTPUT_LAYOUT = 5


def _store_slug(folder: str) -> str:
    """A stable folder name for outputs derived from the store in ``folder``."""
    name = folder.rstrip("/").rsplit("/", 1)[-1] or "store"
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    return f"{name}-{digest}-v{OUTPUT_LAYOUT}"


def staff_directory_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validated employees; fails on a repeated email and logs the skipped row count."""
    load = staff.load_staff_directory(read_table(spark, folder, "staff_directory"))
    return load.employees


def employee_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Emails on two or more complete rows (exact text), with their number of rows."""
    return staff.employee_key_check(read_table(spark, folder, "staff_directory"))


def decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per accepted event: ids, type and the common columns."""
    return telemetry.decoded_events(telemetry.decode(_lines(spark, folder)))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed batches, accepted events per type (0 when none) and rejected items."""
    return telemetry.ingest_counts(telemetry.decode(_lines(spark, folder)))


def drop_partition_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events per (event date, batch date), with how many days late they arrived."""
    return telemetry.drop_partition_impact(telemetry.decode(_lines(spark, folder)))


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the reject quarantine of the raw lines as a table and returns it."""
    path = table_path(shared_path(spark, "quarantine", _store_slug(folder)), "ingest_rejects")
    telemetry.ingest_rejects(telemetry.decode(_lines(spark, folder))).write.mode("overwrite").parquet(path)
    return spark.read.schema(INGEST_REJECTS).parquet(path)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines and events per file and kind of fault, to see which sender breaks the format."""
    return telemetry.reject_summary(telemetry.decode(_lines(spark, folder)))


def _load_fact(spark: SparkSession, folder: str, table: str) -> DataFrame:
    path = table_path(shared_path(spark, "fact-loads", _store_slug(folder)), table)
    ingest.write_fact(telemetry.fact_rows(telemetry.decode(_lines(spark, folder)), table), path)
    return ingest.read_fact(spark, path, table)


def api_requests_load(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes the raw lines into the ``api_requests`` fact table, written partitioned by event date."""
    return _load_fact(spark, folder, "api_requests")


def tool_decisions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes the raw lines into the ``tool_decisions`` fact table, written partitioned by event date."""
    return _load_fact(spark, folder, "tool_decisions")


def tool_results_load(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes the raw lines into the ``tool_results`` fact table, written partitioned by event date."""
    return _load_fact(spark, folder, "tool_results")


def user_prompts_load(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes the raw lines into the ``user_prompts`` fact table, written partitioned by event date."""
    return _load_fact(spark, folder, "user_prompts")


def api_errors_load(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes the raw lines into the ``api_errors`` fact table, written partitioned by event date."""
    return _load_fact(spark, folder, "api_errors")


def telemetry_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Whole load of the raw inputs into a store below the shared folder; returns its reconciliation."""
    out = shared_path(spark, "telemetry-store", _store_slug(folder))
    return ingest.telemetry_ingest(read_table(spark, folder, "staff_directory"), _lines(spark, folder), out)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per table, their total over the facts, and sessions with their cost."""
    return ingest.load_reconciliation(load_tables(spark, folder))


def replay_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the fact tables without redelivered events; returns what the repeats had added."""
    return replays.replay_cleanup(load_tables(spark, folder), shared_path(spark, "cleaned-store", _store_slug(folder)))


def usage_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Writes ready totals for every combination of month, practice, level, location and model; returns them."""
    path = table_path(shared_path(spark, "usage-cube", _store_slug(folder)), "usage_cube")
    totals = cost.usage_cube(load_tables(spark, folder))
    totals.write.mode("overwrite").parquet(path)
    return spark.read.schema(totals.schema).parquet(path)


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Appends the store's raw drop to its fact history, once per source file."""
    store = shared_path(spark, "incremental-store", _store_slug(folder))
    return ingest.incremental_ingest(load_tables(spark, folder), _lines(spark, folder), store)


def session_table_update(spark: SparkSession, folder: str) -> DataFrame:
    """Folds the store's raw drop into the kept table of sessions, once per source file; returns the whole table."""
    root = shared_path(spark, "session-table", _store_slug(folder))
    made_from = input_state(spark, [table_path(folder, name) for name in session_table.SOURCES])
    return session_table.session_table_update(load_tables(spark, folder), _lines(spark, folder), root, made_from)


# Models over sessions and days.


def _model_inputs(spark: SparkSession, folder: str) -> str:
    """The state of the tables that the session models are fitted on."""
    return input_state(spark, [table_path(folder, name) for name in ("api_requests", "user_prompts", "tool_results", "staff_directory")])


def _session_data(spark: SparkSession, folder: str) -> pipeline.SessionData:
    root = shared_path(spark, "session-features", _store_slug(folder))
    return pipeline.kept_session_data(load_tables(spark, folder), root, _model_inputs(spark, folder))


def session_features(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve features per session, kept in the shared folder for all models until the store changes."""
    return _session_data(spark, folder).features


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """``session_id`` and the z-score of each feature (population deviation)."""
    return _session_data(spark, folder).z


def _scored(spark: SparkSession, folder: str, contamination: float = 0.05):
    data = _session_data(spark, folder)
    return data, isolation_forest.anomaly_scores(data.z, contamination)


def anomaly_scores(spark: SparkSession, folder: str, contamination: float = 0.05) -> DataFrame:
    """Isolation-forest anomaly score, label and flag for every session."""
    return _scored(spark, folder, contamination)[1]


def anomaly_summary(spark: SparkSession, folder: str, contamination: float = 0.05) -> DataFrame:
    """Sessions scored, sessions flagged, their ratio and the contamination used."""
    return isolation_forest.anomaly_summary(_scored(spark, folder, contamination)[1], contamination)


def top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` flagged sessions with the lowest scores, most anomalous first, with their features."""
    data, scores = _scored(spark, folder)
    return isolation_forest.top_anomalies(scores, data.features)


def anomalies_by_practice(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged sessions per practice, with the practice's session count, most flagged first."""
    data, scores = _scored(spark, folder)
    return isolation_forest.anomalies_by_practice(scores, data.features)


def anomaly_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per equal-width score bin and status (``Anomaly`` or ``Normal``), empty cells included."""
    return isolation_forest.anomaly_score_histogram(_scored(spark, folder)[1])


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """``session_id``, ``pc1``, ``pc2``, ``practice`` and ``total_cost`` per session."""
    data = _session_data(spark, folder)
    return pca.pca_projection(data.scaled, features_mod.Z_FEATURES)


def _classifier(spark: SparkSession, folder: str):
    data = _session_data(spark, folder)
    return data, classifier.fit_classifier(data.features)


def practice_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """``session_id``, true ``practice`` and ``predicted_practice`` for every session."""
    data, clf = _classifier(spark, folder)
    return classifier.predictions(clf, data.features)


def classifier_cv_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each of ``folds`` folds; each fold holds its share of every practice."""
    return classifier.cv_scores(_session_data(spark, folder).features)


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """``(feature, importance)`` for all twelve features, most important first."""
    return classifier.feature_importances(spark, _classifier(spark, folder)[1])


def tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted tree as readable if-then lines, with feature and practice names."""
    return classifier.tree_rules(spark, _classifier(spark, folder)[1])


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per practice, plus accuracy, macro and weighted means."""
    data, clf = _classifier(spark, folder)
    return classifier.classification_report(classifier.predictions(clf, data.features))


def _clusters(spark: SparkSession, folder: str, n_clusters: int = 4):
    data = _session_data(spark, folder)
    return data, kmeans.session_clusters(data.z, n_clusters)


def session_clusters(spark: SparkSession, folder: str, n_clusters: int = 4) -> DataFrame:
    """K-means cluster of every session (best of ten starts)."""
    return _clusters(spark, folder, n_clusters)[1]


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per cluster and the inertia around the clusters' mean vectors."""
    data, clusters = _clusters(spark, folder)
    return kmeans.cluster_sizes(clusters, data.z)


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each unscaled feature per cluster, rounded half to even to 2 places."""
    data, clusters = _clusters(spark, folder)
    return kmeans.cluster_profiles(clusters, data.features)


def cluster_practice_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per (cluster, practice), including empty combinations as 0."""
    data, clusters = _clusters(spark, folder)
    return kmeans.cluster_practice_crosstab(clusters, data.features)


def cluster_profiles_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Each rounded cluster mean rescaled to [0, 1) across clusters, per feature."""
    data, clusters = _clusters(spark, folder)
    return kmeans.cluster_profiles_normalized(kmeans.cluster_profiles(clusters, data.features))


def cost_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cost with its day number and the least-squares fitted value."""
    return forecast.cost_trend_fit(load_tables(spark, folder))


def cost_forecast(spark: SparkSession, folder: str, days_ahead: int = 30) -> DataFrame:
    """Predicted cost for each of the next ``days_ahead`` calendar days; not clamped at 0."""
    return forecast.cost_forecast(load_tables(spark, folder), days_ahead)


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit quality, slope, mean daily cost, total forecast and trend direction (one row)."""
    return forecast.forecast_summary(load_tables(spark, folder))


def ml_run_all(
    spark: SparkSession, folder: str, contamination: float = 0.05, max_depth: int = 5, n_clusters: int = 4, days_ahead: int = 30
) -> DataFrame:
    """Runs anomaly detection, practice classification, clustering and the cost forecast."""
    return pipeline.ml_run_all(load_tables(spark, folder), _session_data(spark, folder), contamination, max_depth, n_clusters, days_ahead)


def _models_root(spark: SparkSession, folder: str) -> str:
    return shared_path(spark, "session-models", _store_slug(folder))


def model_refresh(
    spark: SparkSession, folder: str, contamination: float = 0.05, max_depth: int = 5, n_clusters: int = 4, days_ahead: int = 30
) -> DataFrame:
    """Fits all models on the stored history and keeps them with their full results; returns every session's results."""
    values = (contamination, max_depth, n_clusters, days_ahead)
    made_from = f"{_model_inputs(spark, folder)}:{values}"
    version = stored.refresh(load_tables(spark, folder), _session_data(spark, folder), _models_root(spark, folder), made_from, *values)
    return spark.read.schema(stored.SCORED_SCHEMA).parquet(table_path(version, "scored_sessions"))


def score_new_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Results of the stored models for sessions that are only in the raw drop.

    The models are those last fitted with default parameters on the stored
    tables as they are; only a store that has none yet gets them fitted first.
    """
    made_from = f"{_model_inputs(spark, folder)}:{(0.05, 5, 4, 30)}"
    version = current_version(spark, _models_root(spark, folder), made_from)
    if version is None:
        model_refresh(spark, folder)
        version = current_version(spark, _models_root(spark, folder), made_from)
    stored_tables = load_tables(spark, folder)
    events = features_mod.keep(telemetry.accepted(telemetry.decode(_lines(spark, folder))))
    drop = {name: telemetry.fact_rows(events, name) for name in ("api_requests", "user_prompts", "tool_results")}
    features = features_mod.keep(features_mod.session_features(Tables(**drop, staff_directory=stored_tables.staff_directory)))
    return stored.load(spark, version).score(stored.new_sessions(features, stored_tables.api_requests))


# Streams over the raw lines; state and progress live in checkpoints below the shared folder.


def _stream_dirs(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    base = shared_path(spark, "streams", _store_slug(folder), name)
    return f"{base}/output", f"{base}/checkpoint"


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the raw lines into the fact tables; returns the decoded events written so far."""
    out, ckpt = _stream_dirs(spark, folder, "ingest")
    streams.stream_ingest(streams.read_lines_stream(spark, folder), out, ckpt)
    return streams.read_stream_table(spark, out, "decoded_events", telemetry.DECODED_EVENT_COLUMNS)


def stream_daily_cost_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the daily cost aggregate over the available input and returns its current state."""
    out, ckpt = _stream_dirs(spark, folder, "daily-cost-by-model")
    return streams.stream_daily_cost_by_model(streams.read_lines_stream(spark, folder), out, ckpt)


def stream_session_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the per-session aggregate over the available input and returns its current state."""
    out, ckpt = _stream_dirs(spark, folder, "session-activity")
    return streams.stream_session_activity(streams.read_lines_stream(spark, folder), out, ckpt)
