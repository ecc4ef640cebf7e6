"""API error metrics: breakdowns by message, status, model and category."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.functions.exprs import error_category, ratio, severity, share_pct
from telemetry_spark.functions.filters import SCOPES, Filters, restrict
from telemetry_spark.operators.overview import fold_rows
from telemetry_spark.tables import Tables


def error_breakdown(t: Tables, f: Filters | None = None) -> DataFrame:
    """Errors per (message, status code, model) with mean duration and mean attempt."""
    e = restrict(t.api_errors, f, SCOPES["error_breakdown"], t.employees)
    return (
        e.groupBy("error", "status_code", "model")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.avg("attempt").alias("avg_retry_attempts"),
        )
        .orderBy(F.desc("count"), "error", "status_code", "model")
    )


def error_analysis(t: Tables, f: Filters | None = None) -> DataFrame:
    """Error breakdown plus a category from the status code and a severity from mean attempts."""
    return error_breakdown(t, f).select(
        "*",
        error_category("status_code").alias("error_category"),
        severity("avg_retry_attempts").alias("severity"),
    )


def error_kpis(t: Tables) -> DataFrame:
    """Error count, error rate, distinct messages and the unweighted mean of group attempts."""
    errors = t.api_errors.agg(
        F.count(F.lit(1)).alias("total_api_errors"), F.count_distinct("error").alias("distinct_errors")
    )
    requests = t.api_requests.agg(F.count(F.lit(1)).alias("_requests"))
    groups = (
        t.api_errors.groupBy("error", "status_code", "model")
        .agg(F.avg("attempt").alias("_a"))
        .agg(F.avg("_a").alias("avg_retry_attempts"))
    )
    row = fold_rows([errors, requests, groups])
    rate = ratio("total_api_errors", "_requests")
    return row.select(
        F.col("total_api_errors").cast("long"),
        rate.alias("error_rate"),
        (F.lit(100.0) * rate).alias("error_rate_pct"),
        F.col("distinct_errors").cast("long"),
        "avg_retry_attempts",
    )


def errors_by_type(t: Tables, width: int = 50) -> DataFrame:
    """Errors per message, with the message cut to ``width`` characters plus ``...``."""
    short = F.when(F.char_length("error") > width, F.concat(F.substring("error", 1, width), F.lit("..."))).otherwise(
        F.col("error")
    )
    return (
        t.api_errors.groupBy("error")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("error", short.alias("error_short"), "count")
        .orderBy(F.desc("count"), "error")
    )


def errors_by_category(t: Tables) -> DataFrame:
    """Errors per category (client, server, timeout, other)."""
    return (
        t.api_errors.groupBy(error_category("status_code").alias("error_category"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "error_category")
    )


def errors_by_status(t: Tables) -> DataFrame:
    """Errors per status code text."""
    return (
        t.api_errors.groupBy("status_code")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "status_code")
    )


def errors_by_model_category(t: Tables) -> DataFrame:
    """Errors per model and category."""
    return (
        t.api_errors.groupBy("model", error_category("status_code").alias("error_category"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("model", "error_category")
    )


def error_rate_by_model(t: Tables) -> DataFrame:
    """Errors per request for each model that has requests."""
    req = t.api_requests.groupBy("model").agg(F.count(F.lit(1)).alias("request_count"))
    err = t.api_errors.groupBy("model").agg(F.count(F.lit(1)).alias("error_count"))
    return (
        req.join(err, "model", "left")
        .select(
            "model",
            "request_count",
            F.coalesce("error_count", F.lit(0)).cast("long").alias("error_count"),
        )
        .withColumn("error_rate", F.col("error_count") / F.col("request_count"))
        .orderBy(F.desc("error_rate"), "model")
    )


def error_rate_trend(t: Tables) -> DataFrame:
    """Daily requests, errors and errors per request, for every date with a request or an error.

    Both tables are reduced to one row per day before the (day-bounded) outer join.
    """
    req = t.api_requests.groupBy(F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("request_count"))
    err = t.api_errors.groupBy(F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("error_count"))
    j = req.join(err, "date", "full_outer")
    return j.select(
        "date",
        F.coalesce("request_count", F.lit(0)).cast("long").alias("request_count"),
        F.coalesce("error_count", F.lit(0)).cast("long").alias("error_count"),
    ).withColumn("error_rate", ratio("error_count", "request_count")).orderBy("date")


def retry_distribution(t: Tables) -> DataFrame:
    """Errors per retry attempt number, with each attempt's share of all errors."""
    g = t.api_errors.groupBy("attempt").agg(F.count(F.lit(1)).alias("error_count"))
    return g.withColumn("share_pct", share_pct("error_count", F.sum("error_count").over(Window.partitionBy()))).orderBy(
        "attempt"
    )


def error_incidents(t: Tables, min_errors: int = 3, factor: float = 3) -> DataFrame:
    """Spells in which a model failed far more often than it usually does, with the people affected.

    A UTC hour is bad if it has ``min_errors`` errors or more and ``factor`` times the
    model's usual errors per request or more (or no request at all). Bad hours in a
    row are one incident. Redelivered events count once.

    Both tables are reduced to hours before any window, so what a task sorts is
    bounded by the hours of the history.
    """
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    errors = t.api_errors.select("event_id", "model", hour, "user_email", "status_code").distinct()
    requests = t.api_requests.select("event_id", "model", hour).distinct()
    one, zero = F.lit(1), F.lit(0)
    hours = errors.select("model", "hour", one.alias("error"), zero.alias("request")).unionByName(
        requests.select("model", "hour", zero.alias("error"), one.alias("request"))
    ).groupBy("model", "hour").agg(F.sum("error").alias("error_count"), F.sum("request").alias("request_count"))

    def exact(count) -> F.Column:  # products of counts can exceed a long
        return count.cast("decimal(18,0)")

    model = Window.partitionBy("model")
    usual_errors, usual_requests = F.sum("error_count").over(model), F.sum("request_count").over(model)
    often = exact(F.col("error_count")) * exact(usual_requests) >= exact(F.col("request_count")) * exact(usual_errors) * F.lit(Decimal(str(factor)))
    bad = hours.withColumn("often", often).where(F.col("often") & (F.col("error_count") >= min_errors))
    in_order = model.orderBy("hour")
    spell = F.unix_seconds("hour") / 3600 - F.row_number().over(in_order)
    bad = bad.withColumn("spell", spell).withColumn("started_at", F.min("hour").over(Window.partitionBy("model", "spell")))
    people = errors.join(bad.select("model", "hour", "started_at"), ["model", "hour"]).groupBy("model", "started_at").agg(
        F.count_distinct("user_email").alias("affected_users"), F.mode("status_code", True).alias("main_status_code")
    )
    return (
        bad.groupBy("model", "started_at")
        .agg(
            (F.max("hour") + F.expr("interval 1 hour")).alias("ended_at"),
            F.sum("error_count").alias("error_count"),
            F.sum("request_count").alias("request_count"),
        )
        .join(people, ["model", "started_at"])
        .orderBy("started_at", "model")
    )


def retries_by_model(t: Tables) -> DataFrame:
    """Errors per day, model and status code, with their mean and largest retry attempt."""
    return (
        t.api_errors.groupBy(F.col("event_date").alias("date"), "model", "status_code")
        .agg(
            F.count(F.lit(1)).alias("error_count"),
            F.avg("attempt").alias("avg_retry_attempts"),
            F.max("attempt").alias("max_retry_attempts"),
        )
        .orderBy("date", "model", "status_code")
    )


RETRIES_BY_MODEL_SQL = """
SELECT event_date AS date, model, status_code, COUNT(*) AS error_count, AVG(attempt) AS avg_retry_attempts,
       MAX(attempt) AS max_retry_attempts
FROM api_errors GROUP BY ALL ORDER BY date, model, status_code
"""

_CATEGORY_SQL = """CASE WHEN starts_with(status_code, '4') THEN 'Client Error'
  WHEN starts_with(status_code, '5') THEN 'Server Error'
  WHEN status_code = 'timeout' THEN 'Timeout' ELSE 'Other' END"""

_BREAKDOWN_SQL = """
SELECT error, status_code, model, COUNT(*) AS count, AVG(duration_ms) AS avg_duration_ms,
       AVG(attempt) AS avg_retry_attempts
FROM api_errors GROUP BY error, status_code, model
"""

ERROR_BREAKDOWN_SQL = f"SELECT * FROM ({_BREAKDOWN_SQL}) ORDER BY count DESC, error, status_code, model"

ERROR_ANALYSIS_SQL = f"""
SELECT *, {_CATEGORY_SQL} AS error_category,
       CASE WHEN avg_retry_attempts < 0 THEN NULL WHEN avg_retry_attempts <= 1 THEN 'Low'
            WHEN avg_retry_attempts <= 2 THEN 'Medium' ELSE 'High' END AS severity
FROM ({_BREAKDOWN_SQL}) ORDER BY count DESC, error, status_code, model
"""

ERROR_KPIS_SQL = f"""
WITH e AS (SELECT COUNT(*) AS n, COUNT(DISTINCT error) AS d FROM api_errors),
r AS (SELECT COUNT(*) AS n FROM api_requests),
g AS (SELECT AVG(avg_retry_attempts) AS a FROM ({_BREAKDOWN_SQL}))
SELECT e.n AS total_api_errors, CASE WHEN r.n > 0 THEN e.n / r.n ELSE 0.0 END AS error_rate,
       100.0 * CASE WHEN r.n > 0 THEN e.n / r.n ELSE 0.0 END AS error_rate_pct,
       e.d AS distinct_errors, g.a AS avg_retry_attempts
FROM e, r, g
"""

ERRORS_BY_TYPE_SQL = """
SELECT error, CASE WHEN length(error) > 50 THEN substring(error, 1, 50) || '...' ELSE error END AS error_short,
       COUNT(*) AS count
FROM api_errors GROUP BY error ORDER BY count DESC, error
"""

ERRORS_BY_CATEGORY_SQL = f"""
SELECT {_CATEGORY_SQL} AS error_category, COUNT(*) AS count FROM api_errors GROUP BY 1 ORDER BY count DESC, error_category
"""

ERRORS_BY_STATUS_SQL = """
SELECT status_code, COUNT(*) AS count FROM api_errors GROUP BY status_code ORDER BY count DESC, status_code
"""

ERRORS_BY_MODEL_CATEGORY_SQL = f"""
SELECT model, {_CATEGORY_SQL} AS error_category, COUNT(*) AS count FROM api_errors GROUP BY 1, 2
ORDER BY model, error_category
"""

ERROR_RATE_BY_MODEL_SQL = """
WITH r AS (SELECT model, COUNT(*) AS request_count FROM api_requests GROUP BY model),
e AS (SELECT model, COUNT(*) AS error_count FROM api_errors GROUP BY model)
SELECT r.model, r.request_count, COALESCE(e.error_count, 0) AS error_count,
       COALESCE(e.error_count, 0) / r.request_count AS error_rate
FROM r LEFT JOIN e ON r.model = e.model ORDER BY error_rate DESC, model
"""


ERROR_RATE_TREND_SQL = """
WITH r AS (SELECT event_date AS date, COUNT(*) AS n FROM api_requests GROUP BY 1),
e AS (SELECT event_date AS date, COUNT(*) AS n FROM api_errors GROUP BY 1)
SELECT COALESCE(r.date, e.date) AS date, COALESCE(r.n, 0) AS request_count, COALESCE(e.n, 0) AS error_count,
       CASE WHEN COALESCE(r.n, 0) > 0 THEN COALESCE(e.n, 0) / r.n ELSE 0.0 END AS error_rate
FROM r FULL OUTER JOIN e ON r.date = e.date ORDER BY date
"""

RETRY_DISTRIBUTION_SQL = """
WITH g AS (SELECT attempt, COUNT(*) AS error_count FROM api_errors GROUP BY attempt)
SELECT attempt, error_count, round_even(CAST(error_count AS DOUBLE) / SUM(error_count) OVER () * 100, 1) AS share_pct
FROM g ORDER BY attempt
"""

ERROR_INCIDENTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, model, date_trunc('hour', timestamp) AS hour, user_email, status_code FROM api_errors),
r AS (SELECT DISTINCT event_id, model, date_trunc('hour', timestamp) AS hour FROM api_requests),
ec AS (SELECT model, hour, COUNT(*) AS errors FROM e GROUP BY ALL),
rc AS (SELECT model, hour, COUNT(*) AS requests FROM r GROUP BY ALL),
b AS (SELECT model, hour, errors, COALESCE(requests, 0) AS requests FROM ec LEFT JOIN rc USING (model, hour)
      WHERE errors >= 3 AND errors * (SELECT COUNT(*) FROM r WHERE r.model = ec.model)
                            >= 3 * COALESCE(requests, 0) * (SELECT COUNT(*) FROM e WHERE e.model = ec.model)),
s AS (SELECT *, (SELECT MAX(x.hour) FROM b x WHERE x.model = b.model AND x.hour <= b.hour AND NOT EXISTS
        (SELECT 1 FROM b y WHERE y.model = x.model AND y.hour = x.hour - INTERVAL 1 HOUR)) AS started_at FROM b),
n AS (SELECT model, started_at, status_code, COUNT(*) AS n FROM e JOIN s USING (model, hour) GROUP BY ALL),
u AS (SELECT model, started_at, COUNT(DISTINCT user_email) AS affected_users FROM e JOIN s USING (model, hour) GROUP BY ALL)
SELECT model, started_at, MAX(hour) + INTERVAL 1 HOUR AS ended_at, CAST(SUM(errors) AS BIGINT) AS error_count,
       CAST(SUM(requests) AS BIGINT) AS request_count, ANY_VALUE(affected_users) AS affected_users,
       (SELECT arg_min(status_code, (-n.n, status_code)) FROM n WHERE n.model = s.model AND n.started_at = s.started_at) AS main_status_code
FROM s JOIN u USING (model, started_at) GROUP BY model, started_at ORDER BY started_at, model
"""
