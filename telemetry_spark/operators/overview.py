"""Headline figures: overview totals, KPI cards, quick stats and filter options.

Each figure is one global aggregate per table. The per-table one-row results
are stacked with ``unionByName`` and folded into one row, so no join is needed
to put them side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.functions.exprs import MONEY, money_sum, ratio
from telemetry_spark.functions.filters import SCOPES, Filters, restrict
from telemetry_spark.tables import Tables

OVERVIEW_COLUMNS = [
    "total_cost",
    "total_sessions",
    "total_users",
    "total_api_requests",
    "total_input_tokens",
    "total_output_tokens",
    "total_cache_read_tokens",
    "avg_cost_per_request",
    "total_tool_decisions",
    "total_tool_results",
    "total_user_prompts",
    "total_api_errors",
    "total_events",
    "error_rate",
    "avg_cost_per_session",
]

_COUNTED = {
    "tool_decisions": "total_tool_decisions",
    "tool_results": "total_tool_results",
    "user_prompts": "total_user_prompts",
    "api_errors": "total_api_errors",
}


def fold_rows(parts: list[DataFrame]) -> DataFrame:
    """Stacks one-row frames with disjoint columns and folds them into one row."""
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    names = []
    for p in parts:
        names += [c for c in p.columns if c not in names]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


def _request_totals(requests: DataFrame) -> DataFrame:
    """Sums and distinct counts, from one row per session and user rather than from every request."""
    sums = ["input_tokens", "output_tokens", "cache_read_tokens"]
    pairs = requests.groupBy("session_id", "user_email").agg(
        money_sum("cost_usd").alias("_cost"), F.count(F.lit(1)).alias("api_requests"), *[F.sum(c).alias(c) for c in sums]
    )
    return pairs.agg(
        F.sum("_cost").cast(MONEY).alias("_cost"),
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct("user_email").alias("total_users"),
        *[F.sum(c).alias(f"total_{c}") for c in ["api_requests", *sums]],
    )


def overview_from(requests: DataFrame, counted: dict[str, DataFrame]) -> DataFrame:
    """Overview row from already filtered requests and the four other event tables."""
    parts = [_request_totals(requests)]
    for name, out in _COUNTED.items():
        parts.append(counted[name].agg(F.count(F.lit(1)).alias(out)))
    row = fold_rows(parts)
    n = F.col("total_api_requests")
    cost = F.coalesce(F.col("_cost"), F.lit(0).cast("decimal(38,12)"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long") for c in _COUNTED.values()]
    row = row.select(
        cost.cast("double").alias("total_cost"),
        F.coalesce("total_sessions", F.lit(0)).cast("long").alias("total_sessions"),
        F.coalesce("total_users", F.lit(0)).cast("long").alias("total_users"),
        F.coalesce(n, F.lit(0)).cast("long").alias("total_api_requests"),
        *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c)
            for c in ("total_input_tokens", "total_output_tokens", "total_cache_read_tokens")
        ],
        F.when(n > 0, cost.cast("double") / n).otherwise(F.lit(0.0)).alias("avg_cost_per_request"),
        *[c.alias(name) for c, name in zip(counts, _COUNTED.values())],
    )
    return row.select(
        *OVERVIEW_COLUMNS[:12],
        (F.col("total_api_requests") + sum(F.col(c) for c in _COUNTED.values())).alias("total_events"),
        ratio("total_api_errors", "total_api_requests").alias("error_rate"),
        ratio("total_cost", "total_sessions").alias("avg_cost_per_session"),
    )


def overview_stats(t: Tables, f: Filters | None = None) -> DataFrame:
    """Headline totals over requests and the four other event tables.

    Request figures honour every filter except the tool; the four other counts
    honour only the dates. The error rate therefore divides a date-filtered
    error count by a fully filtered request count, which is intended.
    """
    requests = restrict(t.api_requests, f, SCOPES["overview_requests"], t.employees)
    counted = {name: restrict(t.fact(name), f, SCOPES["overview_counts"]) for name in _COUNTED}
    return overview_from(requests, counted)


# The practice and date range the filtered overview reports on when run as a job.
REPORT_PRACTICE = "Core Platform"
REPORT_DATE_FROM = "2026-11-01"
REPORT_DATE_TO = "2026-11-14"


def filtered_overview(
    t: Tables, practice: str = REPORT_PRACTICE, date_from=REPORT_DATE_FROM, date_to=REPORT_DATE_TO
) -> DataFrame:
    """Overview for one practice and an inclusive date range."""
    return overview_stats(t, Filters(date_from=date_from, date_to=date_to, practice=practice))


KPI_COLUMNS = OVERVIEW_COLUMNS + ["cache_hit_ratio", "token_efficiency", "avg_tokens_per_request", "error_rate_pct"]


def kpi_cards(t: Tables, f: Filters | None = None) -> DataFrame:
    """Overview plus cache hit ratio, token efficiency, tokens per request and error rate in percent."""
    o = overview_stats(t, f)
    return o.select(
        *OVERVIEW_COLUMNS,
        (F.lit(100.0) * ratio("total_cache_read_tokens", F.col("total_cache_read_tokens") + F.col("total_input_tokens"))).alias(
            "cache_hit_ratio"
        ),
        ratio("total_output_tokens", "total_input_tokens").alias("token_efficiency"),
        F.floor(ratio(F.col("total_input_tokens") + F.col("total_output_tokens"), "total_api_requests"))
        .cast("long")
        .alias("avg_tokens_per_request"),
        (F.lit(100.0) * F.col("error_rate")).alias("error_rate_pct"),
    )


QUICK_STATS_METRICS = [
    "total_events",
    "total_api_requests",
    "total_tool_decisions",
    "total_tool_results",
    "total_user_prompts",
    "total_api_errors",
    "total_input_tokens",
    "total_output_tokens",
    "token_efficiency",
    "avg_tokens_per_request",
]


def quick_stats(t: Tables, f: Filters | None = None) -> DataFrame:
    """Ten KPI values in long form ``(position, metric, value)``."""
    k = kpi_cards(t, f)
    entries = ", ".join(
        f"{i}, '{m}', CAST(`{m}` AS DOUBLE)" for i, m in enumerate(QUICK_STATS_METRICS, start=1)
    )
    return (
        k.selectExpr(f"stack({len(QUICK_STATS_METRICS)}, {entries}) AS (position, metric, value)")
        .select(F.col("position").cast("int"), "metric", "value")
        .orderBy("position")
    )


FILTER_FIELDS = ["practice", "level", "user_email", "model", "tool_name", "min_timestamp", "max_timestamp"]


def filter_options(t: Tables) -> DataFrame:
    """Values offered for each filter, as ``(field, value)`` rows.

    Practices, levels and emails come from the employee dimension, models from
    requests and tools from tool results; the request time range is given as
    ``yyyy-MM-dd HH:mm:ss.SSS`` text in UTC. Nulls are not offered.
    """
    emp = t.employees
    parts = [
        emp.select(F.lit("practice").alias("field"), F.col("practice").alias("value")),
        emp.select(F.lit("level").alias("field"), F.col("level").alias("value")),
        emp.select(F.lit("user_email").alias("field"), F.col("email").alias("value")),
        t.api_requests.select(F.lit("model").alias("field"), F.col("model").alias("value")),
        t.tool_results.select(F.lit("tool_name").alias("field"), F.col("tool_name").alias("value")),
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.filter(F.col("value").isNotNull()).distinct()
    fmt = "yyyy-MM-dd HH:mm:ss.SSS"
    span = t.api_requests.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    span = span.selectExpr("stack(2, 'min_timestamp', lo, 'max_timestamp', hi) AS (field, ts)").filter(
        F.col("ts").isNotNull()
    )
    span = span.select("field", F.date_format("ts", fmt).alias("value"))
    order = F.array_position(F.array(*[F.lit(x) for x in FILTER_FIELDS]), F.col("field"))
    return values.unionByName(span).orderBy(order, "value")


OVERVIEW_STATS_SQL = """
WITH r AS (
  SELECT SUM(CAST(cost_usd AS DECIMAL(38,12))) AS c,
         COUNT(DISTINCT session_id) AS s, COUNT(DISTINCT user_email) AS u, COUNT(*) AS n,
         SUM(input_tokens) AS i, SUM(output_tokens) AS o, SUM(cache_read_tokens) AS cr
  FROM api_requests
), k AS (
  SELECT (SELECT COUNT(*) FROM tool_decisions) AS td, (SELECT COUNT(*) FROM tool_results) AS tr,
         (SELECT COUNT(*) FROM user_prompts) AS up, (SELECT COUNT(*) FROM api_errors) AS ae
)
SELECT CAST(COALESCE(c, 0) AS DOUBLE) AS total_cost, s AS total_sessions, u AS total_users,
       n AS total_api_requests, CAST(COALESCE(i, 0) AS BIGINT) AS total_input_tokens,
       CAST(COALESCE(o, 0) AS BIGINT) AS total_output_tokens, CAST(COALESCE(cr, 0) AS BIGINT) AS total_cache_read_tokens,
       CASE WHEN n > 0 THEN CAST(c AS DOUBLE) / n ELSE 0.0 END AS avg_cost_per_request,
       td AS total_tool_decisions, tr AS total_tool_results, up AS total_user_prompts, ae AS total_api_errors,
       n + td + tr + up + ae AS total_events,
       CASE WHEN n > 0 THEN ae / n ELSE 0.0 END AS error_rate,
       CASE WHEN s > 0 THEN CAST(COALESCE(c, 0) AS DOUBLE) / s ELSE 0.0 END AS avg_cost_per_session
FROM r, k
"""

KPI_CARDS_SQL = f"""
WITH o AS ({OVERVIEW_STATS_SQL})
SELECT *,
  100.0 * CASE WHEN total_cache_read_tokens + total_input_tokens > 0
               THEN total_cache_read_tokens / (total_cache_read_tokens + total_input_tokens) ELSE 0.0 END AS cache_hit_ratio,
  CASE WHEN total_input_tokens > 0 THEN total_output_tokens / total_input_tokens ELSE 0.0 END AS token_efficiency,
  CAST(FLOOR(CASE WHEN total_api_requests > 0
                  THEN (total_input_tokens + total_output_tokens) / total_api_requests ELSE 0.0 END) AS BIGINT)
    AS avg_tokens_per_request,
  100.0 * error_rate AS error_rate_pct
FROM o
"""

QUICK_STATS_SQL = f"""
WITH k AS ({KPI_CARDS_SQL})
SELECT * FROM (
  SELECT 1 AS position, 'total_events' AS metric, CAST(total_events AS DOUBLE) AS value FROM k
  UNION ALL SELECT 2, 'total_api_requests', CAST(total_api_requests AS DOUBLE) FROM k
  UNION ALL SELECT 3, 'total_tool_decisions', CAST(total_tool_decisions AS DOUBLE) FROM k
  UNION ALL SELECT 4, 'total_tool_results', CAST(total_tool_results AS DOUBLE) FROM k
  UNION ALL SELECT 5, 'total_user_prompts', CAST(total_user_prompts AS DOUBLE) FROM k
  UNION ALL SELECT 6, 'total_api_errors', CAST(total_api_errors AS DOUBLE) FROM k
  UNION ALL SELECT 7, 'total_input_tokens', CAST(total_input_tokens AS DOUBLE) FROM k
  UNION ALL SELECT 8, 'total_output_tokens', CAST(total_output_tokens AS DOUBLE) FROM k
  UNION ALL SELECT 9, 'token_efficiency', CAST(token_efficiency AS DOUBLE) FROM k
  UNION ALL SELECT 10, 'avg_tokens_per_request', CAST(avg_tokens_per_request AS DOUBLE) FROM k
) ORDER BY position
"""

EMPLOYEES_SQL = """
SELECT email, full_name, practice, level, location FROM staff_directory
WHERE email IS NOT NULL AND full_name IS NOT NULL AND practice IS NOT NULL
  AND level IS NOT NULL AND location IS NOT NULL
"""


def filtered_overview_sql(practice: str, date_from: str, date_to: str) -> str:
    """Expected SQL of :func:`filtered_overview` for literal parameters."""
    p = practice.replace("'", "''")
    rng = f"event_date BETWEEN DATE '{date_from}' AND DATE '{date_to}'"
    return f"""
WITH e AS ({EMPLOYEES_SQL}),
r AS (
  SELECT SUM(CAST(cost_usd AS DECIMAL(38,12))) AS c,
         COUNT(DISTINCT session_id) AS s, COUNT(DISTINCT user_email) AS u, COUNT(*) AS n,
         SUM(input_tokens) AS i, SUM(output_tokens) AS o, SUM(cache_read_tokens) AS cr
  FROM api_requests WHERE {rng} AND user_email IN (SELECT email FROM e WHERE practice = '{p}')
), k AS (
  SELECT (SELECT COUNT(*) FROM tool_decisions WHERE {rng}) AS td,
         (SELECT COUNT(*) FROM tool_results WHERE {rng}) AS tr,
         (SELECT COUNT(*) FROM user_prompts WHERE {rng}) AS up,
         (SELECT COUNT(*) FROM api_errors WHERE {rng}) AS ae
)
SELECT CAST(COALESCE(c, 0) AS DOUBLE) AS total_cost, s AS total_sessions, u AS total_users,
       n AS total_api_requests, CAST(COALESCE(i, 0) AS BIGINT) AS total_input_tokens,
       CAST(COALESCE(o, 0) AS BIGINT) AS total_output_tokens, CAST(COALESCE(cr, 0) AS BIGINT) AS total_cache_read_tokens,
       CASE WHEN n > 0 THEN CAST(c AS DOUBLE) / n ELSE 0.0 END AS avg_cost_per_request,
       td AS total_tool_decisions, tr AS total_tool_results, up AS total_user_prompts, ae AS total_api_errors,
       n + td + tr + up + ae AS total_events,
       CASE WHEN n > 0 THEN ae / n ELSE 0.0 END AS error_rate,
       CASE WHEN s > 0 THEN CAST(COALESCE(c, 0) AS DOUBLE) / s ELSE 0.0 END AS avg_cost_per_session
FROM r, k
"""


FILTER_OPTIONS_SQL = f"""
WITH e AS ({EMPLOYEES_SQL}),
v AS (
  SELECT DISTINCT 'practice' AS field, practice AS value FROM e
  UNION SELECT DISTINCT 'level', level FROM e
  UNION SELECT DISTINCT 'user_email', email FROM e
  UNION SELECT DISTINCT 'model', model FROM api_requests WHERE model IS NOT NULL
  UNION SELECT DISTINCT 'tool_name', tool_name FROM tool_results WHERE tool_name IS NOT NULL
  UNION SELECT 'min_timestamp', strftime(timezone('UTC', MIN(timestamp)), '%Y-%m-%d %H:%M:%S.%g')
        FROM api_requests HAVING COUNT(*) > 0
  UNION SELECT 'max_timestamp', strftime(timezone('UTC', MAX(timestamp)), '%Y-%m-%d %H:%M:%S.%g')
        FROM api_requests HAVING COUNT(*) > 0
)
SELECT field, value FROM v
ORDER BY list_position(['practice','level','user_email','model','tool_name','min_timestamp','max_timestamp'], field), value
"""


FILTERED_OVERVIEW_SQL = filtered_overview_sql(REPORT_PRACTICE, REPORT_DATE_FROM, REPORT_DATE_TO)
