"""Twelve numeric features per session and their standardization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.functions.exprs import ratio
from telemetry_spark.operators.sessions import session_stats_rows
from telemetry_spark.session import shared_root
from telemetry_spark.tables import Tables

FEATURES = [
    "api_call_count",
    "total_cost",
    "total_input_tokens",
    "total_output_tokens",
    "total_cache_read_tokens",
    "prompt_count",
    "tool_use_count",
    "tool_success_count",
    "duration_minutes",
    "cost_per_api_call",
    "tokens_per_api_call",
    "tool_success_rate",
]
Z_FEATURES = [f"z_{f}" for f in FEATURES]


def session_features(t: Tables) -> DataFrame:
    """``session_id``, ``practice`` and the twelve features as doubles, nulls as 0."""
    s = session_stats_rows(t)

    def num(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    return s.select(
        "session_id",
        "practice",
        *[num(c).alias(c) for c in FEATURES[:8]],
        F.greatest(num("duration_minutes"), F.lit(0.0)).alias("duration_minutes"),
        ratio(num("total_cost"), num("api_call_count")).alias("cost_per_api_call"),
        ratio(num("total_input_tokens") + num("total_output_tokens"), num("api_call_count")).alias(
            "tokens_per_api_call"
        ),
        (F.lit(100.0) * ratio(num("tool_success_count"), num("tool_use_count"))).alias("tool_success_rate"),
    )


def keep(df: DataFrame) -> DataFrame:
    """Materializes ``df`` in the shared checkpoint folder and cuts its lineage.

    Models read the feature table many times; a reliable checkpoint keeps it
    once, survives the loss of executors and stops every pass from
    recomputing the session aggregation.
    """
    try:
        sc = df.sparkSession.sparkContext
    except Exception:  # Spark Connect: the server's spark.checkpoint.dir is used
        sc = None
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


def feature_stats(features: DataFrame, columns: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature (one small aggregate)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = features.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in columns}


def with_z(features: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Adds ``z_<feature>`` columns: z-scores, 0 for a constant feature."""
    cols = []
    for c, (mean, std) in stats.items():
        z = (F.col(c) - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)
        cols.append(z.alias(f"z_{c}"))
    return features.select("*", *cols)


def standardize_features(features: DataFrame) -> DataFrame:
    """``session_id`` and the z-score of each feature (population deviation)."""
    return with_z(features, feature_stats(features)).select("session_id", *Z_FEATURES)


_EMPLOYEES_SQL = """
SELECT email, full_name, practice, level, location FROM staff_directory
WHERE email IS NOT NULL AND full_name IS NOT NULL AND practice IS NOT NULL
  AND level IS NOT NULL AND location IS NOT NULL
"""

SESSION_FEATURES_SQL = f"""
WITH e AS ({_EMPLOYEES_SQL}),
j AS (SELECT r.*, e.practice FROM api_requests r JOIN e ON r.user_email = e.email),
s AS (SELECT session_id, arg_min(practice, (timestamp, user_email)) AS practice,
             MIN(timestamp) AS start_time, MAX(timestamp) AS end_time, COUNT(*) AS api_call_count,
             CAST(SUM(CAST(cost_usd AS DECIMAL(38,12))) AS DOUBLE) AS total_cost,
             SUM(input_tokens) AS total_input_tokens, SUM(output_tokens) AS total_output_tokens,
             SUM(cache_read_tokens) AS total_cache_read_tokens
      FROM j GROUP BY session_id),
p AS (SELECT session_id, COUNT(*) AS n FROM user_prompts GROUP BY session_id),
tr AS (SELECT session_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE success = 'true') AS ok
       FROM tool_results GROUP BY session_id),
x AS (SELECT s.session_id, s.practice, CAST(api_call_count AS DOUBLE) AS api_call_count, total_cost,
             CAST(total_input_tokens AS DOUBLE) AS total_input_tokens,
             CAST(total_output_tokens AS DOUBLE) AS total_output_tokens,
             CAST(total_cache_read_tokens AS DOUBLE) AS total_cache_read_tokens,
             CAST(COALESCE(p.n, 0) AS DOUBLE) AS prompt_count, CAST(COALESCE(tr.n, 0) AS DOUBLE) AS tool_use_count,
             CAST(COALESCE(tr.ok, 0) AS DOUBLE) AS tool_success_count,
             GREATEST(CAST((epoch_ms(end_time) - epoch_ms(start_time) + 3000) // 6000 AS DOUBLE) / 10, 0.0)
               AS duration_minutes
      FROM s LEFT JOIN p USING (session_id) LEFT JOIN tr USING (session_id))
SELECT *, CASE WHEN api_call_count > 0 THEN total_cost / api_call_count ELSE 0.0 END AS cost_per_api_call,
       CASE WHEN api_call_count > 0 THEN (total_input_tokens + total_output_tokens) / api_call_count ELSE 0.0 END
         AS tokens_per_api_call,
       100.0 * CASE WHEN tool_use_count > 0 THEN tool_success_count / tool_use_count ELSE 0.0 END AS tool_success_rate
FROM x ORDER BY session_id
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH f AS ({SESSION_FEATURES_SQL})
SELECT session_id,
{", ".join(f"CASE WHEN STDDEV_POP({c}) OVER () > 0 THEN ({c} - AVG({c}) OVER ()) / STDDEV_POP({c}) OVER () ELSE 0.0 END AS z_{c}" for c in FEATURES)}
FROM f ORDER BY session_id
"""
