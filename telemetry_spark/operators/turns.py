"""What each prompt of a session set off until its next prompt."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.functions.exprs import exact_sum
from telemetry_spark.functions.partitions import by_session
from telemetry_spark.tables import Tables

_DETAILS = {"prompt_length": "long", "cost_usd": "double", "output_tokens": "long"}


def _events(t: Tables) -> DataFrame:
    """Prompts, requests, tool results and errors in one frame, each event once."""
    parts = []
    for name in ("user_prompts", "api_requests", "tool_results", "api_errors"):
        df = t.fact(name)
        own = [(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in _DETAILS.items()]
        parts.append(df.select("session_id", F.lit(name).alias("source"), "event_id", "timestamp", *own))
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    # All later steps group by session, so this is the only shuffle.
    return by_session(events).dropDuplicates(["session_id", "source", "event_id"])


def prompt_turns(t: Tables) -> DataFrame:
    """One row per prompt, with the requests, tool uses and errors up to the session's next prompt.

    Prompts are numbered from 1 by time within their session, ties by event id.
    What comes before the first prompt is turn 0, which has no prompt columns.
    Events at the very time of a prompt belong to it.
    """
    is_prompt = F.col("source") == "user_prompts"
    so_far = Window.partitionBy("session_id").orderBy("timestamp", F.desc(is_prompt), "event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = _events(t).withColumn("turn_number", F.count_if(is_prompt).over(so_far).cast("int"))
    return numbered.groupBy("session_id", "turn_number").agg(
        F.max(F.when(is_prompt, F.col("event_id"))).alias("prompt_event_id"),
        F.max(F.when(is_prompt, F.col("timestamp"))).alias("prompted_at"),
        F.max("prompt_length").alias("prompt_length"),
        F.count_if(F.col("source") == "api_requests").alias("request_count"),
        F.coalesce(exact_sum("cost_usd"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens"),
        F.count_if(F.col("source") == "tool_results").alias("tool_use_count"),
        F.count_if(F.col("source") == "api_errors").alias("error_count"),
        F.max(F.when(~is_prompt, F.col("timestamp"))).alias("last_event_at"),
    )


PROMPT_TURNS_SQL = """
WITH p AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY timestamp, event_id) AS turn_number
  FROM (SELECT DISTINCT session_id, event_id, timestamp, prompt_length FROM user_prompts)
), e AS (
  SELECT DISTINCT session_id, event_id, timestamp, 'request' AS kind, cost_usd, output_tokens FROM api_requests
  UNION ALL SELECT DISTINCT session_id, event_id, timestamp, 'tool', NULL, NULL FROM tool_results
  UNION ALL SELECT DISTINCT session_id, event_id, timestamp, 'error', NULL, NULL FROM api_errors
), last_prompt AS (
  SELECT session_id, timestamp, MAX(turn_number) AS turn_number FROM p GROUP BY session_id, timestamp
), g AS (
  SELECT e.session_id, COALESCE(l.turn_number, 0) AS turn_number,
         COUNT(*) FILTER (WHERE kind = 'request') AS request_count,
         CAST(COALESCE(SUM(CAST(cost_usd AS DECIMAL(38,12))), 0) AS DOUBLE) AS total_cost,
         CAST(COALESCE(SUM(output_tokens), 0) AS BIGINT) AS output_tokens,
         COUNT(*) FILTER (WHERE kind = 'tool') AS tool_use_count,
         COUNT(*) FILTER (WHERE kind = 'error') AS error_count, MAX(e.timestamp) AS last_event_at
  FROM e ASOF LEFT JOIN last_prompt l ON e.session_id = l.session_id AND e.timestamp >= l.timestamp
  GROUP BY 1, 2
)
SELECT session_id, CAST(turn_number AS INTEGER) AS turn_number, p.event_id AS prompt_event_id,
       p.timestamp AS prompted_at, prompt_length, COALESCE(request_count, 0) AS request_count,
       COALESCE(total_cost, 0) AS total_cost, COALESCE(output_tokens, 0) AS output_tokens,
       COALESCE(tool_use_count, 0) AS tool_use_count, COALESCE(error_count, 0) AS error_count, last_event_at
FROM p FULL JOIN g USING (session_id, turn_number)
"""
