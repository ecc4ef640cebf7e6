"""Approximate aggregates for very long histories.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna
summaries: both are fixed-size sketches merged across map tasks, so no group
is ever gathered whole, however many rows or users a day or a tool has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.tables import FACT_TABLES, Tables

# Relative standard deviation of the distinct-count sketches (1%), well inside a
# 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most use_count / 10000.
QUANTILE_ACCURACY = 10000


def approx_daily_active_users(t: Tables) -> DataFrame:
    """Approximate distinct users per event date across all five fact tables."""
    rows = None
    for name in FACT_TABLES:
        part = t.fact(name).select("event_date", "user_email")
        rows = part if rows is None else rows.unionByName(part)
    return (
        rows.groupBy("event_date")
        .agg(
            F.approx_count_distinct("user_email", DISTINCT_RSD).cast("double").alias("active_users_approx"),
            F.count(F.lit(1)).alias("exact_rows"),
        )
        .orderBy("event_date")
    )


def approx_tool_duration_quantiles(t: Tables) -> DataFrame:
    """Approximate median, 90th and 99th percentile tool duration per tool.

    Each returned value is an actual duration of that tool.
    """
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = t.tool_results.groupBy("tool_name").agg(F.count(F.lit(1)).alias("use_count"), q.alias("_q"))
    return g.select(
        "tool_name",
        "use_count",
        F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p90_ms"),
        F.col("_q")[2].cast("long").alias("p99_ms"),
    ).orderBy("tool_name")


def approx_distinct_sessions_by_model(t: Tables) -> DataFrame:
    """Approximate distinct sessions and users per model, with exact request counts."""
    return (
        t.api_requests.groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.approx_count_distinct("session_id", DISTINCT_RSD).cast("double").alias("sessions_approx"),
            F.approx_count_distinct("user_email", DISTINCT_RSD).cast("double").alias("users_approx"),
        )
        .orderBy("model")
    )


def tool_latency_by_day(t: Tables) -> DataFrame:
    """Uses, mean duration and approximate 90th percentile duration per tool and UTC date.

    The percentile is an actual duration of that tool and day whose rank is
    within ``use_count / QUANTILE_ACCURACY`` of the exact one, so a release
    that slows a tool shows up without sorting any day's results.
    """
    return (
        t.tool_results.groupBy(F.col("event_date").alias("date"), "tool_name")
        .agg(
            F.count(F.lit(1)).alias("use_count"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.percentile_approx("duration_ms", 0.9, QUANTILE_ACCURACY).cast("long").alias("p90_ms"),
        )
        .orderBy("date", "tool_name")
    )
