"""One compact report: headline KPIs, cost by model, cost by practice and top tools.

Each section is a small aggregated frame; they are reshaped to labelled rows
``(section, position, label, value, detail)`` and stacked with a union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.operators.cost import COST_BY_MODEL_SQL, COST_BY_PRACTICE_SQL, cost_by_model, cost_by_practice
from telemetry_spark.operators.overview import KPI_CARDS_SQL, kpi_cards
from telemetry_spark.operators.tools import TOP_TOOLS_BY_USAGE_SQL, top_tools_by_usage
from telemetry_spark.tables import Tables

KPI_LABELS = [
    "total_cost",
    "total_sessions",
    "total_users",
    "total_events",
    "error_rate_pct",
    "cache_hit_ratio",
    "avg_cost_per_session",
]


def _section(df: DataFrame, name: str, label: str, value: str, detail, order) -> DataFrame:
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return df.select(
        F.lit(name).alias("section"),
        pos.alias("position"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
        detail.alias("detail"),
    )


def summary_report(t: Tables) -> DataFrame:
    """Headline KPIs, cost by model, cost by practice and the ten most used tools."""
    k = kpi_cards(t)
    entries = ", ".join(f"{i}, '{m}', CAST(`{m}` AS DOUBLE)" for i, m in enumerate(KPI_LABELS, start=1))
    kpis = k.selectExpr(f"stack({len(KPI_LABELS)}, {entries}) AS (position, label, value)").select(
        F.lit("kpi").alias("section"),
        F.col("position").cast("int"),
        "label",
        "value",
        F.lit(None).cast("string").alias("detail"),
    )
    models = _section(
        cost_by_model(t),
        "model",
        "model",
        "total_cost",
        F.format_string("%d requests, %.1f%% of cost", F.col("request_count"), F.col("cost_share_pct")),
        [F.desc("total_cost"), "model"],
    )
    practices = _section(
        cost_by_practice(t),
        "practice",
        "practice",
        "total_cost",
        F.format_string("%d users, %d requests", F.col("user_count"), F.col("request_count")),
        [F.desc("total_cost"), "practice"],
    )
    tools = _section(
        top_tools_by_usage(t),
        "tool",
        "tool_name",
        "use_count",
        F.format_string("%.1f%% success", F.col("success_rate")),
        [F.desc("use_count"), "tool_name"],
    )
    section_order = F.array_position(F.array(*[F.lit(s) for s in ("kpi", "model", "practice", "tool")]), F.col("section"))
    return kpis.unionByName(models).unionByName(practices).unionByName(tools).orderBy(section_order, "position")


def _summary_report_sql() -> str:
    kpis = " UNION ALL ".join(
        f"SELECT 'kpi' AS section, {i} AS position, '{m}' AS label, CAST({m} AS DOUBLE) AS value, "
        f"CAST(NULL AS VARCHAR) AS detail FROM k"
        for i, m in enumerate(KPI_LABELS, start=1)
    )
    return f"""
WITH k AS ({KPI_CARDS_SQL}), m AS ({COST_BY_MODEL_SQL}), p AS ({COST_BY_PRACTICE_SQL}), t AS ({TOP_TOOLS_BY_USAGE_SQL}),
rows AS (
  {kpis}
  UNION ALL SELECT 'model', CAST(ROW_NUMBER() OVER (ORDER BY total_cost DESC, model) AS INTEGER), model, total_cost,
         printf('%d requests, %.1f%% of cost', request_count, cost_share_pct) FROM m
  UNION ALL SELECT 'practice', CAST(ROW_NUMBER() OVER (ORDER BY total_cost DESC, practice) AS INTEGER), practice,
         total_cost, printf('%d users, %d requests', user_count, request_count) FROM p
  UNION ALL SELECT 'tool', CAST(ROW_NUMBER() OVER (ORDER BY use_count DESC, tool_name) AS INTEGER), tool_name,
         CAST(use_count AS DOUBLE), printf('%.1f%% success', success_rate) FROM t
)
SELECT * FROM rows
ORDER BY list_position(['kpi', 'model', 'practice', 'tool'], section), position
"""


SUMMARY_REPORT_SQL = _summary_report_sql()
