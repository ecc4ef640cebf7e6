"""Removing redelivered events from the stored fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.functions.exprs import MONEY, money_sum
from telemetry_spark.sources.ingest import read_fact, write_fact
from telemetry_spark.tables import FACT_TABLES, Tables, table_path


def _size(df: DataFrame, name: str, rows: str, cost: str) -> DataFrame:
    money = F.coalesce(money_sum("cost_usd"), F.lit(0).cast(MONEY)) if "cost_usd" in df.columns else F.lit(None).cast(MONEY)
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias(rows), money.alias(cost))


def replay_cleanup(t: Tables, out_dir: str) -> DataFrame:
    """Writes the five fact tables to ``out_dir`` with one row per ``event_id``, partitioned by event date.

    Returns one row per table: its rows before and after, the repeated rows left
    out and, for the requests, the cost that these had added.
    """
    report = None
    for name in FACT_TABLES:
        stored, path = t.fact(name), table_path(out_dir, name)
        write_fact(stored.dropDuplicates(["event_id"]), path)
        cleaned = read_fact(stored.sparkSession, path, name)
        sizes = _size(stored, name, "rows_before", "_before").join(_size(cleaned, name, "rows_after", "_after"), "table_name")
        report = sizes if report is None else report.unionByName(sizes)
    return report.select(
        "table_name",
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("repeated_rows"),
        (F.col("_before") - F.col("_after")).cast("double").alias("repeated_cost"),
    )


REPLAY_CLEANUP_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, COUNT(*) AS rows_before, COUNT(DISTINCT event_id) AS rows_after,
       COUNT(*) - COUNT(DISTINCT event_id) AS repeated_rows,
       {"CAST(COALESCE(SUM(CAST(cost_usd AS DECIMAL(38,12))) FILTER (WHERE nth > 1), 0) AS DOUBLE)" if name == "api_requests" else "CAST(NULL AS DOUBLE)"}
         AS repeated_cost
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id) AS nth FROM {name})"""
    for name in FACT_TABLES
)
