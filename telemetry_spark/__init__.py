"""Spark analytics for a coding assistant's usage telemetry.

The package turns raw JSONL log batches and a staff directory into typed fact
tables, computes cost, token, tool, error, user and session metrics as
``DataFrame -> DataFrame`` operators, and fits anomaly, classification,
clustering and forecasting models as distributed Spark jobs.
"""

from telemetry_spark.tables import FACT_TABLES, Tables, load_tables

__all__ = ["FACT_TABLES", "Tables", "load_tables"]
