"""Read-only ad-hoc SQL over the stored tables and the session view.

The caller's text is run as a parenthesised query: Spark's grammar then
accepts only a query, so statements that write (``INSERT``, ``CREATE``,
``DROP``, ``WITH ... INSERT``, ``SET`` and the like) fail to parse and are
refused with ``ValueError``. This keeps writes out but is not a sandbox: a
query can still read any path the session can read.
"""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from telemetry_spark.operators.sessions import SESSION_SUMMARY_SQL, session_summary
from telemetry_spark.tables import FACT_TABLES, Tables

VIEW_NAMES = FACT_TABLES + ("staff_directory", "employees", "session_summary")


def register_views(t: Tables) -> list[str]:
    """Registers the fact tables, the directory, the employees and the session view."""
    for name in FACT_TABLES + ("staff_directory",):
        t.fact(name).createOrReplaceTempView(name)
    t.employees.createOrReplaceTempView("employees")
    session_summary(t).createOrReplaceTempView("session_summary")
    return list(VIEW_NAMES)


def adhoc_sql(spark: SparkSession, t: Tables, sql: str) -> DataFrame:
    """Runs one read-only query over the registered views; refuses anything else."""
    text = sql.strip().rstrip(";").strip()
    if not text:
        raise ValueError("empty query")
    register_views(t)
    try:
        return spark.sql("(\n" + text + "\n)")
    except ParseException as err:
        raise ValueError(f"only a single read-only query is accepted: {err}") from None


# An example question for the job: spend and sessions per practice.
EXAMPLE_QUESTION = """
SELECT practice, COUNT(*) AS sessions, SUM(total_cost) AS total_cost
FROM session_summary GROUP BY practice ORDER BY total_cost DESC, practice
"""


def _example_question_sql() -> str:
    return f"""
SELECT practice, COUNT(*) AS sessions, SUM(total_cost) AS total_cost
FROM ({SESSION_SUMMARY_SQL}) GROUP BY practice ORDER BY total_cost DESC, practice
"""


EXAMPLE_QUESTION_SQL = _example_question_sql()
