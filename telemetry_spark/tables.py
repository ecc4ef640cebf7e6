"""Loading the stored tables of one telemetry store.

A store is a folder holding one Parquet table per name, ``<name>.parquet``
(a file or a folder partitioned by ``event_date``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from telemetry_spark.schemas import TABLE_SCHEMAS
from telemetry_spark.session import use_utc

FACT_TABLES = ("api_requests", "tool_decisions", "tool_results", "user_prompts", "api_errors")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one table with its declared schema (no inference, no footer merge)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """The five fact tables and the raw staff directory of one store.

    Tables can be given as DataFrames, or read on first use through
    ``loader`` (a function of the table name), so a job that needs two tables
    never lists or analyses the other four.
    """

    NAMES = FACT_TABLES + ("staff_directory",)

    def __init__(
        self,
        api_requests: DataFrame | None = None,
        tool_decisions: DataFrame | None = None,
        tool_results: DataFrame | None = None,
        user_prompts: DataFrame | None = None,
        api_errors: DataFrame | None = None,
        staff_directory: DataFrame | None = None,
        _employees: DataFrame | None = None,
        loader: Callable[[str], DataFrame] | None = None,
    ) -> None:
        given = {
            "api_requests": api_requests,
            "tool_decisions": tool_decisions,
            "tool_results": tool_results,
            "user_prompts": user_prompts,
            "api_errors": api_errors,
            "staff_directory": staff_directory,
        }
        self._frames = {name: df for name, df in given.items() if df is not None}
        self._loader = loader
        self._employees = _employees
        # Dates, hours and weekdays are UTC: the zone is fixed when each derived
        # DataFrame is analysed, so it is set before any operator builds one.
        for df in self._frames.values():
            use_utc(df.sparkSession)
            break

    def fact(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    api_requests = property(lambda self: self.fact("api_requests"))
    tool_decisions = property(lambda self: self.fact("tool_decisions"))
    tool_results = property(lambda self: self.fact("tool_results"))
    user_prompts = property(lambda self: self.fact("user_prompts"))
    api_errors = property(lambda self: self.fact("api_errors"))
    staff_directory = property(lambda self: self.fact("staff_directory"))

    @property
    def employees(self) -> DataFrame:
        """The validated employee dimension (see ``sources.staff.employees_dim``)."""
        if self._employees is None:
            from telemetry_spark.sources.staff import employees_dim

            self._employees = employees_dim(self.staff_directory)
        return self._employees


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Binds the six tables of the store in ``folder``, each read on first use; sets the session to UTC."""
    use_utc(spark)
    return Tables(loader=lambda name: read_table(spark, folder, name))
