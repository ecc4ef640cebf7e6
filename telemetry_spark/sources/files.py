"""Raw files: the staff CSV export and JSONL log files, read into the raw-row shapes.

``read_staff_csv`` gives one row per CSV line in the shape of the raw staff
directory; ``read_log_lines`` gives one row per JSONL line in the shape of the
raw telemetry lines. ``ingest_directory`` loads a folder holding
``employees.csv`` and ``telemetry_logs.jsonl``; a missing file is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_spark.schemas import STAFF_FIELDS
from telemetry_spark.sources.ingest import telemetry_ingest
from telemetry_spark.session import use_utc

CORRUPT = "_corrupt"
# A null marker that cannot occur in text, so that empty fields stay "".
NO_NULL_MARKER = "\u0000"


def _csv(spark: SparkSession):
    return spark.read.option("header", True).option("escape", '"').option("nullValue", NO_NULL_MARKER)


def read_staff_csv(spark: SparkSession, path: str) -> DataFrame:
    """The staff CSV as raw directory rows, columns bound by header name.

    A present but empty field is ``""``. A line with fewer fields than the
    header leaves the missing ones null (the load then skips it); extra fields
    on a long line are ignored. A header without one of the five columns is an
    error.
    """
    header = _csv(spark).csv(path).columns
    missing = [f for f in STAFF_FIELDS if f not in header]
    if missing:
        raise ValueError(f"staff CSV {path} lacks columns {missing}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header] + [T.StructField(CORRUPT, T.StringType())])
    rows = (
        _csv(spark)
        .schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(path)
    )
    well_formed = F.col(CORRUPT).isNull()
    return rows.select(
        *[F.when(well_formed, F.coalesce(F.col(f), F.lit(""))).otherwise(F.col(f)).alias(f) for f in STAFF_FIELDS]
    )


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSONL files as raw lines: ``line_no``, ``file_name``, ``line``.

    ``line_no`` is unique and increases with the position in each file split
    (file order first), which is enough to trace a rejected line.
    """
    use_utc(spark)
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_path").alias("file_name"),
        F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
    )


def ingest_directory(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Loads ``employees.csv`` and ``telemetry_logs.jsonl`` from ``data_dir`` into ``out_dir``."""
    base = data_dir.rstrip("/")
    staff = read_staff_csv(spark, f"{base}/employees.csv")
    lines = read_log_lines(spark, f"{base}/telemetry_logs.jsonl")
    return telemetry_ingest(staff, lines, out_dir)
