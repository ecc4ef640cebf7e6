"""Sets of tables that are written whole and become current in one step.

A version is a new folder that its writer fills. Once all of it is there, one row in
the ledger beside the versions makes it current: that row is a file of its own,
which appears as a whole. So readers see the last finished version until then, and
what a stopped writer leaves behind is never read. A version can name the state of the
inputs that it was made from, to be found again while they stay the same. Older
versions stay until an operator removes their folders.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER = "_versions"
LEDGER_SCHEMA = "version string, made_from string, finished_at timestamp"


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing was written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files below ``paths``; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    own = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(own)).first()
    return f"{count}:{total}"


def new_version(root: str) -> str:
    """A folder for the tables of a new version."""
    return f"{root}/{uuid4().hex}"


def publish(spark: SparkSession, folder: str, made_from: str = "") -> None:
    """Make the version in ``folder`` current; all its tables must have been written."""
    root, version = folder.rsplit("/", 1)
    row = (version, made_from, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    spark.createDataFrame([row], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{LEDGER}")


def current_version(spark: SparkSession, root: str, made_from: str | None = None) -> str | None:
    """Folder of the last finished version (of those made from this state, if given), or ``None``."""
    ledger = read_if_present(spark, f"{root}/{LEDGER}", LEDGER_SCHEMA)
    if ledger is None:
        return None
    found = ledger if made_from is None else ledger.where(F.col("made_from") == made_from)
    last = found.agg(F.max_by("version", F.struct("finished_at", "version"))).first()[0]
    return last and f"{root}/{last}"
