"""A kept table of sessions that each new raw drop is folded into.

What is stored are partial results per session and user: counts, sums and first and
last times, which add up in any order. The history is read once, to start the table;
from then on a drop costs as much as its own events. It adds a folder with its partial
results and the names of its files, and after ``MAX_FOLDERS`` of them all are merged
into one. A drop counts from the moment its version is published, with its files, so
one that stopped half way is simply applied again. One writer at a time.

The directory is joined when the table is read: requests of people who are not in it
yet are kept, and count once they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark.functions.exprs import MONEY, minutes_1dp
from telemetry_spark.operators.sessions import STATS_COLUMNS, SESSION_STATS_SQL
from telemetry_spark.schemas import TABLE_EVENT_TYPE
from telemetry_spark.sources import telemetry
from telemetry_spark.sources.versions import current_version, new_version, publish
from telemetry_spark.tables import Tables, table_path

SOURCES = ("api_requests", "user_prompts", "tool_results")
MAX_FOLDERS = 16

PARTS, FILES, FOLDERS, DROP = "session_parts", "applied_files", "folders", "drop_parts"
SUMS = {
    "api_call_count": "bigint",
    "total_cost": MONEY,
    "total_input_tokens": "bigint",
    "total_output_tokens": "bigint",
    "total_cache_read_tokens": "bigint",
    "prompt_count": "bigint",
    "tool_use_count": "bigint",
    "tool_success_count": "bigint",
}
PARTS_SCHEMA = "session_id string, user_email string, start_time timestamp, end_time timestamp, " + ", ".join(
    f"{name} {kind}" for name, kind in SUMS.items()
)
FILES_SCHEMA = "file_name string"


def _event_parts(events: DataFrame, *more: str) -> DataFrame:
    """Each event as a partial result of its own; only requests have a user and times."""
    request, prompt, tool = (F.col("event_type") == TABLE_EVENT_TYPE[name] for name in SOURCES)
    values = {
        "api_call_count": request.cast("int"),
        "total_cost": F.col("cost_usd"),
        "total_input_tokens": F.col("input_tokens"),
        "total_output_tokens": F.col("output_tokens"),
        "total_cache_read_tokens": F.col("cache_read_tokens"),
        "prompt_count": prompt.cast("int"),
        "tool_use_count": tool.cast("int"),
        "tool_success_count": (tool & (F.col("success") == "true")).cast("int"),
    }
    return events.where(request | prompt | tool).select(
        *more,
        "session_id",
        F.when(request, F.col("user_email")).alias("user_email"),
        *[F.when(request, F.col("timestamp")).alias(name) for name in ("start_time", "end_time")],
        *[F.coalesce(values[name].cast(kind), F.lit(0).cast(kind)).alias(name) for name, kind in SUMS.items()],
    )


def _folded(parts: DataFrame, *more: str) -> DataFrame:
    """Partial results added up per session and user."""
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()]
    times = [F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")]
    return parts.groupBy(*more, "session_id", "user_email").agg(*times, *sums)


def _read(spark: SparkSession, folders: list[str], name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*[table_path(folder, name) for folder in folders])


def _folders(spark: SparkSession, version: str) -> list[str]:
    """The folders whose partial results make up a version, ``MAX_FOLDERS`` at most."""
    root = version.rsplit("/", 1)[0]
    return [f"{root}/{row.folder}" for row in _read(spark, [version], FOLDERS, "folder string").collect()]


def _publish(spark: SparkSession, folders: list[str], made_from: str) -> None:
    """Make the last folder current, together with the earlier ones that it builds on."""
    names = [(folder.rsplit("/", 1)[1],) for folder in folders]
    spark.createDataFrame(names, "folder string").coalesce(1).write.parquet(table_path(folders[-1], FOLDERS))
    publish(spark, folders[-1], made_from)


def _start(history: Tables, root: str, made_from: str) -> list[str]:
    """The table of the stored history alone, to which no file has been applied."""
    spark, folder = history.api_requests.sparkSession, new_version(root)
    facts = [history.fact(name).withColumn("event_type", F.lit(TABLE_EVENT_TYPE[name])) for name in SOURCES]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    _folded(_event_parts(events)).write.parquet(table_path(folder, PARTS))
    spark.createDataFrame([], FILES_SCHEMA).write.parquet(table_path(folder, FILES))
    _publish(spark, [folder], made_from)
    return [folder]


def _apply(lines: DataFrame, folders: list[str], root: str, made_from: str) -> tuple[list[str], DataFrame]:
    """Folds the files that are new in ``lines`` into the table; returns its folders and the sessions of all of ``lines``."""
    spark, folder = lines.sparkSession, new_version(root)
    events = _event_parts(telemetry.accepted(telemetry.decode(lines)), "file_name")
    _folded(events, "file_name").write.parquet(table_path(folder, DROP))
    drop = _read(spark, [folder], DROP, f"{FILES_SCHEMA}, {PARTS_SCHEMA}")
    applied = _read(spark, folders, FILES, FILES_SCHEMA)
    files = lines.select("file_name").distinct().join(applied, "file_name", "left_anti")
    if not files.isEmpty():
        parts = drop.join(files, "file_name", "left_semi").drop("file_name")
        if len(folders) >= MAX_FOLDERS:
            parts, files = parts.unionByName(_read(spark, folders, PARTS, PARTS_SCHEMA)), files.unionByName(applied)
            folders = []
        _folded(parts).write.parquet(table_path(folder, PARTS))
        files.write.parquet(table_path(folder, FILES))
        folders = [*folders, folder]
        _publish(spark, folders, made_from)
    return folders, drop.select("session_id").distinct()


def _sessions(parts: DataFrame, employees: DataFrame) -> DataFrame:
    """The rows of ``session_stats`` from partial results, and whether any of a session's has ``in_drop`` set."""
    people = employees.select(F.col("email").alias("user_email"), "practice", "level", "location", F.lit(True).alias("known"))
    requests = list(SUMS)[:5]
    first = F.struct("start_time", "user_email", "practice", "level", "location")
    sessions = parts.join(people, "user_email", "left").groupBy("session_id").agg(
        F.min(F.when(F.col("known"), first)).alias("first"),
        F.max(F.when(F.col("known"), F.col("end_time"))).alias("end_time"),
        *[F.sum(F.when(F.col("known"), F.col(name))).alias(name) for name in requests],
        *[F.sum(name).alias(name) for name in list(SUMS)[5:]],
        F.max("in_drop").alias("in_drop"),
    )
    rows = sessions.where("first is not null").select("first.*", *[name for name in sessions.columns if name != "first"])
    return rows.withColumns(
        {"total_cost": F.col("total_cost").cast("double"), "duration_minutes": minutes_1dp("start_time", "end_time")}
    ).select(*STATS_COLUMNS, "in_drop")


def session_table_update(history: Tables, lines: DataFrame, root: str, made_from: str = "") -> DataFrame:
    """Folds a raw drop into the table of sessions kept below ``root``; returns the whole table afterwards.

    It has the rows of ``session_stats`` over the history followed by all drops
    applied so far, and ``in_drop``: whether ``lines`` hold a request, prompt or
    tool result of the session. Files that were applied before are left out.
    ``made_from`` names the state of the history; for a new state the table starts
    again from the history, without any applied file.
    """
    spark = lines.sparkSession
    version = current_version(spark, root, made_from)
    folders = _folders(spark, version) if version else _start(history, root, made_from)
    folders, touched = _apply(lines, folders, root, made_from)
    kept = _read(spark, folders, PARTS, PARTS_SCHEMA).withColumn("in_drop", F.lit(False))
    marked = kept.unionByName(touched.withColumn("in_drop", F.lit(True)), allowMissingColumns=True)
    return _sessions(marked, history.employees)


def _with_drop(table: str) -> str:
    columns = {
        "api_requests": "session_id, user_email, timestamp, cost_usd, input_tokens, output_tokens, cache_read_tokens",
        "user_prompts": "session_id",
        "tool_results": "session_id, success",
    }[table]
    return (
        f"{table} AS (SELECT {columns} FROM main.{table} UNION ALL "
        f"SELECT {columns} FROM decoded WHERE event_type = '{TABLE_EVENT_TYPE[table]}')"
    )


SESSION_TABLE_UPDATE_SQL = f"""{telemetry.DECODE_SQL},
{', '.join(map(_with_drop, SOURCES))}
SELECT *, session_id IN (SELECT session_id FROM decoded
                         WHERE event_type IN ('api_request', 'user_prompt', 'tool_result')) AS in_drop
FROM ({SESSION_STATS_SQL})
"""
