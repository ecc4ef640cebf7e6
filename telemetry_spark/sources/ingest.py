"""Loading: raw directory and log lines into a store of Parquet tables.

``telemetry_ingest`` is the whole load. It validates the directory first (a
repeated email stops the load before anything is written), decodes the log
lines once into a staged decoded table partitioned by route (event type,
``reject`` or ``batch``), then writes the employees table, the five fact
tables partitioned by ``event_date`` and the reject table. These form a new
version of the store, which replaces the one before in a single step once all of
it is written; a load that stops half way changes nothing for readers. It
returns the reconciliation of what it wrote.

``append_drop`` adds a new raw drop to an existing store, restart-safe per
source file: all new files of a drop form one numbered load, whose rows are
written under the load and their ``event_date``. Readers see finished loads
only, so a load that stopped half way is simply done again. The number of
folders depends on the loads and event dates, not on the number of files.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_spark.operators.sessions import session_summary
from telemetry_spark.schemas import FACT_SCHEMAS, INGEST_REJECTS, TABLE_EVENT_TYPE
from telemetry_spark.sources import telemetry
from telemetry_spark.sources.staff import load_staff_directory
from telemetry_spark.sources.versions import current_version, new_version, publish, read_if_present
from telemetry_spark.functions.exprs import money_sum
from telemetry_spark.tables import FACT_TABLES, Tables, table_path

REJECT_ROUTE, BATCH_ROUTE = "reject", "batch"
STAGE = "_decoded"
FILES, FINISHED = "_load_files", "_finished_loads"
FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])
FINISHED_SCHEMA = T.StructType([T.StructField("load_id", T.LongType()), T.StructField("applied_at", T.TimestampType())])


def _route() -> F.Column:
    return (
        F.when(F.col("reason").isNotNull(), F.lit(REJECT_ROUTE))
        .when(F.col("kind") == F.lit(telemetry.BATCH), F.lit(BATCH_ROUTE))
        .otherwise(F.col("event_type"))
    )


def stage_decoded(lines: DataFrame, path: str) -> DataFrame:
    """Decodes ``lines`` once and writes the decoded frame partitioned by route.

    Returns the staged table; reading one route back touches only its folder.
    """
    decoded = telemetry.decode(lines).withColumn("route", _route()).hint("rebalance", "route")
    (
        decoded.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("route")
        .parquet(path)
    )
    return lines.sparkSession.read.parquet(path)


def _route_rows(staged: DataFrame, route: str) -> DataFrame:
    return staged.filter(F.col("route") == F.lit(route))


def staged_fact_rows(staged: DataFrame, table: str, *more: str) -> DataFrame:
    """Rows of one fact table, with ``more`` columns of the decoded frame if asked."""
    rows = _route_rows(staged, TABLE_EVENT_TYPE[table])
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMAS[table].fields], *more)


def staged_rejects(staged: DataFrame) -> DataFrame:
    return _route_rows(staged, REJECT_ROUTE).select(
        *[F.col(f.name).cast(f.dataType) for f in INGEST_REJECTS.fields]
    )


def write_fact(df: DataFrame, path: str) -> None:
    """Replaces a fact table, partitioned by ``event_date``.

    The rows are rebalanced on ``event_date`` first: adaptive execution then
    gives each date output tasks of the advisory size (splitting a heavy date
    across several), so a date gets a few large files instead of one small file
    per input split.
    """
    (
        df.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_fact(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads a written fact table back in its declared column order."""
    schema = FACT_SCHEMAS[table]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


RECONCILIATION_ORDER = ["employees", *FACT_TABLES, "total", "session_summary"]


def load_reconciliation(t: Tables) -> DataFrame:
    """Row counts per table, their total over the facts, and sessions with their cost.

    ``total_cost`` is given for ``api_requests`` and ``session_summary`` only.
    """
    parts = [t.employees.agg(F.lit("employees").alias("table_name"), F.count(F.lit(1)).alias("row_count"))]
    for name in FACT_TABLES:
        df = t.fact(name)
        aggs = [F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")]
        if name == "api_requests":
            aggs.append(money_sum("cost_usd").alias("_cost"))
        parts.append(df.agg(*aggs))
    parts.append(
        session_summary(t).agg(
            F.lit("session_summary").alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum(F.col("total_cost").cast("decimal(38,12)")).alias("_cost"),
        )
    )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    facts = rows.filter(F.col("table_name").isin(list(FACT_TABLES))).agg(
        F.lit("total").alias("table_name"), F.sum("row_count").alias("row_count")
    )
    rows = rows.unionByName(facts, allowMissingColumns=True)
    cost = F.when(
        F.col("table_name").isin("api_requests", "session_summary"),
        F.coalesce(F.col("_cost"), F.lit(0).cast("decimal(38,12)")).cast("double"),
    )
    order = F.array_position(F.array(*[F.lit(n) for n in RECONCILIATION_ORDER]), F.col("table_name"))
    return rows.select("table_name", F.col("row_count").cast("long"), cost.alias("total_cost")).orderBy(order)


def telemetry_ingest(staff: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """The whole load as the new version of the store in ``out_dir``; returns the reconciliation of its tables.

    Fails, writing nothing, when the directory repeats an employee email.
    """
    spark = lines.sparkSession
    load, version = load_staff_directory(staff), new_version(out_dir)
    staged = stage_decoded(lines, table_path(version, STAGE))
    writes = [
        lambda: load.employees.write.parquet(table_path(version, "employees")),
        lambda: staged_rejects(staged).write.parquet(table_path(version, "ingest_rejects")),
    ]
    for table in FACT_TABLES:
        writes.append(lambda table=table: write_fact(staged_fact_rows(staged, table), table_path(version, table)))
    # The tables are independent projections of the staged frame, so their
    # write jobs are submitted together and share the cluster.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    publish(spark, version)
    return load_reconciliation(written_store(spark, out_dir))


def written_store(spark: SparkSession, out_dir: str) -> Tables:
    """The tables of the last finished load, with its validated employees as the dimension."""
    version = current_version(spark, out_dir)
    if version is None:
        raise FileNotFoundError(f"no finished load in {out_dir}")
    employees = spark.read.parquet(table_path(version, "employees")).select(
        "email", "full_name", "practice", "level", "location"
    )
    facts = {name: read_fact(spark, table_path(version, name), name) for name in FACT_TABLES}
    return Tables(**facts, staff_directory=employees, _employees=employees)


def _last_load(spark: SparkSession, store_dir: str) -> int:
    """Number of the last finished load, 0 before the first."""
    finished = read_if_present(spark, table_path(store_dir, FINISHED), FINISHED_SCHEMA)
    return 0 if finished is None else finished.agg(F.max("load_id")).first()[0] or 0


def _load_path(store_dir: str, name: str, load: int) -> str:
    return f"{table_path(store_dir, name)}/load_id={load}"


def _of_finished_loads(spark: SparkSession, store_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A table of the store without what an unfinished load has left in it."""
    found = read_if_present(spark, table_path(store_dir, name), T.StructType([*schema.fields, T.StructField("load_id", T.LongType())]))
    if found is None:
        return spark.createDataFrame([], schema)
    return found.where(F.col("load_id") <= _last_load(spark, store_dir)).select(*schema.names)


def append_drop(lines: DataFrame, store_dir: str) -> DataFrame:
    """Appends the accepted events of a raw drop to the store; returns the ``file_name`` of each file applied now.

    Files of finished loads are skipped. The others form one load: their names
    are written first, then their rows, then a single row that marks the load as
    finished. A load that stopped half way stays invisible, and the next one
    takes its number and replaces all that it left. Rejected events go to the
    store's reject table.
    """
    spark = lines.sparkSession
    load = _last_load(spark, store_dir) + 1
    applied = _of_finished_loads(spark, store_dir, FILES, FILES_SCHEMA)
    files_path = _load_path(store_dir, FILES, load)
    lines.select("file_name").distinct().join(applied, "file_name", "left_anti").write.mode("overwrite").parquet(files_path)
    files = spark.read.schema(FILES_SCHEMA).parquet(files_path)
    if files.isEmpty():
        return files
    staged = stage_decoded(lines.join(files, "file_name", "left_semi").select(lines.columns), table_path(store_dir, STAGE))
    for table in FACT_TABLES:
        write_fact(staged_fact_rows(staged, table, "file_name"), _load_path(store_dir, table, load))
    staged_rejects(staged).write.mode("overwrite").parquet(_load_path(store_dir, "ingest_rejects", load))
    _finish(spark, store_dir, load)
    return files


def _finish(spark: SparkSession, store_dir: str, load: int) -> None:
    """Makes a load visible, after all its rows are written: one row in one file, which appears as a whole."""
    applied_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    mark = spark.createDataFrame([(load, applied_at)], FINISHED_SCHEMA)
    mark.coalesce(1).write.mode("append").parquet(table_path(store_dir, FINISHED))


def appended_rows(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Rows appended to one fact table of the store, with the ``file_name`` they came from."""
    return _of_finished_loads(spark, store_dir, table, T.StructType([*FACT_SCHEMAS[table].fields, *FILES_SCHEMA.fields]))


def incremental_ingest(history: Tables, lines: DataFrame, store_dir: str) -> DataFrame:
    """Appends a raw drop to the history and reports the event dates it touched.

    The history's own tables are read, never rewritten: the appended rows live
    in ``store_dir`` and a fact table is its history plus its appended rows.
    Returns one row per fact table and event date that gained rows from the
    drop's files, with ``added_rows`` and the date's ``total_rows`` after the
    append. Running it again on the same drop appends nothing and returns the
    same rows.
    """
    spark = lines.sparkSession
    append_drop(lines, store_dir)
    drop_files = lines.select("file_name").distinct()
    out = None
    for table in FACT_TABLES:
        added = appended_rows(spark, store_dir, table)
        mine = added.join(drop_files, "file_name", "left_semi")
        gained = mine.groupBy("event_date").agg(F.count(F.lit(1)).alias("added_rows"))
        dates = gained.select("event_date")
        base = (
            history.fact(table)
            .join(dates, "event_date", "left_semi")
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("_base"))
        )
        appended = (
            added.join(dates, "event_date", "left_semi").groupBy("event_date").agg(F.count(F.lit(1)).alias("_app"))
        )
        part = (
            gained.join(base, "event_date", "left")
            .join(appended, "event_date", "left")
            .select(
                F.lit(table).alias("table_name"),
                "event_date",
                F.col("added_rows").cast("long"),
                (F.coalesce("_base", F.lit(0)) + F.coalesce("_app", F.lit(0))).cast("long").alias("total_rows"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out.orderBy("table_name", "event_date")


LOAD_RECONCILIATION_SQL = """
WITH e AS (
  SELECT email, full_name, practice, level, location FROM staff_directory
  WHERE email IS NOT NULL AND full_name IS NOT NULL AND practice IS NOT NULL
    AND level IS NOT NULL AND location IS NOT NULL
), s AS (
  SELECT r.session_id, SUM(CAST(r.cost_usd AS DECIMAL(38,12))) AS c
  FROM api_requests r JOIN e ON r.user_email = e.email GROUP BY r.session_id
), c AS (
  SELECT 1 AS k, 'employees' AS table_name, (SELECT COUNT(*) FROM e) AS row_count, CAST(NULL AS DOUBLE) AS total_cost
  UNION ALL SELECT 2, 'api_requests', (SELECT COUNT(*) FROM api_requests),
    CAST(COALESCE((SELECT SUM(CAST(cost_usd AS DECIMAL(38,12))) FROM api_requests), 0) AS DOUBLE)
  UNION ALL SELECT 3, 'tool_decisions', (SELECT COUNT(*) FROM tool_decisions), NULL
  UNION ALL SELECT 4, 'tool_results', (SELECT COUNT(*) FROM tool_results), NULL
  UNION ALL SELECT 5, 'user_prompts', (SELECT COUNT(*) FROM user_prompts), NULL
  UNION ALL SELECT 6, 'api_errors', (SELECT COUNT(*) FROM api_errors), NULL
)
SELECT table_name, row_count, total_cost FROM (
  SELECT * FROM c
  UNION ALL SELECT 7, 'total', (SELECT SUM(row_count) FROM c WHERE k BETWEEN 2 AND 6), NULL
  UNION ALL SELECT 8, 'session_summary', (SELECT COUNT(*) FROM s), CAST(COALESCE((SELECT SUM(c) FROM s), 0) AS DOUBLE)
) ORDER BY k
"""


_EMPLOYEES_SQL = """
SELECT email, full_name, practice, level, location FROM staff_directory
WHERE email IS NOT NULL AND full_name IS NOT NULL AND practice IS NOT NULL
  AND level IS NOT NULL AND location IS NOT NULL
"""

TELEMETRY_INGEST_SQL = telemetry.DECODE_SQL + f""",
e AS ({_EMPLOYEES_SQL}),
req AS (SELECT * FROM decoded WHERE event_type = 'api_request'),
s AS (SELECT r.session_id, SUM(CAST(r.cost_usd AS DECIMAL(38,12))) AS c
      FROM req r JOIN e ON r.user_email = e.email GROUP BY r.session_id),
c AS (
  SELECT 1 AS k, 'employees' AS table_name, (SELECT COUNT(*) FROM e) AS row_count, CAST(NULL AS DOUBLE) AS total_cost
  UNION ALL SELECT 2, 'api_requests', (SELECT COUNT(*) FROM req),
    CAST(COALESCE((SELECT SUM(CAST(cost_usd AS DECIMAL(38,12))) FROM req), 0) AS DOUBLE)
  UNION ALL SELECT 3, 'tool_decisions', (SELECT COUNT(*) FROM decoded WHERE event_type = 'tool_decision'), NULL
  UNION ALL SELECT 4, 'tool_results', (SELECT COUNT(*) FROM decoded WHERE event_type = 'tool_result'), NULL
  UNION ALL SELECT 5, 'user_prompts', (SELECT COUNT(*) FROM decoded WHERE event_type = 'user_prompt'), NULL
  UNION ALL SELECT 6, 'api_errors', (SELECT COUNT(*) FROM decoded WHERE event_type = 'api_error'), NULL
)
SELECT table_name, row_count, total_cost FROM (
  SELECT * FROM c
  UNION ALL SELECT 7, 'total', (SELECT COUNT(*) FROM decoded), NULL
  UNION ALL SELECT 8, 'session_summary', (SELECT COUNT(*) FROM s), CAST(COALESCE((SELECT SUM(c) FROM s), 0) AS DOUBLE)
) ORDER BY k
"""

INCREMENTAL_INGEST_SQL = telemetry.DECODE_SQL + """,
added AS (SELECT event_type, event_date, COUNT(*) AS n FROM decoded GROUP BY event_type, event_date),
stored AS (
  SELECT 'api_request' AS event_type, event_date, COUNT(*) AS n FROM api_requests GROUP BY event_date
  UNION ALL SELECT 'tool_decision', event_date, COUNT(*) FROM tool_decisions GROUP BY event_date
  UNION ALL SELECT 'tool_result', event_date, COUNT(*) FROM tool_results GROUP BY event_date
  UNION ALL SELECT 'user_prompt', event_date, COUNT(*) FROM user_prompts GROUP BY event_date
  UNION ALL SELECT 'api_error', event_date, COUNT(*) FROM api_errors GROUP BY event_date
),
names AS (
  SELECT * FROM (VALUES ('api_request', 'api_requests'), ('tool_decision', 'tool_decisions'),
    ('tool_result', 'tool_results'), ('user_prompt', 'user_prompts'), ('api_error', 'api_errors')) v(event_type, table_name)
)
SELECT names.table_name, a.event_date, a.n AS added_rows, a.n + COALESCE(s.n, 0) AS total_rows
FROM added a JOIN names USING (event_type)
LEFT JOIN stored s ON s.event_type = a.event_type AND s.event_date = a.event_date
ORDER BY table_name, event_date
"""
