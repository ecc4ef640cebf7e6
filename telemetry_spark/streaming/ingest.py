"""Continuous ingest and running aggregates over raw log lines read as a stream.

The decoder is stateless, so the same column expressions that load a batch
also decode a stream. Outputs are written with ``foreachBatch``: each
micro-batch writes its rows under its own ``batch_id`` folder with overwrite,
so a batch replayed after a failure replaces its own output instead of
adding to it. Together with the query checkpoint (which records the source
files already read) this gives exactly-once tables across stops and
restarts.

The two running aggregates keep their state in the checkpoint and run in
update mode: each micro-batch writes the keys it changed, and the current
value of a key is its row from the latest batch; now and then a batch writes
all keys, so that readers need only the newest batches. No watermark is set, so a
late event, however late, updates its own day or session; the state grows
with the number of keys (days x models, or sessions), and a large history
should use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark.functions.exprs import money_sum
from telemetry_spark.schemas import TELEMETRY_LINES
from telemetry_spark.session import use_utc
from telemetry_spark.sources import telemetry
from telemetry_spark.tables import FACT_TABLES, table_path


#: Most files in one micro-batch, so that a long backlog is taken in steps.
FILES_PER_BATCH = 1000


def read_lines_stream(
    spark: SparkSession, folder: str, pattern: str = "telemetry_lines*.parquet", files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Raw lines as a stream from the Parquet tables in ``folder`` matching ``pattern``: single files, or folders of part files."""
    use_utc(spark)
    reader = spark.readStream.schema(TELEMETRY_LINES).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def read_jsonl_stream(spark: SparkSession, folder: str, pattern: str = "*.jsonl", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw JSONL files landing in ``folder`` as a stream of lines.

    A text stream has no line numbers, so ``line_no`` is null; ``file_name``
    still names the file each line came from.
    """
    use_utc(spark)
    reader = spark.readStream.option("pathGlobFilter", pattern).option("lineSep", "\n")
    text = reader.option("maxFilesPerTrigger", files_per_batch).text(folder)
    return text.select(
        F.lit(None).cast("long").alias("line_no"),
        F.col("_metadata.file_path").alias("file_name"),
        F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
    )


def _write_batch_part(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def stream_ingest(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Decodes a stream of raw lines into the five fact tables, the decoded events and the rejects.

    Runs until the available input is processed (``availableNow``); a later
    call resumes from the checkpoint and processes only new files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Decoded here and not in the stream: Spark derives constraints from a stream's
        # plan for every batch, which takes minutes for as many columns as these.
        decoded = telemetry.decode(batch).persist()
        try:
            for table in FACT_TABLES:
                rows = telemetry.fact_rows(decoded, table).hint("rebalance", "event_date")
                _write_batch_part(rows, table_path(out_dir, table), batch_id, ("event_date",))
            _write_batch_part(telemetry.decoded_events(decoded), table_path(out_dir, "decoded_events"), batch_id)
            _write_batch_part(telemetry.ingest_rejects(decoded), table_path(out_dir, "ingest_rejects"), batch_id)
        finally:
            decoded.unpersist()

    query = (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream_table(spark: SparkSession, out_dir: str, name: str, columns: list[str]) -> DataFrame:
    """A table written by a stream, without its ``batch_id`` folders."""
    return spark.read.parquet(table_path(out_dir, name)).select(*columns)


#: Every so many micro-batches of a running aggregate write all keys, not only the changed ones.
#: It must stay the same for as long as an output folder is in use.
SNAPSHOT_EVERY = 16


def since_snapshot(spark: SparkSession, out_path: str, last: int) -> DataFrame:
    """All that a running aggregate has written from its newest whole state up to the micro-batch ``last``."""
    return spark.read.parquet(out_path).where(F.col("batch_id").between(last // SNAPSHOT_EVERY * SNAPSHOT_EVERY, last))


def _newest(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that has it."""
    rest = [c for c in updates.columns if c not in (*keys, "batch_id")]
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("latest")).select(*keys, "latest.*")


def _run_updates(agg: DataFrame, out_path: str, checkpoint: str, keys: list[str]) -> None:
    """Writes what each micro-batch changes, and the whole state every ``SNAPSHOT_EVERY`` of them.

    So a reader needs ``SNAPSHOT_EVERY`` micro-batches at most, however long the
    stream has run. Older folders can be removed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            earlier = since_snapshot(batch.sparkSession, out_path, batch_id - 1)
            batch = _newest(batch.withColumn("batch_id", F.lit(batch_id)).unionByName(earlier), keys)
        _write_batch_part(batch, out_path, batch_id)

    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_state(spark: SparkSession, out_path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current value of every key."""
    last = spark.read.parquet(out_path).agg(F.max("batch_id")).first()[0] or 0
    return _newest(since_snapshot(spark, out_path, last), keys).select(*columns)


DAILY_MODEL_COLUMNS = ["event_date", "model", "request_count", "total_cost", "input_tokens", "output_tokens"]


def daily_cost_by_model_updates(lines: DataFrame) -> DataFrame:
    """Running request count, cost and tokens per (event date, model) over a line stream."""
    req = telemetry.fact_rows(telemetry.decode(lines), "api_requests")
    return req.groupBy("event_date", "model").agg(
        F.count(F.lit(1)).alias("request_count"),
        money_sum("cost_usd").alias("_cost"),
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
    ).select(
        "event_date", "model", "request_count", F.col("_cost").cast("double").alias("total_cost"), "input_tokens", "output_tokens"
    )


def stream_daily_cost_by_model(lines: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Runs the daily cost aggregate over the available input and returns its current state."""
    path = table_path(out_dir, "daily_cost_by_model_updates")
    _run_updates(daily_cost_by_model_updates(lines), path, checkpoint, ["event_date", "model"])
    return latest_state(lines.sparkSession, path, ["event_date", "model"], DAILY_MODEL_COLUMNS).orderBy(
        "event_date", "model"
    )


SESSION_ACTIVITY_COLUMNS = [
    "session_id",
    "first_event",
    "last_event",
    "request_count",
    "prompt_count",
    "tool_use_count",
    "error_count",
    "total_cost",
]


def session_activity_updates(lines: DataFrame) -> DataFrame:
    """Running per-session activity over all accepted events of a line stream."""
    ev = telemetry.accepted(telemetry.decode(lines))
    kind = F.col("event_type")
    return ev.groupBy("session_id").agg(
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.count_if(kind == "api_request").alias("request_count"),
        F.count_if(kind == "user_prompt").alias("prompt_count"),
        F.count_if(kind == "tool_result").alias("tool_use_count"),
        F.count_if(kind == "api_error").alias("error_count"),
        money_sum(F.when(kind == "api_request", F.col("cost_usd"))).alias("_cost"),
    ).select(
        *SESSION_ACTIVITY_COLUMNS[:-1],
        F.coalesce(F.col("_cost"), F.lit(0).cast("decimal(38,12)")).cast("double").alias("total_cost"),
    )


def stream_session_activity(lines: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Runs the per-session aggregate over the available input and returns its current state."""
    path = table_path(out_dir, "session_activity_updates")
    _run_updates(session_activity_updates(lines), path, checkpoint, ["session_id"])
    return latest_state(lines.sparkSession, path, ["session_id"], SESSION_ACTIVITY_COLUMNS)


STREAM_DAILY_COST_BY_MODEL_SQL = telemetry.DECODE_SQL + """
SELECT event_date, model, COUNT(*) AS request_count, CAST(SUM(CAST(cost_usd AS DECIMAL(38,12))) AS DOUBLE) AS total_cost,
       CAST(SUM(input_tokens) AS BIGINT) AS input_tokens, CAST(SUM(output_tokens) AS BIGINT) AS output_tokens
FROM decoded WHERE event_type = 'api_request' GROUP BY event_date, model ORDER BY event_date, model
"""

STREAM_SESSION_ACTIVITY_SQL = telemetry.DECODE_SQL + """
SELECT session_id, MIN(timestamp) AS first_event, MAX(timestamp) AS last_event,
       COUNT(*) FILTER (WHERE event_type = 'api_request') AS request_count,
       COUNT(*) FILTER (WHERE event_type = 'user_prompt') AS prompt_count,
       COUNT(*) FILTER (WHERE event_type = 'tool_result') AS tool_use_count,
       COUNT(*) FILTER (WHERE event_type = 'api_error') AS error_count,
       CAST(COALESCE(SUM(CAST(cost_usd AS DECIMAL(38,12))) FILTER (WHERE event_type = 'api_request'), 0) AS DOUBLE)
         AS total_cost
FROM decoded GROUP BY session_id
"""
