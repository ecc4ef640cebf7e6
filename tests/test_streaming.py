"""Streams give the batch results, whatever the micro-batches and restarts."""

import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from telemetry_spark import jobs
from telemetry_spark.schemas import TELEMETRY_LINES
from telemetry_spark.sources import telemetry
from telemetry_spark.streaming import ingest as streams
from telemetry_spark.tables import FACT_TABLES, table_path
from tests.test_files import _event


@pytest.fixture(scope="module")
def landing(spark, sf001, tmp_path_factory):
    """The raw lines split into one Parquet file per source file, as a landing folder would hold them."""
    lines = spark.read.schema(TELEMETRY_LINES).parquet(f"{sf001}/telemetry_lines.parquet")
    staging = tmp_path_factory.mktemp("landing-src")
    files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    parts = []
    for i, name in enumerate(files):
        path = str(staging / f"part{i}")
        lines.filter(F.col("file_name") == name).coalesce(1).write.parquet(path)
        parts.append(path)
    return lines, parts


def _copy(spark, src, dest_dir, index):
    df = spark.read.schema(TELEMETRY_LINES).parquet(src)
    tmp = f"{dest_dir}/_tmp{index}"
    df.coalesce(1).write.parquet(tmp)
    part = glob.glob(f"{tmp}/part-*.parquet")[0]
    os.rename(part, f"{dest_dir}/telemetry_lines-{index:03d}.parquet")


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_ingest_with_restarts_equals_batch(spark, landing, tmp_path):
    lines, parts = landing
    land = tmp_path / "land"
    land.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _copy(spark, parts[0], str(land), 0)
    streams.stream_ingest(streams.read_lines_stream(spark, str(land), files_per_batch=1), out, ckpt)
    for i, p in enumerate(parts[1:], start=1):
        _copy(spark, p, str(land), i)
    streams.stream_ingest(streams.read_lines_stream(spark, str(land), files_per_batch=1), out, ckpt)
    streams.stream_ingest(streams.read_lines_stream(spark, str(land), files_per_batch=1), out, ckpt)
    got = streams.read_stream_table(spark, out, "decoded_events", telemetry.DECODED_EVENT_COLUMNS)
    want = telemetry.decoded_events(telemetry.decode(lines))
    cols = telemetry.DECODED_EVENT_COLUMNS
    assert _rows(got, cols) == _rows(want, cols)
    for table in FACT_TABLES:
        n = spark.read.parquet(table_path(out, table)).count()
        assert n == telemetry.fact_rows(telemetry.decode(lines), table).count()
    rejects = spark.read.parquet(table_path(out, "ingest_rejects")).count()
    assert rejects == telemetry.ingest_rejects(telemetry.decode(lines)).count()


@pytest.mark.parametrize("every", [2, streams.SNAPSHOT_EVERY])
def test_running_aggregates_with_restarts_equal_batch(spark, landing, tmp_path, monkeypatch, every):
    monkeypatch.setattr(streams, "SNAPSHOT_EVERY", every)
    lines, parts = landing
    land = tmp_path / "land"
    land.mkdir()
    _copy(spark, parts[0], str(land), 0)
    out = str(tmp_path / "out")
    daily_ck, sess_ck = str(tmp_path / "ck1"), str(tmp_path / "ck2")
    def src():
        return streams.read_lines_stream(spark, str(land), files_per_batch=1)

    streams.stream_daily_cost_by_model(src(), out, daily_ck)
    streams.stream_session_activity(src(), out, sess_ck)
    for i, p in enumerate(parts[1:], start=1):
        _copy(spark, p, str(land), i)
    daily = streams.stream_daily_cost_by_model(src(), out, daily_ck)
    sessions = streams.stream_session_activity(src(), out, sess_ck)

    decoded = telemetry.decode(lines)
    req = telemetry.fact_rows(decoded, "api_requests")
    want = req.groupBy("event_date", "model").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("cost_usd").cast("decimal(38,12)")).cast("double").alias("c")
    )
    w = {(r["event_date"], r["model"]): (r["n"], r["c"]) for r in want.collect()}
    g = {(r["event_date"], r["model"]): (r["request_count"], r["total_cost"]) for r in daily.collect()}
    assert g == w
    ev = telemetry.accepted(decoded)
    want_s = ev.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"))
    ws = {r["session_id"]: (r["n"], r["t0"]) for r in want_s.collect()}
    gs = {
        r["session_id"]: (r["request_count"] + r["prompt_count"] + r["tool_use_count"] + r["error_count"], r["first_event"])
        for r in sessions.collect()
    }
    assert set(gs) == set(ws)
    last = len(parts) - 1
    kept = streams.since_snapshot(spark, f"{out}/session_activity_updates.parquet", last)
    assert {r["batch_id"] for r in kept.select("batch_id").distinct().collect()} == set(range(last // every * every, last + 1))
    decisions = Counter(r["session_id"] for r in ev.filter(F.col("event_type") == "tool_decision").collect())
    for sid, (n, t0) in ws.items():
        assert gs[sid][0] + decisions.get(sid, 0) == n and gs[sid][1] == t0


def test_jsonl_landing_stream_equals_batch_decode(spark, landing, tmp_path):
    """Raw JSONL files streamed as text decode to the same events as a batch read of them."""
    from telemetry_spark.sources.files import read_log_lines

    lines, _ = landing
    land = tmp_path / "jsonl"
    land.mkdir()
    rows = lines.orderBy("line_no").collect()
    half = len(rows) // 2
    (land / "a.jsonl").write_text("\n".join(r["line"] for r in rows[:half]) + "\n", encoding="utf-8")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streams.stream_ingest(streams.read_jsonl_stream(spark, str(land)), out, ckpt)
    (land / "b.jsonl").write_text("\n".join(r["line"] for r in rows[half:]) + "\n", encoding="utf-8")
    streams.stream_ingest(streams.read_jsonl_stream(spark, str(land)), out, ckpt)
    got = streams.read_stream_table(spark, out, "decoded_events", telemetry.DECODED_EVENT_COLUMNS)
    want = telemetry.decoded_events(telemetry.decode(read_log_lines(spark, str(land))))
    cols = telemetry.DECODED_EVENT_COLUMNS
    assert _rows(got, cols) == _rows(want, cols)
    assert _rows(got, cols) == _rows(telemetry.decoded_events(telemetry.decode(lines)), cols)


@pytest.fixture
def parted_store(spark, tmp_path):
    """A store whose lines are a folder of two part files, with one made-up request in each."""
    lines = [json.dumps({"logEvents": [_event(i)]}) for i in range(2)]
    rows = spark.createDataFrame([(i, "a.jsonl", line) for i, line in enumerate(lines)], TELEMETRY_LINES)
    rows.write.parquet(table_path(str(tmp_path), "telemetry_lines"))
    return str(tmp_path)


def test_daily_cost_of_a_folder_of_part_files(spark, parted_store):
    (row,) = jobs.stream_daily_cost_by_model(spark, parted_store).collect()
    assert (row.model, row.request_count, row.total_cost) == ("m1", 2, 1.0)


def test_ingest_of_a_folder_of_part_files(spark, parted_store):
    assert {row.event_id for row in jobs.stream_ingest(spark, parted_store).collect()} == {"0", "1"}


def test_session_activity_of_a_folder_of_part_files(spark, parted_store):
    (row,) = jobs.stream_session_activity(spark, parted_store).collect()
    assert (row.session_id, row.request_count, row.total_cost) == ("s1", 2, 1.0)
