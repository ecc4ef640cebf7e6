"""Whole and incremental loads: reruns change nothing, counts match a Python decoder."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from telemetry_spark.schemas import STAFF_DIRECTORY, TELEMETRY_LINES
from telemetry_spark.sources.versions import current_version
from telemetry_spark.sources import ingest, staff
from telemetry_spark.tables import FACT_TABLES, load_tables, table_path
from tests.brute_decode import decode_line

TYPE_OF = {
    "api_requests": "api_request",
    "tool_decisions": "tool_decision",
    "tool_results": "tool_result",
    "user_prompts": "user_prompt",
    "api_errors": "api_error",
}


def _read(spark, folder, name):
    return spark.read.schema(TELEMETRY_LINES if name == "telemetry_lines" else STAFF_DIRECTORY).parquet(
        f"{folder}/{name}.parquet"
    )


def _brute_counts(lines):
    ok = []
    for r in lines.collect():
        ok += decode_line(r["line_no"], r["line"])[1]
    return Counter(r["event_type"] for r in ok), ok


def _table_rows(spark, store, table):
    return sorted(tuple(r) for r in ingest.written_store(spark, store).fact(table).collect())


def test_whole_load_is_repeatable_and_reconciles(spark, sf001, tmp_path):
    out = str(tmp_path / "store")
    lines, directory = _read(spark, sf001, "telemetry_lines"), _read(spark, sf001, "staff_directory")
    first = {r["table_name"]: r for r in ingest.telemetry_ingest(directory, lines, out).collect()}
    snapshot = {t: _table_rows(spark, out, t) for t in FACT_TABLES}
    second = {r["table_name"]: r for r in ingest.telemetry_ingest(directory, lines, out).collect()}
    assert first == second
    for t in FACT_TABLES:
        assert _table_rows(spark, out, t) == snapshot[t]
    want, ok = _brute_counts(lines)
    for t in FACT_TABLES:
        assert first[t]["row_count"] == want[TYPE_OF[t]]
    assert first["total"]["row_count"] == len(ok)
    expected_cost = sum(r["cost_usd"] for r in ok if r["event_type"] == "api_request")
    assert first["api_requests"]["total_cost"] == pytest.approx(expected_cost, rel=1e-12)
    # the reject table holds every rejected line and event
    rejects = spark.read.parquet(table_path(current_version(spark, out), "ingest_rejects")).count()
    bad = sum(len(decode_line(r["line_no"], r["line"])[2]) for r in lines.collect())
    assert rejects == bad


def test_whole_load_refuses_repeated_email_and_writes_nothing(spark, odd, tmp_path):
    out = tmp_path / "store"
    with pytest.raises(staff.DuplicateEmployeeError):
        ingest.telemetry_ingest(_read(spark, odd, "staff_directory"), _read(spark, odd, "telemetry_lines"), str(out))
    assert not out.exists()


def test_incremental_append_is_idempotent(spark, sf001, tmp_path):
    store = str(tmp_path / "increments")
    history = load_tables(spark, sf001)
    lines = _read(spark, sf001, "telemetry_lines")
    first = sorted(tuple(r) for r in ingest.incremental_ingest(history, lines, store).collect())
    again = sorted(tuple(r) for r in ingest.incremental_ingest(history, lines, store).collect())
    assert first == again
    want, _ = _brute_counts(lines)
    added = Counter()
    for table, day, n_added, n_total in first:
        added[table] += n_added
        base = history.fact(table).filter(F.col("event_date") == F.lit(day)).count()
        assert n_total == base + n_added
    assert {t: added[t] for t in FACT_TABLES} == {t: want[TYPE_OF[t]] for t in FACT_TABLES}
    for t in FACT_TABLES:
        assert ingest.appended_rows(spark, store, t).count() == want[TYPE_OF[t]]


def _names(files):
    return sorted(r["file_name"] for r in files.collect())


def test_incremental_append_resumes_after_a_partial_run(spark, sf001, tmp_path):
    """A run that stopped after the first file applies only the rest next time."""
    store = str(tmp_path / "increments")
    lines = _read(spark, sf001, "telemetry_lines")
    files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    applied = ingest.append_drop(lines.filter(F.col("file_name") == files[0]), store)
    assert _names(applied) == files[:1]
    rest = ingest.append_drop(lines, store)
    assert _names(rest) == files[1:]
    assert _names(ingest.append_drop(lines, store)) == []
    want, _ = _brute_counts(lines)
    for t in FACT_TABLES:
        assert ingest.appended_rows(spark, store, t).count() == want[TYPE_OF[t]]


def test_incremental_append_survives_a_crash_before_it_finishes(spark, sf001, tmp_path, monkeypatch):
    """Rows of an unfinished load stay invisible and are replaced, not duplicated, by the next run, whatever files it has."""
    store = str(tmp_path / "increments")
    lines = _read(spark, sf001, "telemetry_lines")

    def crash(*args, **kwargs):
        raise RuntimeError("stopped before the load was marked as finished")

    with monkeypatch.context() as m:
        m.setattr(ingest, "_finish", crash)
        with pytest.raises(RuntimeError):
            ingest.append_drop(lines, store)
    assert all(ingest.appended_rows(spark, store, t).isEmpty() for t in FACT_TABLES)
    files = _names(lines.select("file_name").distinct())
    assert _names(ingest.append_drop(lines.filter(F.col("file_name") == files[-1]), store)) == files[-1:]
    assert _names(ingest.append_drop(lines, store)) == files[:-1]
    want, _ = _brute_counts(lines)
    for t in FACT_TABLES:
        assert ingest.appended_rows(spark, store, t).count() == want[TYPE_OF[t]]


def test_incremental_append_touches_only_its_dates(spark, sf001, tmp_path):
    import os

    store = str(tmp_path / "increments")
    lines = _read(spark, sf001, "telemetry_lines")
    ingest.append_drop(lines, store)
    _, ok = _brute_counts(lines)
    for table in FACT_TABLES:
        folder = table_path(store, table)
        assert [d for d in os.listdir(folder) if "=" in d] == ["load_id=1"]
        dates = {d.split("=", 1)[1] for d in os.listdir(f"{folder}/load_id=1") if d.startswith("event_date=")}
        want = {str(r["event_date"]) for r in ok if r["event_type"] == TYPE_OF[table]}
        assert dates == want
    before = {
        os.path.join(root, f): os.path.getmtime(os.path.join(root, f))
        for root, _, fs in os.walk(store)
        for f in fs
        if f.endswith(".parquet") and "_load_files" not in root
    }
    assert _names(ingest.append_drop(lines, store)) == []
    after = {
        os.path.join(root, f): os.path.getmtime(os.path.join(root, f))
        for root, _, fs in os.walk(store)
        for f in fs
        if f.endswith(".parquet") and "_load_files" not in root
    }
    assert after == before


def test_files_named_like_numbers(spark, sf0001, tmp_path):
    """File names that look like numbers stay text beside other names."""
    tables = load_tables(spark, sf0001)
    stored = spark.read.parquet(f"{sf0001}/telemetry_lines.parquet").limit(40)
    drop = stored.withColumn("file_name", F.lit("20261101")).unionByName(
        spark.createDataFrame([(10**9, "late.jsonl", "{}")], stored.select("line_no", "file_name", "line").schema), allowMissingColumns=True
    )
    found = ingest.incremental_ingest(tables, drop, str(tmp_path / "store"))
    assert found.where("added_rows > 0").count() > 0


def test_folders_do_not_grow_with_the_number_of_files(spark, sf0001, tmp_path):
    """One load of many files writes one folder per table and event date."""
    import os

    lines = _read(spark, sf0001, "telemetry_lines").withColumn("file_name", F.concat(F.lit("part-"), F.col("line_no").cast("string")))
    assert ingest.append_drop(lines, str(tmp_path / "store")).count() == lines.count()
    for table in FACT_TABLES:
        load = f"{table_path(str(tmp_path / 'store'), table)}/load_id=1"
        dates = ingest.appended_rows(spark, str(tmp_path / "store"), table).select("event_date").distinct().count()
        assert len([d for d in os.listdir(load) if "=" in d]) == dates
