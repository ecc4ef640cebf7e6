"""Reading the raw files: the staff CSV and JSONL log files, and a whole directory load."""

import json

import pytest

from telemetry_spark.sources import files, staff
from telemetry_spark.sources.versions import current_version
from telemetry_spark.tables import table_path

# Made-up directory rows for the test: a quoted comma, doubled quotes, a
# trailing empty field, a short line, a long line, columns in another order.
CSV = (
    "full_name,email,practice,level,location\n"
    '"Ann, B",a@x.example,Data,L1,\n'
    "Bob,b@x.example,Web\n"
    'Zoë,c@x.example,ML,L2,FR,extra\n'
    '"Dee ""D""",d@x.example,Ops,L10,US\n'
)


def _event(i, body="codeagent.api_request", cost="0.5"):
    # made-up telemetry event for the test
    attrs = {
        "event.timestamp": "2026-11-30T10:00:0%d.000Z" % i,
        "session.id": "s1",
        "user.email": "a@x.example",
        "user.id": "u",
        "user.account_uuid": "acc",
        "organization.id": "org",
        "terminal.type": "cli",
        "model": "m1",
        "cost_usd": cost,
        "duration_ms": "10",
        "input_tokens": "1",
        "output_tokens": "2",
        "cache_read_tokens": "3",
        "cache_creation_tokens": "4",
    }
    resource = {k: "x" for k in ("host.arch", "host.name", "os.type", "os.version", "service.name",
                                 "service.version", "user.practice", "user.profile", "user.serial")}
    msg = {"body": body, "attributes": attrs, "scope": {"name": "n", "version": "1.0"}, "resource": resource}
    return {"id": str(i), "timestamp": 0, "message": json.dumps(msg)}


def test_staff_csv_binds_by_name_and_keeps_empty_fields(spark, tmp_path):
    path = tmp_path / "employees.csv"
    path.write_text(CSV, encoding="utf-8")
    rows = {r["email"]: r for r in files.read_staff_csv(spark, str(path)).collect()}
    assert rows["a@x.example"]["full_name"] == "Ann, B" and rows["a@x.example"]["location"] == ""
    assert rows["b@x.example"]["level"] is None and rows["b@x.example"]["location"] is None
    assert rows["c@x.example"]["location"] == "FR"
    assert rows["d@x.example"]["full_name"] == 'Dee "D"'
    load = staff.load_staff_directory(files.read_staff_csv(spark, str(path)))
    assert load.skipped == 1 and load.employees.count() == 3


def test_staff_csv_without_a_column_is_an_error(spark, tmp_path):
    path = tmp_path / "employees.csv"
    path.write_text("email,full_name,practice,level\nx@y,X,P,L1\n", encoding="utf-8")
    with pytest.raises(ValueError):
        files.read_staff_csv(spark, str(path))


def test_directory_load(spark, tmp_path):
    data = tmp_path / "drop"
    data.mkdir()
    (data / "employees.csv").write_text(CSV, encoding="utf-8")
    batch = {"messageType": "DATA_MESSAGE", "year": 2026, "month": 11, "day": 30,
             "logEvents": [_event(1), _event(2, cost="-1"), _event(3, body="codeagent.other")]}
    lines = [json.dumps(batch), "", "not json", json.dumps({"logEvents": [_event(4)]})]
    (data / "telemetry_logs.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
    out = str(tmp_path / "store")
    rec = {r["table_name"]: r for r in files.ingest_directory(spark, str(data), out).collect()}
    assert rec["employees"]["row_count"] == 3
    assert rec["api_requests"]["row_count"] == 2 and rec["api_requests"]["total_cost"] == 1.0
    assert rec["session_summary"]["row_count"] == 1
    rejects = spark.read.parquet(table_path(current_version(spark, out), "ingest_rejects")).collect()
    assert len(rejects) == 4


def test_missing_file_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        files.ingest_directory(spark, str(tmp_path / "nowhere"), str(tmp_path / "out")).collect()
