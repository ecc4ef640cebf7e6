"""The Spark decoder agrees with a line-by-line Python decoder on every raw line."""

from collections import Counter

import pytest

from telemetry_spark.schemas import TELEMETRY_LINES
from telemetry_spark.sources import telemetry
from tests.brute_decode import decode_line


def _event_key(r):
    return (r["event_id"], r["event_type"], r["session_id"], r["user_email"], r["timestamp"])


def _brute(rows):
    batches, ok, bad = 0, [], []
    for r in rows:
        b, good, rejects = decode_line(r["line_no"], r["line"])
        batches += b
        ok += good
        bad += rejects
    return batches, ok, bad


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_decoder_matches_brute_force(spark, store, request):
    folder = request.getfixturevalue(store)
    lines = spark.read.schema(TELEMETRY_LINES).parquet(f"{folder}/telemetry_lines.parquet")
    decoded = telemetry.decode(lines).cache()
    batches, ok, bad = _brute(lines.collect())

    events = telemetry.decoded_events(decoded).collect()
    key = _event_key
    assert Counter(key(r) for r in events) == Counter(key(r) for r in ok)

    rejects = telemetry.ingest_rejects(decoded).collect()
    assert Counter((r["line_no"], r["event_index"]) for r in rejects) == Counter(bad)

    counts = {r["item"]: r["count"] for r in telemetry.ingest_counts(decoded).collect()}
    assert counts["batches"] == batches
    assert counts["errors"] == len(bad)
    for et in telemetry.EVENT_TYPES:
        assert counts[et] == sum(1 for r in ok if r["event_type"] == et)
    decoded.unpersist()


@pytest.mark.parametrize("table", ["api_requests", "tool_decisions", "tool_results", "user_prompts", "api_errors"])
def test_fact_rows_match_brute_force(spark, sf001, table):
    from telemetry_spark.schemas import OWN_FIELDS, TABLE_EVENT_TYPE

    lines = spark.read.schema(TELEMETRY_LINES).parquet(f"{sf001}/telemetry_lines.parquet")
    rows = telemetry.fact_rows(telemetry.decode(lines), table).collect()
    _, ok, _ = _brute(lines.collect())
    cols = ["event_id", "session_id", "timestamp"] + [n for n, _ in OWN_FIELDS[table]]
    want = Counter(tuple(r.get(c) for c in cols) for r in ok if r["event_type"] == TABLE_EVENT_TYPE[table])
    got = Counter(tuple(r[c] for c in cols) for r in rows)
    assert got == want


def test_drop_partition_impact_matches_brute_force(spark, sf001):
    import datetime as dt
    import json

    lines = spark.read.schema(TELEMETRY_LINES).parquet(f"{sf001}/telemetry_lines.parquet")
    want = Counter()
    for r in lines.collect():
        _, ok, _ = decode_line(r["line_no"], r["line"])
        if not ok:
            continue
        batch = json.loads(r["line"])
        try:
            day = dt.date(int(batch["year"]), int(batch["month"]), int(batch["day"]))
        except (KeyError, TypeError, ValueError):
            day = None
        for e in ok:
            want[(e["event_date"], day)] += 1
    got = telemetry.drop_partition_impact(telemetry.decode(lines)).collect()
    assert {(r["event_date"], r["batch_date"]): r["event_count"] for r in got} == dict(want)
    for r in got:
        if r["batch_date"] is not None:
            assert r["days_late"] == (r["batch_date"] - r["event_date"]).days


def test_odd_line_shapes(spark):
    # made-up raw lines for the test: trailing white space, trailing junk, wrong JSON shapes
    good = '{"logEvents": []}'
    rows = [
        (1, "f", good + " \t\r"),
        (2, "f", good + " junk"),
        (3, "f", "[" + good + "]"),
        (4, "f", "{'logEvents': []}"),
        (5, "f", '{"logEvents": [{"id": "x", "message": "{\\"body\\": 1} \\t"}]}'),
        (6, "f", '{"logEvents": [{"id": "y", "message": "{} extra"}]}'),
    ]
    lines = spark.createDataFrame(rows, TELEMETRY_LINES)
    decoded = telemetry.decode(lines)
    counts = {r["item"]: r["count"] for r in telemetry.ingest_counts(decoded).collect()}
    brute = [decode_line(n, text) for n, _, text in rows]
    assert counts["batches"] == sum(b for b, _, _ in brute)
    got = sorted((r["line_no"], r["event_index"]) for r in telemetry.ingest_rejects(decoded).collect())
    want = sorted(x for _, _, bad in brute for x in bad)
    assert got == want


def test_only_utc_timestamps_are_accepted_and_missing_ids_replaced(spark):
    import json

    # made-up events for the test: one timestamp per accepted form, plus refused ones
    stamps = [
        "2026-11-30T23:30:00.000Z",
        "2026-11-30T23:30:00+01:00",
        "2026-12-01T00:30:00.5+00:00",
        "2026-11-30 23:30:00",
        "2026-11-30T23:30",
        "2026-11-30T23:30:00.1234567Z",
        "2026-11-31T10:00:00Z",
        "30/11/2026 10:00",
    ]
    resource = {k: "x" for k in telemetry.RESOURCE_KEYS}
    events = []
    for i, stamp in enumerate(stamps):
        attrs = {
            "event.timestamp": stamp, "session.id": "s", "user.email": "u@x", "user.id": "u",
            "user.account_uuid": "a", "organization.id": "o", "terminal.type": "t", "prompt_length": "5",
        }
        msg = {"body": "codeagent.user_prompt", "attributes": attrs, "scope": {"name": "n", "version": "1"}, "resource": resource}
        events.append({"id": str(i), "timestamp": 0, "message": json.dumps(msg)})
    events += [{"message": events[0]["message"]}, {"id": None, "message": events[2]["message"]}]
    line = json.dumps({"logEvents": events})
    lines = spark.createDataFrame([(1, "f", line)], TELEMETRY_LINES)
    got = {r["event_id"]: (r["timestamp"], r["event_date"]) for r in telemetry.decoded_events(telemetry.decode(lines)).collect()}
    _, ok, bad = decode_line(1, line)
    want = {r["event_id"]: (r["timestamp"], r["event_date"]) for r in ok}
    assert got == want
    assert len(bad) == len(events) - len(ok)
    assert {key for key in want if len(key) < 64} == {"0", "2", "5"} and len(want) == 5


def test_only_whole_json_objects_count(spark, sf001):
    """One stray value costs no sibling, and text around an object makes it a reject. The broken lines are made up for the test."""
    import json

    stored = spark.read.schema(TELEMETRY_LINES).parquet(f"{sf001}/telemetry_lines.parquet").orderBy("line_no").collect()
    good = next(r["line"] for r in stored if len(decode_line(1, r["line"])[1]) >= 5 and not decode_line(1, r["line"])[2])
    batch = json.loads(good)
    first, rest = batch["logEvents"][0], batch["logEvents"][1:]
    changed = lambda **keys: json.dumps({**batch, **keys})
    broken = [
        changed(logEvents=[*batch["logEvents"], 5]), changed(logEvents=["x", *batch["logEvents"]]), changed(logEvents=[None, [], first]),
        good + good, good + " " + good, good + "," + good, good + "}", good + " 7", good[:-1] + ', "extra": NaN}', "[" + good + "]", "", "5", "null",
        changed(logEvents=[{**first, "message": json.loads(first["message"])}, *rest]),
        changed(logEvents=[{**first, "message": first["message"] * 2}, *rest]), changed(logEvents=[{**first, "message": first["message"] + "}"}, *rest]),
        changed(logEvents={"a": 1}), changed(logEvents=None), changed(logEvents=[]),
    ]
    rows = [(i, "made-up", line) for i, line in enumerate(broken)]
    lines = spark.createDataFrame(rows, "line_no long, file_name string, line string")
    decoded = telemetry.decode(lines).cache()
    batches, ok, bad = _brute([dict(line_no=i, line=line) for i, _, line in rows])
    assert Counter(map(_event_key, telemetry.decoded_events(decoded).collect())) == Counter(map(_event_key, ok))
    assert Counter((r["line_no"], r["event_index"]) for r in telemetry.ingest_rejects(decoded).collect()) == Counter(bad)
    assert decoded.where("kind = 'batch'").count() == batches
