"""Hand-computed cases of concurrent sessions, error incidents, cost drivers and tool chains, on made-up events."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetry_spark.functions import partitions
from telemetry_spark.operators import cost, errors, sessions, tools, turns
from telemetry_spark.schemas import FACT_SCHEMAS, STAFF_DIRECTORY
from telemetry_spark.tables import FACT_TABLES, Tables


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, day, hour, minute)


def tables(spark, staff=(), **events):
    """Tables with these events, given by the columns that matter; the others get a value of their type."""
    fill = {"string": "x", "bigint": 1, "double": 0.0}
    frames = {}
    for name in FACT_TABLES:
        rows = []
        for n, event in enumerate(events.get(name, [])):
            values = {"event_id": f"{name}-{n:03}", "event_date": event["timestamp"].date(), **event}
            rows.append(tuple(values.get(f.name, fill.get(f.dataType.simpleString())) for f in FACT_SCHEMAS[name]))
        frames[name] = spark.createDataFrame(rows, FACT_SCHEMAS[name])
    return Tables(**frames, staff_directory=spark.createDataFrame(list(staff), STAFF_DIRECTORY))


def test_concurrent_sessions_over_midnight(spark):
    t = tables(
        spark,
        user_prompts=[
            {"session_id": "long", "timestamp": at(2, 18)},
            {"session_id": "one event", "timestamp": at(2, 20)},
            {"session_id": "touches", "timestamp": at(2, 20)},
        ],
        api_errors=[
            {"session_id": "long", "timestamp": at(4, 6)},
            {"session_id": "touches", "timestamp": at(2, 21)},
            {"session_id": "next", "timestamp": at(2, 21)},
        ],
        tool_results=[{"session_id": "next", "timestamp": at(3, 0)}],
    )
    rows = [tuple(row) for row in sessions.concurrent_sessions(t).collect()]
    assert rows == [
        ("x", dt.date(2026, 11, 2), 4, 3, at(2, 20), pytest.approx((6 + 1 + 3) / 24)),
        ("x", dt.date(2026, 11, 3), 2, 2, at(3, 0), pytest.approx(1)),
        ("x", dt.date(2026, 11, 4), 1, 1, at(4, 0), pytest.approx(0.25)),
    ]


def test_incidents_join_hours_in_a_row(spark):
    def error(hour, user, status, **more):
        return {"model": "m", "timestamp": at(2, hour, 30), "user_email": user, "status_code": status, **more}

    again = {"event_id": "repeat"}
    t = tables(
        spark,
        api_requests=[{"model": "m", "timestamp": at(2, 9)} for _ in range(100)] + [{"model": "m", "timestamp": at(2, 10)}],
        api_errors=[error(9, "a", "429")] * 3  # 3 in 100: as usual
        + [error(10, "a", "500"), error(10, "b", "500"), error(10, "b", "429")]
        + [error(11, "a", "429"), error(11, "c", "x"), error(11, "c", "x1")]  # no request at all
        + [error(13, "a", "429"), error(13, "a", "429", **again), error(13, "a", "429", **again)],  # 2 events only
    )
    rows = [tuple(row) for row in errors.error_incidents(t).collect()]
    assert rows == [("m", at(2, 10), at(2, 12), 6, 1, 3, "429")]


def test_cost_drivers_add_up(spark):
    requests = [{"user_email": "a", "timestamp": at(day, 9), "cost_usd": 1.0} for day in range(1, 8)]
    requests += [{"user_email": user, "timestamp": at(day, 9), "cost_usd": 2.0} for day in range(8, 15) for user in ("a", "b", "z")]
    staff = [("a", "A", "Data", "L1", "NL"), ("b", "B", "Data", "L1", "NL")]
    found = {row["practice"]: tuple(row)[1:] for row in cost.cost_change_drivers(tables(spark, staff, api_requests=requests)).collect()}
    assert found == {"Data": (7.0, 28.0, 21.0, 7.0, 0.0, 14.0), None: (0.0, 14.0, 14.0, 14.0, 0.0, 0.0)}
    assert cost.cost_change_drivers(tables(spark, staff, api_requests=requests[:13])).isEmpty()


def test_chains_overlap_and_ignore_repeats(spark):
    def use(session, minute, tool, **more):
        return {"session_id": session, "timestamp": at(2, 9, minute), "tool_name": tool, **more}

    t = tables(
        spark,
        tool_results=[use("s", 0, "Read"), use("s", 1, "Read"), use("s", 2, "Read"), use("t", 0, "Read")]
        + [use("t", 5, "Edit", event_id="e"), use("t", 5, "Edit", event_id="e")],
    )
    rows = [(*[tool for tool in tuple(row)[:5] if tool], *tuple(row)[5:]) for row in tools.tool_chains(t).collect()]
    assert rows == [("Read", "Edit", 1, 1, 0.5), ("Read", "Read", 1, 2, 0.5), ("Read", "Read", "Read", 1, 1, 0.5)]
    assert tools.tool_chains(t, min_support=0.6).isEmpty()


def test_more_events_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    t = tables(spark, user_prompts=[{"session_id": f"s{n}", "timestamp": at(30, 9)} for n in range(400)])
    found = turns.prompt_turns(t).groupBy(F.spark_partition_id()).count().collect()
    assert len(found) > 20 and sum(row["count"] for row in found) == 400
