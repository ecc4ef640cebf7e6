"""Hand-computed cases for the rules that are easy to get wrong, on tiny made-up tables."""

import datetime as dt

import pytest

from telemetry_spark.operators import cost, overview, sessions, tools, users
from telemetry_spark.schemas import FACT_SCHEMAS, STAFF_DIRECTORY
from telemetry_spark.tables import Tables
from tests.compare import assert_same


def ts(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, 2, 10, minute, second)


@pytest.fixture(scope="module")
def tiny(spark):
    # made-up directory and events for the test
    staff = [
        ("amy@x", "Amy", "Data", "L10", "NL"),
        ("bob@x", "Bob", "Data", "L2", "US"),
        ("cat@x", "Cat", "Web", "L1", ""),
        ("dan@x", None, "Web", "L3", "FR"),  # a broken short line: skipped
    ]
    common = ("org", "1.0")

    def req(eid, sid, user, t, cost_usd, inp=10, out=20, cache=30):
        return (eid, sid, user, t, t.date(), "cli", *common, "m1", cost_usd, 100, inp, out, cache, 0)

    requests = [
        req("e1", "s1", "bob@x", ts(0), 0.5),
        req("e2", "s1", "amy@x", ts(0), 0.25),  # same instant: the lower email wins
        req("e3", "s1", "amy@x", ts(5, 31), 0.25),
        req("e4", "s2", "cat@x", ts(7), 1.0),  # one request: 0.0 minutes
        req("e5", "s3", "zed@x", ts(8), 2.0),  # not in the directory
        req("e5", "s3", "zed@x", ts(8), 2.0),  # replayed event: counts twice
    ]

    def res(eid, sid, success):
        return (eid, sid, "amy@x", ts(1), ts(1).date(), "cli", *common, "Bash", success, 5, "config", "accept", None)

    results = [res("r1", "s1", "true"), res("r2", "s1", "TRUE"), res("r3", "s1", "false"), res("r4", "s1", "")]
    prompts = [("p1", "s1", "amy@x", ts(0), ts(0).date(), "cli", *common, 12), ("p2", "s9", "zed@x", ts(0), ts(0).date(), "cli", *common, 3)]
    empty = {n: spark.createDataFrame([], FACT_SCHEMAS[n]) for n in ("tool_decisions", "api_errors")}
    return Tables(
        api_requests=spark.createDataFrame(requests, FACT_SCHEMAS["api_requests"]),
        tool_results=spark.createDataFrame(results, FACT_SCHEMAS["tool_results"]),
        user_prompts=spark.createDataFrame(prompts, FACT_SCHEMAS["user_prompts"]),
        staff_directory=spark.createDataFrame(staff, STAFF_DIRECTORY),
        **empty,
    )


def test_session_user_duration_and_counts(tiny):
    rows = {r["session_id"]: r for r in sessions.session_stats(tiny).collect()}
    assert set(rows) == {"s1", "s2"}  # s3 has no directory user
    s1 = rows["s1"]
    assert s1["user_email"] == "amy@x" and s1["level"] == "L10"
    assert s1["api_call_count"] == 3 and s1["total_cost"] == 1.0
    assert s1["duration_minutes"] == 5.5  # 5 min 31 s rounds half away from zero
    assert (s1["prompt_count"], s1["tool_use_count"], s1["tool_success_count"]) == (1, 4, 1)
    assert rows["s2"]["duration_minutes"] == 0.0 and rows["s2"]["prompt_count"] == 0


def test_success_counts_only_exact_text(tiny):
    row = tools.tool_usage(tiny).collect()[0]
    assert (row["use_count"], row["success_count"], row["failure_count"]) == (4, 1, 1)
    assert row["success_rate"] == 25.0


def test_unknown_users_count_only_where_the_directory_is_not_read(tiny):
    o = overview.overview_stats(tiny).collect()[0]
    assert o["total_api_requests"] == 6 and o["total_cost"] == 6.0 and o["total_users"] == 4
    by_practice = {r["practice"]: r for r in cost.cost_by_practice(tiny).collect()}
    assert by_practice["Data"]["total_cost"] == 1.0 and by_practice["Web"]["total_cost"] == 1.0
    assert sum(r["request_count"] for r in by_practice.values()) == 4


def test_levels_sort_as_text(tiny):
    levels = [r["level"] for r in cost.cost_by_level(tiny).collect()]
    assert levels == ["L1", "L10", "L2"]  # L1 costs most; the 0.5 tie sorts "L10" before "L2"
    ranked = users.user_rankings(tiny).collect()
    assert [r["user_email"] for r in ranked] == ["cat@x", "amy@x", "bob@x"]


def test_hours_are_utc_whatever_the_session_zone(spark, sf001):
    from telemetry_spark.operators import activity
    from telemetry_spark.tables import load_tables
    from tests.compare import run_sql

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = activity.hourly_activity(load_tables(spark, sf001)).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same(got, run_sql(sf001, activity.HOURLY_ACTIVITY_SQL))


def test_histogram_with_equal_values_has_one_bin(tiny):
    rows = users.sessions_per_user_histogram(tiny).collect()
    assert [(r["bin"], r["bin_start"], r["bin_end"], r["user_count"]) for r in rows] == [(0, 1.0, 1.0, 3)]
