"""The usage cube counts users and sessions once per group, without shuffling a row per group for each of them."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from telemetry_spark.operators import cost
from telemetry_spark.schemas import FACT_SCHEMAS, STAFF_DIRECTORY
from telemetry_spark.tables import Tables


def _request(nth, session, user, month, model, cost_usd=0.5, tokens=10):
    at = dt.datetime(2026, month, 2, 10, nth)
    return (f"e{nth}", session, user, at, at.date(), "cli", "org", "1.0", model, cost_usd, 100, tokens, tokens, tokens, 0)


def _tables(spark, requests):
    # made-up directory for the test
    staff = [("amy@x", "Amy", "Data", "L1", "NL"), ("bob@x", "Bob", "Data", "L2", ""), ("cat@x", "Cat", "Web", "L1", "NL")]
    return Tables(
        api_requests=spark.createDataFrame(requests, FACT_SCHEMAS["api_requests"]),
        staff_directory=spark.createDataFrame(staff, STAFF_DIRECTORY),
    )


@pytest.fixture(scope="module")
def odd_requests(spark):
    # made-up requests for the test
    return _tables(
        spark,
        [
            _request(1, "s1", "amy@x", 10, "m1"),
            _request(1, "s1", "amy@x", 10, "m1"),  # delivered twice: counts twice
            _request(2, "s1", "amy@x", 11, "m2"),  # a session over two months and models
            _request(3, "s1", "bob@x", 11, "m2"),  # and shared by users of two teams
            _request(4, "s1", "cat@x", 11, "m1"),
            _request(5, "s2", "cat@x", 11, None, None, None),  # no model, cost or tokens
            _request(6, None, "bob@x", 10, "m1"),  # no session
            _request(7, "", "bob@x", 10, ""),
            _request(8, "s3", "zed@x", 10, "m1"),  # not in the directory
            _request(9, "s4", None, 10, "m1"),
        ],
    )


def test_cube_equals_distinct_counts_over_the_requests(odd_requests):
    people = odd_requests.employees.withColumnRenamed("email", "user_email")
    month = F.to_date(F.date_trunc("month", "timestamp"))
    want = odd_requests.api_requests.withColumn("month", month).join(people, "user_email").cube(*cost.CUBE_DIMENSIONS).agg(
        F.count("*"),
        F.sum("cost_usd"),
        F.count_distinct("user_email"),
        F.count_distinct("session_id"),
        *[F.sum(name) for name in ("input_tokens", "output_tokens", "cache_read_tokens")],
    )
    got = cost.usage_cube(odd_requests)
    rows = got.collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, want.collect()))
    everything = max((row for row in rows if row[:5] == (None,) * 5), key=lambda row: row.request_count)
    assert (everything.request_count, everything.user_count, everything.session_count) == (8, 3, 3)


def test_cube_of_no_requests_is_empty(spark):
    assert cost.usage_cube(_tables(spark, [])).collect() == []


def test_groups_of_a_user_or_session_are_not_shuffled(odd_requests):
    plan = cost.usage_cube(odd_requests)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    assert not re.search(r"Exchange hashpartitioning\(grouping[^)]*(user_email|session_id)", plan)
