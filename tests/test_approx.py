"""Approximate aggregates stay within their stated error of the exact answers."""

import math

import pandas as pd
import pytest

from telemetry_spark.operators import approx
from telemetry_spark.tables import FACT_TABLES, load_tables


@pytest.fixture(scope="module")
def store(spark, sf001):
    return load_tables(spark, sf001)


def test_daily_active_users_within_5_percent(store):
    got = approx.approx_daily_active_users(store).toPandas()
    frames = [store.fact(n).select("event_date", "user_email").toPandas() for n in FACT_TABLES]
    rows = pd.concat(frames)
    exact = rows.groupby("event_date").agg(users=("user_email", "nunique"), n=("user_email", "size"))
    assert len(got) == len(exact)
    for r in got.itertuples():
        e = exact.loc[r.event_date]
        assert abs(r.active_users_approx - e.users) <= 0.05 * e.users
        assert r.exact_rows == e.n


def test_distinct_sessions_by_model_within_5_percent(store):
    got = approx.approx_distinct_sessions_by_model(store).toPandas().set_index("model")
    req = store.api_requests.select("model", "session_id", "user_email").toPandas()
    exact = req.groupby("model").agg(n=("session_id", "size"), s=("session_id", "nunique"), u=("user_email", "nunique"))
    assert set(got.index) == set(exact.index)
    for model, e in exact.iterrows():
        g = got.loc[model]
        assert g.request_count == e.n
        assert abs(g.sessions_approx - e.s) <= 0.05 * e.s
        assert abs(g.users_approx - e.u) <= 0.05 * e.u


def test_duration_quantiles_are_actual_values_near_the_exact_rank(store):
    got = approx.approx_tool_duration_quantiles(store).toPandas().set_index("tool_name")
    tr = store.tool_results.select("tool_name", "duration_ms").toPandas()
    for tool, g in tr.groupby("tool_name"):
        values = sorted(g["duration_ms"])
        n = len(values)
        row = got.loc[tool]
        assert row.use_count == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            v = row[col]
            assert v in set(values)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            slack = max(1, 0.01 * n)
            assert min(abs(r - target) for r in ranks) <= slack


def test_tool_latency_by_day(store):
    got = approx.tool_latency_by_day(store).toPandas()
    tr = store.tool_results.select("event_date", "tool_name", "duration_ms").toPandas()
    groups = tr.groupby(["event_date", "tool_name"])
    assert len(got) == groups.ngroups
    for r in got.itertuples():
        values = sorted(groups.get_group((r.date, r.tool_name))["duration_ms"])
        n = len(values)
        assert r.use_count == n
        assert r.avg_duration_ms == pytest.approx(sum(values) / n)
        assert r.p90_ms in set(values)
        ranks = [i + 1 for i, x in enumerate(values) if x == r.p90_ms]
        assert min(abs(k - math.ceil(0.9 * n)) for k in ranks) <= max(1, 0.01 * n)
