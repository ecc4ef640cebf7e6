"""Every cell of the filter matrix: a metric honours exactly the filters of its scope.

For each metric and each filter, the filtered result must equal the
unfiltered metric run on inputs that were filtered by hand beforehand (only
for the filters in the metric's scope).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetry_spark.functions.filters import SCOPES, Filters
from telemetry_spark.operators import activity, cost, errors, overview, sessions, tools, users
from telemetry_spark.tables import FACT_TABLES, Tables, load_tables
from tests.compare import assert_same

METRICS = {
    "daily_trends": (cost.daily_trends, None),
    "cost_by_model": (cost.cost_by_model, None),
    "cost_by_practice": (cost.cost_by_practice, None),
    "cost_by_level": (cost.cost_by_level, None),
    "model_usage_over_time": (cost.model_usage_over_time, None),
    "tool_usage": (tools.tool_usage, None),
    "tool_decisions_summary": (tools.tool_decisions_summary, None),
    "hourly_activity": (activity.hourly_activity, None),
    "error_breakdown": (errors.error_breakdown, None),
    "user_rankings": (users.user_rankings, None),
    "overview_stats": (overview.overview_stats, {"api_requests": "overview_requests"}),
}
KEYS = ["date", "user", "practice", "level", "model", "tool"]


@pytest.fixture(scope="module")
def store(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def values(store):
    emp = store.employees.toPandas()
    req = store.api_requests.groupBy("user_email").count().orderBy(F.desc("count")).toPandas()
    user = next(u for u in req["user_email"] if u in set(emp["email"]))
    return {
        "date": ("2026-11-01", "2026-11-10"),
        "user": user,
        "practice": emp["practice"].value_counts().index[0],
        "level": emp["level"].value_counts().index[0],
        "model": store.api_requests.groupBy("model").count().orderBy(F.desc("count")).first()["model"],
        "tool": store.tool_results.groupBy("tool_name").count().orderBy(F.desc("count")).first()["tool_name"],
    }


def _filters(key, values) -> Filters:
    if key == "date":
        return Filters(date_from=values["date"][0], date_to=values["date"][1])
    name = {"user": "user_email", "tool": "tool_name"}.get(key, key)
    return Filters(**{name: values[key]})


def _by_hand(t: Tables, f: Filters, scope: frozenset) -> Tables:
    emp = t.employees
    if "user" in scope and f.user_email:
        emp = emp.filter(F.col("email") == f.user_email)
    if "practice" in scope and f.practice:
        emp = emp.filter(F.col("practice") == f.practice)
    if "level" in scope and f.level:
        emp = emp.filter(F.col("level") == f.level)
    team = any(k in scope and f.get(k) for k in ("user", "practice", "level"))
    facts = {}
    for name in FACT_TABLES:
        df = t.fact(name)
        if "date" in scope and f.date_from:
            lo = dt.datetime.fromisoformat(f.date_from)
            hi = dt.datetime.fromisoformat(f.date_to) + dt.timedelta(days=1)
            df = df.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
        if "model" in scope and f.model and "model" in df.columns:
            df = df.filter(F.col("model") == f.model)
        if "tool" in scope and f.tool_name and "tool_name" in df.columns:
            df = df.filter(F.col("tool_name") == f.tool_name)
        if team:
            df = df.join(emp.select(F.col("email").alias("user_email")), "user_email", "left_semi")
        facts[name] = df
    return facts, emp


@pytest.mark.parametrize("metric", sorted(METRICS))
@pytest.mark.parametrize("key", KEYS)
def test_filter_cell(spark, store, values, metric, key):
    fn, per_table = METRICS[metric]
    f = _filters(key, values)
    actual = fn(store, f).toPandas()
    if per_table:
        facts = {}
        for name in FACT_TABLES:
            scope = SCOPES[per_table.get(name, "overview_counts")]
            facts[name] = _by_hand(store, f, scope)[0][name]
        emp = store.employees
    else:
        facts, emp = _by_hand(store, f, SCOPES[metric])
    expected = fn(Tables(**facts, staff_directory=store.staff_directory, _employees=emp)).toPandas()
    assert_same(actual, expected, tol=1e-9)


def test_session_stats_filters_start_time_and_user(spark, store, values):
    f = Filters(date_from=values["date"][0], date_to=values["date"][1], practice=values["practice"])
    actual = sessions.session_stats(store, f).toPandas()
    full = sessions.session_stats(store).toPandas()
    lo = dt.datetime.fromisoformat(values["date"][0])
    hi = dt.datetime.fromisoformat(values["date"][1]) + dt.timedelta(days=1)
    keep = (full["start_time"] >= lo) & (full["start_time"] < hi) & (full["practice"] == values["practice"])
    assert_same(actual, full[keep].reset_index(drop=True))


def test_out_of_scope_filters_change_nothing(spark, store, values):
    assert_same(
        tools.tool_usage(store, Filters(model=values["model"])).toPandas(), tools.tool_usage(store).toPandas()
    )
    assert_same(
        cost.cost_by_model(store, Filters(model=values["model"])).toPandas(), cost.cost_by_model(store).toPandas()
    )


def test_empty_strings_mean_no_filter(spark, store):
    empty = Filters(date_from="", date_to="", user_email="", practice="", level="", model="", tool_name="")
    assert empty.is_empty()
    assert_same(cost.daily_trends(store, empty).toPandas(), cost.daily_trends(store).toPandas())
    assert_same(overview.overview_stats(store, empty).toPandas(), overview.overview_stats(store).toPandas())
