"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from telemetry_spark.functions.filters import Filters
from telemetry_spark.operators import activity, cost, errors, overview, sessions, tools, users
from telemetry_spark.schemas import TELEMETRY_LINES
from telemetry_spark.sources import telemetry
from telemetry_spark.tables import FACT_TABLES, load_tables, table_path

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def partitioned(spark, store, tmp_path_factory):
    """The facts rewritten partitioned by event_date, as a load writes them."""
    out = str(tmp_path_factory.mktemp("partitioned"))
    for name in FACT_TABLES:
        store.fact(name).write.partitionBy("event_date").parquet(table_path(out, name))
    store.staff_directory.write.parquet(table_path(out, "staff_directory"))
    return load_tables(spark, out)


def test_date_filter_prunes_partitions(partitioned):
    p = plan(cost.daily_trends(partitioned, Filters(date_from="2026-11-01", date_to="2026-11-07")))
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", p)
    assert any(">= 2026-11-01" in f and "<= 2026-11-07" in f and "event_date" in f for f in filters), filters


def test_recent_days_prune_by_subquery(partitioned):
    p = plan(cost.recent_daily_cost(partitioned))
    assert "PartitionFilters" in p and "subquery" in p.lower()


def test_directory_join_is_broadcast(store):
    for df in (cost.cost_by_practice(store), users.user_rankings(store), sessions.session_summary(store)):
        assert "BroadcastHashJoin" in plan(df)


def test_metric_plans_stay_in_the_jvm(store):
    jobs = [
        overview.kpi_cards(store),
        cost.cost_trend(store),
        cost.model_comparison(store),
        tools.tool_performance(store),
        errors.error_analysis(store),
        users.user_performance(store),
        sessions.session_analysis(store),
        activity.activity_heatmap(store),
    ]
    for df in jobs:
        p = plan(df)
        assert not any(op in p for op in PYTHON_OPERATORS), p


def test_session_summary_hash_aggregates_requests(store):
    lines = plan(sessions.session_summary(store)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "api_requests" in line)
    nearest = next(line for line in reversed(lines[:scan]) if "Aggregate" in line)
    assert "HashAggregate(" in nearest and "SortAggregate" not in nearest, nearest


def test_decoder_parses_each_line_and_message_once(spark, sf001):
    lines = spark.read.schema(TELEMETRY_LINES).parquet(f"{sf001}/telemetry_lines.parquet")
    p = plan(telemetry.decoded_events(telemetry.decode(lines)))
    assert p.count("from_json") == 2
