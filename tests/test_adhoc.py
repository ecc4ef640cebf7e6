"""Ad-hoc SQL runs queries and refuses statements that write."""

import pytest

from telemetry_spark.plans import adhoc
from telemetry_spark.tables import load_tables


@pytest.mark.parametrize(
    "sql",
    [
        "INSERT INTO api_requests SELECT * FROM api_requests",
        "DROP TABLE api_requests",
        "CREATE TABLE x AS SELECT 1",
        "WITH a AS (SELECT 1) INSERT INTO api_requests SELECT * FROM a",
        "SET spark.sql.shuffle.partitions=1",
        "SELECT 1; DROP VIEW api_requests",
        "",
    ],
)
def test_refuses_writes(spark, sf0001, sql):
    with pytest.raises(ValueError):
        adhoc.adhoc_sql(spark, load_tables(spark, sf0001), sql)


def test_runs_a_query_over_the_views(spark, sf0001):
    t = load_tables(spark, sf0001)
    out = adhoc.adhoc_sql(spark, t, "WITH s AS (SELECT * FROM session_summary) SELECT COUNT(*) AS n FROM s;")
    assert out.collect()[0]["n"] == adhoc.session_summary(t).count()
    rows = adhoc.adhoc_sql(spark, t, adhoc.EXAMPLE_QUESTION).collect()
    assert rows and set(rows[0].asDict()) == {"practice", "sessions", "total_cost"}
