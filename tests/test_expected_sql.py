"""Each job with expected SQL returns what DuckDB returns over the same tables."""

import pytest

from telemetry_spark import jobs
from telemetry_spark.expected_sql import EXPECTED_SQL, UNORDERED
from tests.compare import assert_same, run_sql


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_expected_sql(spark, sf001, name):
    actual = getattr(jobs, name)(spark, sf001).toPandas()
    expected = run_sql(sf001, EXPECTED_SQL[name])
    assert_same(actual, expected, ordered=name not in UNORDERED, tol=1e-8)


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_odd_rows(spark, odd, name):
    """On the odd tables the directory repeats complete emails, so jobs that
    read it must refuse to run; the others still match the expected SQL."""
    sql = EXPECTED_SQL[name]
    if "staff_directory" in sql and name not in ("employee_key_check", "unmatched_usage"):
        with pytest.raises(Exception, match="duplicate employee email"):
            getattr(jobs, name)(spark, odd).collect()
        return
    actual = getattr(jobs, name)(spark, odd).toPandas()
    assert_same(actual, run_sql(odd, sql), ordered=name not in UNORDERED, tol=1e-8)
