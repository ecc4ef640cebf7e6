"""The command line runs a job, applies filters where the job honours them, and writes results."""

import pytest

from telemetry_spark.__main__ import job_names, main
from telemetry_spark.functions.filters import Filters
from telemetry_spark.operators import cost
from telemetry_spark.tables import load_tables
from tests.compare import assert_same


def test_lists_every_job():
    names = job_names()
    assert "cost_by_practice" in names and "ml_run_all" in names and not any(n.startswith("_") for n in names)


def test_filtered_job_writes_its_result(spark, sf001, tmp_path):
    out = str(tmp_path / "daily")
    main(["daily_trends", sf001, "--practice", "Data Systems", "--date-from", "2026-11-01", "--date-to", "2026-11-10", "--output", out])
    got = spark.read.parquet(out).orderBy("date").toPandas()
    want = cost.daily_trends(
        load_tables(spark, sf001), Filters(practice="Data Systems", date_from="2026-11-01", date_to="2026-11-10")
    ).toPandas()
    assert_same(got, want)


def test_filters_on_a_job_without_them_are_refused(sf001):
    with pytest.raises(SystemExit):
        main(["errors_by_type", sf001, "--practice", "Data Systems"])
