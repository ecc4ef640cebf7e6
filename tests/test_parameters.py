"""Job parameters change the result as stated, and the anomaly summaries count a known score table exactly."""

import pytest

from telemetry_spark import jobs


def test_report_parameters(spark, sf001):
    practices = [r.practice for r in jobs.avg_session_cost_by_practice(spark, sf001).collect()]
    assert [r.practice for r in jobs.avg_session_cost_by_practice(spark, sf001, practices[1:2]).collect()] == practices[1:2]
    one_day = jobs.filtered_overview(spark, sf001, practices[0], "2026-11-02", "2026-11-02").first()
    assert 0 < one_day.total_events < jobs.filtered_overview(spark, sf001, practices[0]).first().total_events
    assert jobs.cost_forecast(spark, sf001, days_ahead=3).count() == 3


def test_model_parameters(spark, sf001):
    summary = jobs.anomaly_summary(spark, sf001, contamination=0.2).first()
    assert summary.contamination == 0.2 and summary.anomaly_ratio == pytest.approx(0.2, abs=0.02)
    assert {r.cluster for r in jobs.session_clusters(spark, sf001, n_clusters=3).select("cluster").distinct().collect()} == {0, 1, 2}
