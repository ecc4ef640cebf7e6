"""The summary report restates its component figures, section by section."""

from telemetry_spark.operators import cost, overview, report, tools
from telemetry_spark.tables import load_tables


def test_summary_report_sections(spark, sf001):
    t = load_tables(spark, sf001)
    rows = report.summary_report(t).collect()
    by = {}
    for r in rows:
        by.setdefault(r["section"], []).append(r)
    assert [r["section"] for r in rows] == sorted(
        (r["section"] for r in rows), key=["kpi", "model", "practice", "tool"].index
    )
    k = overview.kpi_cards(t).collect()[0]
    assert [r["label"] for r in by["kpi"]] == report.KPI_LABELS
    for r in by["kpi"]:
        assert r["value"] == float(k[r["label"]])
    models = cost.cost_by_model(t).collect()
    assert [(r["label"], r["value"]) for r in by["model"]] == [(m["model"], m["total_cost"]) for m in models]
    practices = cost.cost_by_practice(t).collect()
    assert [(r["label"], r["value"]) for r in by["practice"]] == [(p["practice"], p["total_cost"]) for p in practices]
    top = tools.top_tools_by_usage(t).collect()
    assert [(r["label"], r["value"]) for r in by["tool"]] == [(x["tool_name"], float(x["use_count"])) for x in top]
    for section in by.values():
        assert [r["position"] for r in section] == list(range(1, len(section) + 1))
