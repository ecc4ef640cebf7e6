"""The optional filter set and which filters each metric honours.

A filter set holds seven optional strings; an empty string means "no filter".
Each metric honours its own subset of them and ignores the rest; the subsets
live in :data:`SCOPES` so that they are stated once and tested cell by cell.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATE, USER, PRACTICE, LEVEL, MODEL, TOOL = "date", "user", "practice", "level", "model", "tool"
EMPLOYEE_KEYS = (USER, PRACTICE, LEVEL)

# Filters honoured by each metric. Request metrics of the overview honour the
# full set, while its other four counts honour only the dates, so that a team
# filter changes the error rate's denominator but not its numerator.
SCOPES: dict[str, frozenset[str]] = {
    "overview_requests": frozenset({DATE, USER, PRACTICE, LEVEL, MODEL}),
    "overview_counts": frozenset({DATE}),
    "daily_trends": frozenset({DATE, USER, PRACTICE, LEVEL, MODEL}),
    "cost_by_model": frozenset({DATE, USER, PRACTICE, LEVEL}),
    "cost_by_practice": frozenset({DATE, LEVEL, MODEL}),
    "cost_by_level": frozenset({DATE, PRACTICE, MODEL}),
    "model_usage_over_time": frozenset({DATE, USER, PRACTICE, LEVEL}),
    "tool_usage": frozenset({DATE, USER, PRACTICE, LEVEL, TOOL}),
    "tool_decisions_summary": frozenset({DATE, USER, PRACTICE, LEVEL, TOOL}),
    "hourly_activity": frozenset({DATE, USER, PRACTICE, LEVEL}),
    "error_breakdown": frozenset({DATE, USER, PRACTICE, LEVEL, MODEL}),
    "user_rankings": frozenset({DATE, PRACTICE, LEVEL, MODEL}),
    "session_stats": frozenset({DATE, USER, PRACTICE, LEVEL}),
}


def _as_date(v) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v)[:10])


@dataclass(frozen=True)
class Filters:
    """Optional filters; ``None`` and ``""`` both mean "not set"."""

    date_from: str | dt.date | None = None
    date_to: str | dt.date | None = None
    user_email: str | None = None
    practice: str | None = None
    level: str | None = None
    model: str | None = None
    tool_name: str | None = None

    def get(self, key: str):
        name = {USER: "user_email", TOOL: "tool_name"}.get(key, key)
        value = getattr(self, name)
        return value if value not in (None, "") else None

    def is_empty(self) -> bool:
        return all(getattr(self, f.name) in (None, "") for f in fields(self))

    def employee_filtered(self, scope: frozenset[str]) -> bool:
        return any(k in scope and self.get(k) is not None for k in EMPLOYEE_KEYS)


def date_bounds(df: DataFrame, f: Filters | None, ts: str = "timestamp", day: str | None = "event_date") -> DataFrame:
    """``ts >= date_from`` and ``ts < date_to + 1 day``: both days are included.

    The same bounds are also put on the ``event_date`` partition column, so a
    partitioned store reads only the dates in range.
    """
    if f is None:
        return df
    lo, hi = f.get("date_from"), f.get("date_to")
    if lo is not None:
        lo = _as_date(lo)
        df = df.filter(F.col(ts) >= F.lit(dt.datetime.combine(lo, dt.time())))
        if day:
            df = df.filter(F.col(day) >= F.lit(lo))
    if hi is not None:
        hi = _as_date(hi)
        df = df.filter(F.col(ts) < F.lit(dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())))
        if day:
            df = df.filter(F.col(day) <= F.lit(hi))
    return df


def select_employees(employees: DataFrame, f: Filters | None, scope: frozenset[str]) -> DataFrame:
    """The employees that satisfy the user, practice and level filters in scope."""
    if f is None:
        return employees
    for key, column in ((USER, "email"), (PRACTICE, "practice"), (LEVEL, "level")):
        value = f.get(key)
        if key in scope and value is not None:
            employees = employees.filter(F.col(column) == F.lit(value))
    return employees


def restrict(
    df: DataFrame,
    f: Filters | None,
    scope: frozenset[str],
    employees: DataFrame | None = None,
    ts: str = "timestamp",
) -> DataFrame:
    """Applies the filters of ``scope`` to a fact table.

    The employee filters become a semi-join with the matching employees, and
    only when one of them is set; otherwise the directory is not read and users
    without a directory row still count.
    """
    if f is None or f.is_empty():
        return df
    if DATE in scope:
        df = date_bounds(df, f, ts=ts)
    if MODEL in scope and f.get(MODEL) is not None:
        df = df.filter(F.col("model") == F.lit(f.get(MODEL)))
    if TOOL in scope and f.get(TOOL) is not None:
        df = df.filter(F.col("tool_name") == F.lit(f.get(TOOL)))
    if employees is not None and f.employee_filtered(scope):
        keep = select_employees(employees, f, scope).select(F.col("email").alias("user_email"))
        df = df.join(keep, "user_email", "left_semi")
    return df
