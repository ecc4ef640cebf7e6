"""When and how work happens: requests by weekday and hour, the heat-map matrix, client versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.functions.filters import SCOPES, Filters, restrict
from telemetry_spark.tables import Tables

# English weekday names, Monday first, as shown on the heat map.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
HOURS = list(range(24))


def hourly_activity(t: Tables, f: Filters | None = None) -> DataFrame:
    """Requests per UTC weekday (0 = Sunday) and hour; only cells with requests."""
    r = restrict(t.api_requests, f, SCOPES["hourly_activity"], t.employees)
    return (
        r.groupBy(
            (F.dayofweek("timestamp") - 1).cast("int").alias("day_of_week"),
            F.hour("timestamp").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy("day_of_week", "hour")
    )


def activity_heatmap(t: Tables, f: Filters | None = None) -> DataFrame:
    """Weekday by hour matrix of request counts, Monday first; empty cells are 0.

    The pivot values are fixed (hours 0..23), so all 24 columns are always
    present and Spark needs no extra pass to discover them.
    """
    h = hourly_activity(t, f)
    day_order = (F.pmod(F.col("day_of_week") + F.lit(6), F.lit(7)) + F.lit(1)).cast("int")
    wide = h.groupBy(day_order.alias("day_order")).pivot("hour", HOURS).agg(F.sum("event_count"))
    names = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_order"))
    return wide.select(
        names.alias("day_name"),
        "day_order",
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in HOURS],
    ).orderBy("day_order")



def scope_version_adoption(t: Tables) -> DataFrame:
    """Requests and distinct users per client version and UTC date, to follow upgrades."""
    return (
        t.api_requests.groupBy(F.col("event_date").alias("date"), "scope_version")
        .agg(F.count(F.lit(1)).alias("request_count"), F.count_distinct("user_email").alias("user_count"))
        .orderBy("date", "scope_version")
    )

HOURLY_ACTIVITY_SQL = """
SELECT CAST(dayofweek(timezone('UTC', timestamp)) AS INTEGER) AS day_of_week,
       CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour, COUNT(*) AS event_count
FROM api_requests GROUP BY 1, 2 ORDER BY 1, 2
"""

ACTIVITY_HEATMAP_SQL = f"""
WITH h AS ({HOURLY_ACTIVITY_SQL}),
d AS (SELECT CAST((day_of_week + 6) % 7 + 1 AS INTEGER) AS day_order, hour, event_count FROM h)
SELECT ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][day_order] AS day_name, day_order,
{", ".join(f"CAST(COALESCE(SUM(event_count) FILTER (WHERE hour = {h}), 0) AS BIGINT) AS h{h:02d}" for h in range(24))}
FROM d GROUP BY day_order ORDER BY day_order
"""

SCOPE_VERSION_ADOPTION_SQL = """
SELECT event_date AS date, scope_version, COUNT(*) AS request_count, COUNT(DISTINCT user_email) AS user_count
FROM api_requests GROUP BY event_date, scope_version ORDER BY date, scope_version
"""
