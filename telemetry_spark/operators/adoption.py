"""Who keeps using the assistant, and whose usage team reports leave out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_spark.schemas import STAFF_FIELDS
from telemetry_spark.sources.staff import complete_rows
from telemetry_spark.tables import FACT_TABLES, Tables

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def user_retention(t: Tables) -> DataFrame:
    """Per week of first use and week since then: the cohort's size, its active users and their share.

    Each table is reduced to its users' active weeks before the tables meet.
    """
    week = F.trunc("event_date", "week").alias("week")
    active = reduce(DataFrame.unionByName, [t.fact(name).select("user_email", week).distinct() for name in FACT_TABLES])
    users = active.groupBy("user_email").agg(F.array_sort(F.collect_set("week")).alias("weeks"))
    visits = users.select(F.get("weeks", F.lit(0)).alias("cohort_week"), F.explode("weeks").alias("week"))
    seen = visits.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = seen.where("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_size"))
    last = seen.agg(F.max("week").alias("last_week"))
    grid = sizes.join(last).select(
        "cohort_week", "cohort_size", F.explode(F.expr("sequence(cohort_week, last_week, interval 7 days)")).alias("week")
    )
    found = F.coalesce("active_users", F.lit(0))
    return grid.join(seen, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "cohort_size",
        found.cast("long").alias("active_users"),
        (found / F.col("cohort_size")).alias("retention"),
    ).orderBy("cohort_week", "weeks_since")


def _loose(email: str) -> Column:
    """An email without the case of A-Z and the spaces around it."""
    return F.translate(F.trim(email), UPPER, UPPER.lower())


def unmatched_usage(t: Tables) -> DataFrame:
    """Users without a complete directory row: their events, requests, cost and time of use, and the email probably meant."""

    def per_user(name: str) -> DataFrame:
        is_request = name == "api_requests"
        cost = F.col("cost_usd").cast("decimal(38,12)") if is_request else F.lit(0).cast("decimal(38,12)")
        n = F.count(F.lit(1))
        return t.fact(name).groupBy("user_email").agg(
            n.alias("events"), (n if is_request else F.lit(0).cast("long")).alias("requests"),
            F.sum(cost).alias("cost"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        )

    usage = reduce(DataFrame.unionByName, map(per_user, FACT_TABLES)).groupBy("user_email").agg(
        F.sum("events").alias("event_count"), F.sum("requests").alias("request_count"), F.sum("cost").cast("double").alias("total_cost"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )
    directory = complete_rows(t.staff_directory).select(F.col("email").alias("similar_email"))
    similar = directory.groupBy(_loose("similar_email").alias("loose")).agg(F.min("similar_email").alias("similar_email"))
    missing = usage.join(directory, F.col("user_email") == F.col("similar_email"), "left_anti")
    return missing.withColumn("loose", _loose("user_email")).join(similar, "loose", "left").drop("loose").orderBy(F.desc("total_cost"), "user_email")


_WEEKS = " UNION ".join(f"SELECT user_email, CAST(date_trunc('week', event_date) AS DATE) AS week FROM {name}" for name in FACT_TABLES)

USER_RETENTION_SQL = f"""
WITH a AS ({_WEEKS}),
c AS (SELECT user_email, MIN(week) AS cohort_week FROM a GROUP BY user_email),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week),
g AS (SELECT *, unnest(generate_series(0, CAST(((SELECT MAX(week) FROM a) - cohort_week) / 7 AS BIGINT))) AS k FROM s),
n AS (SELECT cohort_week, (week - cohort_week) // 7 AS k, COUNT(*) AS active FROM a JOIN c USING (user_email) GROUP BY ALL)
SELECT cohort_week, CAST(k AS INTEGER) AS weeks_since, cohort_size, COALESCE(active, 0) AS active_users,
       COALESCE(active, 0) / cohort_size AS retention
FROM g LEFT JOIN n USING (cohort_week, k) ORDER BY cohort_week, weeks_since
"""

_EVENTS = " UNION ALL ".join(
    f"SELECT user_email, timestamp, {'cost_usd' if name == 'api_requests' else 'NULL'} AS cost_usd, {int(name == 'api_requests')} AS request FROM {name}"
    for name in FACT_TABLES
)

UNMATCHED_USAGE_SQL = f"""
WITH e AS ({_EVENTS}),
d AS (SELECT email FROM staff_directory WHERE {' AND '.join(f'{field} IS NOT NULL' for field in STAFF_FIELDS)})
SELECT user_email, COUNT(*) AS event_count, CAST(SUM(request) AS BIGINT) AS request_count,
       CAST(COALESCE(SUM(CAST(cost_usd AS DECIMAL(38,12))), 0) AS DOUBLE) AS total_cost,
       MIN(timestamp) AS first_seen, MAX(timestamp) AS last_seen,
       (SELECT MIN(email) FROM d WHERE lower(trim(email, ' ')) = lower(trim(user_email, ' '))) AS similar_email
FROM e WHERE user_email NOT IN (SELECT email FROM d) GROUP BY user_email ORDER BY total_cost DESC, user_email
"""
