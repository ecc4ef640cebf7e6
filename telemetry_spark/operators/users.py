"""User metrics: rankings, performance, top lists and the sessions-per-user histogram.

Requests are aggregated per user first; only the per-user rows meet the
employee dimension, so a heavy user is a single pre-aggregated row by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.functions.exprs import money_sum, ratio
from telemetry_spark.functions.filters import SCOPES, Filters, restrict, select_employees
from telemetry_spark.tables import Tables

RANKING_COLUMNS = [
    "user_email",
    "full_name",
    "practice",
    "level",
    "location",
    "total_cost",
    "session_count",
    "request_count",
    "avg_cost_per_session",
    "total_input_tokens",
    "total_output_tokens",
]


def user_rankings(t: Tables, f: Filters | None = None) -> DataFrame:
    """Per-user cost, sessions, requests and tokens with directory attributes, costliest first.

    Users without a directory row are absent.
    """
    scope = SCOPES["user_rankings"]
    requests = restrict(t.api_requests, f, scope - {"practice", "level", "user"})
    per_user = requests.groupBy("user_email").agg(
        money_sum("cost_usd").alias("_cost"),
        F.count_distinct("session_id").alias("session_count"),
        F.count(F.lit(1)).alias("request_count"),
        F.sum("input_tokens").alias("total_input_tokens"),
        F.sum("output_tokens").alias("total_output_tokens"),
    )
    emp = select_employees(t.employees, f, scope).withColumnRenamed("email", "user_email")
    joined = per_user.join(emp, "user_email", "inner")
    cost = F.col("_cost").cast("double")
    return joined.select(
        "user_email",
        "full_name",
        "practice",
        "level",
        "location",
        cost.alias("total_cost"),
        "session_count",
        "request_count",
        (cost / F.col("session_count")).alias("avg_cost_per_session"),
        "total_input_tokens",
        "total_output_tokens",
    ).orderBy(F.desc("total_cost"), "user_email")


PERFORMANCE_COLUMNS = RANKING_COLUMNS + ["cost_efficiency", "tokens_per_session"]


def user_performance(t: Tables, f: Filters | None = None) -> DataFrame:
    """User rankings plus output tokens per dollar and tokens per session."""
    return user_rankings(t, f).select(
        *RANKING_COLUMNS,
        ratio("total_output_tokens", "total_cost").alias("cost_efficiency"),
        ratio(F.col("total_input_tokens") + F.col("total_output_tokens"), "session_count").alias(
            "tokens_per_session"
        ),
    )


def top_users_by_cost(t: Tables, k: int = 15) -> DataFrame:
    """The ``k`` costliest users."""
    return user_performance(t).orderBy(F.desc("total_cost"), "user_email").limit(k)


def top_users_by_efficiency(t: Tables, k: int = 20) -> DataFrame:
    """The ``k`` users with the most output tokens per dollar."""
    return user_performance(t).orderBy(F.desc("cost_efficiency"), "user_email").limit(k)


def equal_width_histogram(values: DataFrame, column: str, bins: int, count_name: str) -> DataFrame:
    """Equal-width bins over ``[min, max]`` of ``column``, empty bins included.

    ``x`` falls in ``floor((x - lo) / width)``, the maximum in the last bin; when
    all values are equal there is one bin. The extremes enter the binning as
    scalar subqueries, so the values are only aggregated, never gathered.
    """
    x = F.col(column).cast("double")
    span = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).filter(F.col("lo").isNotNull())
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    nbins = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
    bin_of = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.floor((x - lo) / width).cast("int"), nbins - 1))
    counts = values.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    grid = span.select(
        F.explode(F.sequence(F.lit(0), F.when(F.col("hi") > F.col("lo"), F.lit(bins - 1)).otherwise(F.lit(0)))).alias(
            "bin"
        ),
        "lo",
        ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("width"),
    )
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int"),
            (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
            (F.col("lo") + F.col("bin") * F.col("width") + F.col("width")).alias("bin_end"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
        )
        .orderBy("bin")
    )


def sessions_per_user_histogram(t: Tables, bins: int = 20) -> DataFrame:
    """How many users have how many sessions, in equal-width bins."""
    return equal_width_histogram(user_rankings(t).select("session_count"), "session_count", bins, "user_count")


_EMPLOYEES_SQL = """
SELECT email, full_name, practice, level, location FROM staff_directory
WHERE email IS NOT NULL AND full_name IS NOT NULL AND practice IS NOT NULL
  AND level IS NOT NULL AND location IS NOT NULL
"""

_RANKINGS_SQL = f"""
WITH e AS ({_EMPLOYEES_SQL}),
u AS (SELECT user_email, SUM(CAST(cost_usd AS DECIMAL(38,12))) AS c, COUNT(DISTINCT session_id) AS sessions,
             COUNT(*) AS n, CAST(SUM(input_tokens) AS BIGINT) AS i, CAST(SUM(output_tokens) AS BIGINT) AS o
      FROM api_requests GROUP BY user_email)
SELECT u.user_email, e.full_name, e.practice, e.level, e.location, CAST(u.c AS DOUBLE) AS total_cost,
       u.sessions AS session_count, u.n AS request_count, CAST(u.c AS DOUBLE) / u.sessions AS avg_cost_per_session,
       u.i AS total_input_tokens, u.o AS total_output_tokens
FROM u JOIN e ON u.user_email = e.email
"""

USER_RANKINGS_SQL = f"SELECT * FROM ({_RANKINGS_SQL}) ORDER BY total_cost DESC, user_email"

_PERFORMANCE_SQL = f"""
SELECT *, CASE WHEN total_cost > 0 THEN total_output_tokens / total_cost ELSE 0.0 END AS cost_efficiency,
       CASE WHEN session_count > 0 THEN (total_input_tokens + total_output_tokens) / session_count ELSE 0.0 END
         AS tokens_per_session
FROM ({_RANKINGS_SQL})
"""

USER_PERFORMANCE_SQL = f"SELECT * FROM ({_PERFORMANCE_SQL}) ORDER BY total_cost DESC, user_email"

TOP_USERS_BY_COST_SQL = f"SELECT * FROM ({_PERFORMANCE_SQL}) ORDER BY total_cost DESC, user_email LIMIT 15"

TOP_USERS_BY_EFFICIENCY_SQL = f"SELECT * FROM ({_PERFORMANCE_SQL}) ORDER BY cost_efficiency DESC, user_email LIMIT 20"

SESSIONS_PER_USER_HISTOGRAM_SQL = f"""
WITH x AS (SELECT CAST(session_count AS DOUBLE) AS x FROM ({_RANKINGS_SQL})),
s AS (SELECT MIN(x) AS lo, MAX(x) AS hi, CASE WHEN MAX(x) > MIN(x) THEN 20 ELSE 1 END AS nbins,
             (MAX(x) - MIN(x)) / 20.0 AS width FROM x HAVING COUNT(*) > 0),
b AS (SELECT CASE WHEN s.width = 0 THEN 0 ELSE LEAST(CAST(FLOOR((x.x - s.lo) / s.width) AS INTEGER), s.nbins - 1) END
               AS bin, COUNT(*) AS n FROM x, s GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin, s.lo, s.width FROM s, range(s.nbins))
SELECT g.bin, g.lo + g.bin * g.width AS bin_start, g.lo + g.bin * g.width + g.width AS bin_end,
       COALESCE(b.n, 0) AS user_count
FROM g LEFT JOIN b USING (bin) ORDER BY bin
"""
