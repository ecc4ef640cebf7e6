"""Session metrics: the session summary, session statistics and session analysis.

A session's start, end, calls, cost and tokens come from its requests by
directory users; prompt and tool counts come from all of the session's rows.
Each input is aggregated by ``session_id`` on its own and the three results
are joined on that key, so the joins never fan out and all three sides are
already hash-partitioned the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.functions.exprs import minutes_1dp, money_sum, ratio
from telemetry_spark.functions.filters import SCOPES, Filters, date_bounds, select_employees
from telemetry_spark.operators.users import equal_width_histogram
from telemetry_spark.tables import FACT_TABLES, Tables

SUMMARY_COLUMNS = [
    "session_id",
    "user_email",
    "practice",
    "level",
    "location",
    "start_time",
    "end_time",
    "api_call_count",
    "total_cost",
    "total_input_tokens",
    "total_output_tokens",
    "total_cache_read_tokens",
]

STATS_COLUMNS = SUMMARY_COLUMNS + ["duration_minutes", "prompt_count", "tool_use_count", "tool_success_count"]


def session_summary(t: Tables) -> DataFrame:
    """One row per session of directory users: who, team, start, end, calls, cost and tokens.

    Requests of users without a directory row are dropped first. A session
    with several users is attributed to the user of its earliest request, ties
    going to the lowest email.

    Two aggregation levels keep every pass over the requests a hash
    aggregation with fixed-width buffers: requests are first reduced per
    (session, user), users without a directory row are dropped from those
    rows, and only the few rows left per session are compared to pick the
    session's user; the user's attributes are joined last.
    """
    emp = t.employees.select(F.col("email").alias("user_email"), "practice", "level", "location")
    per_user = t.api_requests.groupBy("session_id", "user_email").agg(
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        money_sum("cost_usd").alias("_cost"),
        F.sum("input_tokens").alias("_in"),
        F.sum("output_tokens").alias("_out"),
        F.sum("cache_read_tokens").alias("_cache"),
    )
    # Dropping unknown users after the first aggregation gives the same rows,
    # and the join then sees one row per (session, user) instead of requests,
    # so a heavy user can never skew it.
    per_user = per_user.join(emp.select("user_email"), "user_email", "left_semi")
    g = per_user.groupBy("session_id").agg(
        F.min(F.struct("_first", "user_email")).alias("_who"),
        F.min("_first").alias("start_time"),
        F.max("_last").alias("end_time"),
        F.sum("_n").alias("api_call_count"),
        F.sum("_cost").cast("double").alias("total_cost"),
        F.sum("_in").alias("total_input_tokens"),
        F.sum("_out").alias("total_output_tokens"),
        F.sum("_cache").alias("total_cache_read_tokens"),
    )
    g = g.select(F.col("_who.user_email").alias("user_email"), *[c for c in g.columns if c != "_who"])
    return g.join(emp, "user_email", "inner").select(*SUMMARY_COLUMNS)


def session_stats(t: Tables, f: Filters | None = None) -> DataFrame:
    """Session summary plus duration, prompt count and tool counts, newest first."""
    return session_stats_rows(t, f).orderBy(F.desc("start_time"), "session_id")


def session_stats_rows(t: Tables, f: Filters | None = None) -> DataFrame:
    """The rows of :func:`session_stats` without the final sort.

    The date filter tests ``start_time`` only; totals still cover the whole
    session. User, practice and level filters test the session's user.
    """
    s = session_summary(t)
    if f is not None and not f.is_empty():
        s = date_bounds(s, f, ts="start_time", day=None)
        if f.employee_filtered(SCOPES["session_stats"]):
            keep = select_employees(t.employees, f, SCOPES["session_stats"]).select(F.col("email").alias("user_email"))
            s = s.join(keep, "user_email", "left_semi")
    prompts = t.user_prompts.groupBy("session_id").agg(F.count(F.lit(1)).alias("prompt_count"))
    tools = t.tool_results.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("tool_use_count"),
        F.count_if(F.col("success") == F.lit("true")).alias("tool_success_count"),
    )
    out = s.join(prompts, "session_id", "left").join(tools, "session_id", "left")
    return out.select(
        *SUMMARY_COLUMNS,
        minutes_1dp("start_time", "end_time").alias("duration_minutes"),
        F.coalesce("prompt_count", F.lit(0)).cast("long").alias("prompt_count"),
        F.coalesce("tool_use_count", F.lit(0)).cast("long").alias("tool_use_count"),
        F.coalesce("tool_success_count", F.lit(0)).cast("long").alias("tool_success_count"),
    )


def session_analysis(t: Tables, f: Filters | None = None) -> DataFrame:
    """Session stats plus cost per minute, tools per prompt and tool success rate."""
    return session_stats_rows(t, f).select(
        *STATS_COLUMNS,
        ratio("total_cost", "duration_minutes").alias("cost_per_minute"),
        ratio("tool_use_count", "prompt_count").alias("tools_per_prompt"),
        (F.lit(100.0) * ratio("tool_success_count", "tool_use_count")).alias("tool_success_rate"),
    ).orderBy(F.desc("start_time"), "session_id")


def avg_session_cost_by_level(t: Tables) -> DataFrame:
    """Mean session cost per seniority level."""
    return (
        session_summary(t)
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("session_count"), F.avg("total_cost").alias("avg_session_cost"))
        .orderBy(F.desc("avg_session_cost"), "level")
    )


def avg_session_cost_by_practice(t: Tables, practices: list[str] | None = None) -> DataFrame:
    """Mean session cost for each chosen practice (all practices by default)."""
    s = session_summary(t)
    if practices is not None:
        s = s.filter(F.col("practice").isin(list(practices)))
    return (
        s.groupBy("practice")
        .agg(F.count(F.lit(1)).alias("session_count"), F.avg("total_cost").alias("avg_session_cost"))
        .orderBy(F.desc("avg_session_cost"), "practice")
    )



def session_duration_histogram(t: Tables, bins: int = 20) -> DataFrame:
    """How many sessions last how long: equal-width bins of ``duration_minutes``, empty bins included."""
    durations = session_stats_rows(t).select("duration_minutes")
    return equal_width_histogram(durations, "duration_minutes", bins, "session_count")


def concurrent_sessions(t: Tables) -> DataFrame:
    """How many sessions run at the same time, per organisation and UTC date on which any runs.

    A session runs from its first to its last event in the organisation, both
    included. ``peak_at`` is the earliest moment with the most sessions, midnight if
    those of the day before already make it up. ``avg_sessions`` is the running time
    within the date divided by 24 hours.

    Starts and ends are counted per moment before they are put in order, so what one
    task sorts is bounded by the moments of a day, however many sessions there are.
    """
    events = reduce(DataFrame.unionByName, [t.fact(name).select("org_id", "session_id", "timestamp") for name in FACT_TABLES])
    spans = events.groupBy("org_id", "session_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    days = F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("date")
    midnight, next_midnight = F.col("date").cast("timestamp"), F.date_add("date", 1).cast("timestamp")
    daily = spans.select("org_id", "first", "last", days).select(
        "org_id",
        "date",
        F.greatest("first", midnight).alias("since"),
        F.least("last", next_midnight).alias("until"),
        (F.col("last") < next_midnight).alias("ends"),
    )
    changes = F.stack(
        F.lit(2),
        *[F.col("since"), F.lit(1), F.lit(0), F.unix_micros("until") - F.unix_micros("since")],
        *[F.col("until"), F.lit(0), F.col("ends").cast("int"), F.lit(0).cast("long")],
    ).alias("moment", "started", "ended", "micros")
    moments = daily.select("org_id", "date", changes).groupBy("org_id", "date", "moment").agg(
        *[F.sum(name).alias(name) for name in ("started", "ended", "micros")]
    )
    so_far = Window.partitionBy("org_id", "date").orderBy("moment")
    running = F.sum("started").over(so_far) - F.sum("ended").over(so_far) + F.col("ended")  # the last moment still counts
    return (
        moments.withColumn("running", running)
        .groupBy("org_id", "date")
        .agg(
            F.sum("started").alias("session_count"),
            F.max("running").alias("peak_sessions"),
            F.min_by("moment", F.struct(-F.col("running"), "moment")).alias("peak_at"),
            (F.sum("micros") / F.lit(86_400_000_000)).alias("avg_sessions"),
        )
        .orderBy("date", "org_id")
    )


_EMPLOYEES_SQL = """
SELECT email, full_name, practice, level, location FROM staff_directory
WHERE email IS NOT NULL AND full_name IS NOT NULL AND practice IS NOT NULL
  AND level IS NOT NULL AND location IS NOT NULL
"""

SESSION_SUMMARY_SQL = f"""
WITH e AS ({_EMPLOYEES_SQL}),
j AS (SELECT r.*, e.practice, e.level, e.location FROM api_requests r JOIN e ON r.user_email = e.email)
SELECT session_id,
       arg_min(user_email, (timestamp, user_email)) AS user_email,
       arg_min(practice, (timestamp, user_email)) AS practice,
       arg_min(level, (timestamp, user_email)) AS level,
       arg_min(location, (timestamp, user_email)) AS location,
       MIN(timestamp) AS start_time, MAX(timestamp) AS end_time, COUNT(*) AS api_call_count,
       CAST(SUM(CAST(cost_usd AS DECIMAL(38,12))) AS DOUBLE) AS total_cost,
       CAST(SUM(input_tokens) AS BIGINT) AS total_input_tokens,
       CAST(SUM(output_tokens) AS BIGINT) AS total_output_tokens,
       CAST(SUM(cache_read_tokens) AS BIGINT) AS total_cache_read_tokens
FROM j GROUP BY session_id ORDER BY session_id
"""

_STATS_SQL = f"""
WITH s AS ({SESSION_SUMMARY_SQL}),
p AS (SELECT session_id, COUNT(*) AS n FROM user_prompts GROUP BY session_id),
tr AS (SELECT session_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE success = 'true') AS ok
       FROM tool_results GROUP BY session_id)
SELECT s.*,
  CAST((epoch_ms(end_time) - epoch_ms(start_time) + 3000) // 6000 AS DOUBLE) / 10 AS duration_minutes,
  COALESCE(p.n, 0) AS prompt_count, COALESCE(tr.n, 0) AS tool_use_count, COALESCE(tr.ok, 0) AS tool_success_count
FROM s LEFT JOIN p USING (session_id) LEFT JOIN tr USING (session_id)
"""

SESSION_STATS_SQL = f"SELECT * FROM ({_STATS_SQL}) ORDER BY start_time DESC, session_id"

SESSION_ANALYSIS_SQL = f"""
SELECT *, CASE WHEN duration_minutes > 0 THEN total_cost / duration_minutes ELSE 0.0 END AS cost_per_minute,
       CASE WHEN prompt_count > 0 THEN tool_use_count / prompt_count ELSE 0.0 END AS tools_per_prompt,
       100.0 * CASE WHEN tool_use_count > 0 THEN tool_success_count / tool_use_count ELSE 0.0 END AS tool_success_rate
FROM ({_STATS_SQL}) ORDER BY start_time DESC, session_id
"""

AVG_SESSION_COST_BY_LEVEL_SQL = f"""
SELECT level, COUNT(*) AS session_count, AVG(total_cost) AS avg_session_cost
FROM ({SESSION_SUMMARY_SQL}) GROUP BY level ORDER BY avg_session_cost DESC, level
"""

AVG_SESSION_COST_BY_PRACTICE_SQL = f"""
SELECT practice, COUNT(*) AS session_count, AVG(total_cost) AS avg_session_cost
FROM ({SESSION_SUMMARY_SQL}) GROUP BY practice ORDER BY avg_session_cost DESC, practice
"""

SESSION_DURATION_HISTOGRAM_SQL = f"""
WITH x AS (SELECT duration_minutes AS x FROM ({_STATS_SQL})),
s AS (SELECT MIN(x) AS lo, MAX(x) AS hi, CASE WHEN MAX(x) > MIN(x) THEN 20 ELSE 1 END AS nbins,
             (MAX(x) - MIN(x)) / 20.0 AS width FROM x HAVING COUNT(*) > 0),
b AS (SELECT CASE WHEN s.width = 0 THEN 0 ELSE LEAST(CAST(FLOOR((x.x - s.lo) / s.width) AS INTEGER), s.nbins - 1) END
               AS bin, COUNT(*) AS n FROM x, s GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin, s.lo, s.width FROM s, range(s.nbins))
SELECT g.bin, g.lo + g.bin * g.width AS bin_start, g.lo + g.bin * g.width + g.width AS bin_end,
       COALESCE(b.n, 0) AS session_count
FROM g LEFT JOIN b USING (bin) ORDER BY bin
"""

_ALL_EVENTS = " UNION ALL ".join(f"SELECT org_id, session_id, timestamp FROM {name}" for name in FACT_TABLES)

CONCURRENT_SESSIONS_SQL = f"""
WITH s AS (SELECT org_id, session_id, MIN(timestamp) AS a, MAX(timestamp) AS b FROM ({_ALL_EVENTS}) GROUP BY ALL),
d AS (SELECT org_id, CAST(unnest(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS DATE) AS date, a, b FROM s),
c AS (SELECT org_id, date, greatest(a, date) AS a, least(b, date + INTERVAL 1 DAY) AS b FROM d),
m AS (SELECT x.org_id, x.date, x.a AS moment, (SELECT COUNT(*) FROM c y
        WHERE y.org_id = x.org_id AND y.date = x.date AND y.a <= x.a AND y.b >= x.a) AS running
      FROM (SELECT DISTINCT org_id, date, a FROM c) x),
p AS (SELECT org_id, date, MAX(running) AS peak_sessions, arg_min(moment, (-running, moment)) AS peak_at FROM m GROUP BY ALL)
SELECT org_id, date, COUNT(*) AS session_count, ANY_VALUE(peak_sessions) AS peak_sessions, ANY_VALUE(peak_at) AS peak_at,
       SUM(epoch_us(b) - epoch_us(a)) / 86400000000 AS avg_sessions
FROM c JOIN p USING (org_id, date) GROUP BY org_id, date ORDER BY date, org_id
"""
