"""Cost and token metrics: daily trends, per-model, per-practice and per-level figures.

Every metric aggregates the request facts before anything else happens: the
shuffle carries partial aggregates (one row per group and map task), not
requests, and joins to the employee dimension happen on the aggregated side.
Windows run only over aggregated rows (one per day or model), so a global
window is bounded by the number of days or models, never by the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.functions.exprs import MONEY, exact_sum, money_sum, ratio, share_pct
from telemetry_spark.functions.filters import SCOPES, Filters, restrict, select_employees
from telemetry_spark.tables import Tables

DAILY_COLUMNS = [
    "date",
    "daily_cost",
    "daily_requests",
    "daily_input_tokens",
    "daily_output_tokens",
    "daily_cache_read_tokens",
]


def daily_from(requests: DataFrame) -> DataFrame:
    """One row per UTC request date with cost, request count and token sums."""
    return (
        requests.groupBy(F.col("event_date").alias("date"))
        .agg(
            exact_sum("cost_usd").alias("daily_cost"),
            F.count(F.lit(1)).alias("daily_requests"),
            F.sum("input_tokens").alias("daily_input_tokens"),
            F.sum("output_tokens").alias("daily_output_tokens"),
            F.sum("cache_read_tokens").alias("daily_cache_read_tokens"),
        )
        .select(*DAILY_COLUMNS)
    )


def daily_trends(t: Tables, f: Filters | None = None) -> DataFrame:
    """Daily request cost, count and token sums; days without requests are absent."""
    requests = restrict(t.api_requests, f, SCOPES["daily_trends"], t.employees)
    return daily_from(requests).orderBy("date")


def _cache_hit(read, inp):
    return F.lit(100.0) * ratio(read, F.col(read) + F.col(inp))


def token_analysis(t: Tables, f: Filters | None = None) -> DataFrame:
    """Daily trends plus the day's cache hit ratio and output-to-input efficiency."""
    return daily_trends(t, f).select(
        *DAILY_COLUMNS,
        _cache_hit("daily_cache_read_tokens", "daily_input_tokens").alias("cache_hit_ratio"),
        ratio("daily_output_tokens", "daily_input_tokens").alias("token_efficiency"),
    )


def avg_daily_cache_hit(t: Tables, f: Filters | None = None) -> DataFrame:
    """Unweighted mean of the daily cache hit ratios (one weight per day)."""
    return token_analysis(t, f).agg(
        F.avg("cache_hit_ratio").alias("avg_cache_hit_ratio"), F.count(F.lit(1)).alias("days")
    )


def _with_share(df: DataFrame, money_col: str, out: str = "cost_share_pct") -> DataFrame:
    """Adds the share of ``money_col`` (a decimal) in its total over all returned rows."""
    total = F.sum(money_col).over(Window.partitionBy())
    return df.withColumn(out, share_pct(F.col(money_col).cast("double"), total.cast("double")))


def _by_model(requests: DataFrame) -> DataFrame:
    return requests.groupBy("model").agg(money_sum("cost_usd").alias("_cost"), F.count(F.lit(1)).alias("request_count"))


COST_BY_MODEL_COLUMNS = ["model", "total_cost", "request_count", "avg_cost", "cost_share_pct"]


def _cost_by_model_from(per_model: DataFrame) -> DataFrame:
    return _with_share(per_model, "_cost").select(
        "model",
        F.col("_cost").cast("double").alias("total_cost"),
        "request_count",
        (F.col("_cost").cast("double") / F.col("request_count")).alias("avg_cost"),
        "cost_share_pct",
        *[c for c in per_model.columns if c not in ("model", "_cost", "request_count")],
    )


def cost_by_model(t: Tables, f: Filters | None = None) -> DataFrame:
    """Cost, requests, mean cost and share of total cost per model, costliest first."""
    requests = restrict(t.api_requests, f, SCOPES["cost_by_model"], t.employees)
    return _cost_by_model_from(_by_model(requests)).orderBy(F.desc("total_cost"), "model")


def model_usage_over_time(t: Tables, f: Filters | None = None) -> DataFrame:
    """Requests and cost per UTC date and model."""
    requests = restrict(t.api_requests, f, SCOPES["model_usage_over_time"], t.employees)
    return (
        requests.groupBy(F.col("event_date").alias("date"), "model")
        .agg(F.count(F.lit(1)).alias("request_count"), exact_sum("cost_usd").alias("total_cost"))
        .orderBy("date", "model")
    )


def model_comparison(t: Tables, f: Filters | None = None) -> DataFrame:
    """Per-model cost figures plus mean requests over the days the model was used.

    One pass: requests are aggregated per (date, model), and the per-model
    figures and the number of active days both come from those rows.
    """
    requests = restrict(t.api_requests, f, SCOPES["cost_by_model"], t.employees)
    daily = requests.groupBy("event_date", "model").agg(
        money_sum("cost_usd").alias("_day_cost"), F.count(F.lit(1)).alias("_n")
    )
    per_model = daily.groupBy("model").agg(
        F.sum("_day_cost").alias("_cost"),
        F.sum("_n").alias("request_count"),
        F.count(F.lit(1)).alias("_days"),
    )
    return (
        _cost_by_model_from(per_model)
        .withColumn("avg_daily_requests", F.col("request_count") / F.col("_days"))
        .drop("_days")
        .orderBy(F.desc("total_cost"), "model")
    )


def _per_user(requests: DataFrame) -> DataFrame:
    """Requests pre-aggregated per user: the only shuffle of the fact table."""
    return requests.groupBy("user_email").agg(
        money_sum("cost_usd").alias("_cost"), F.count(F.lit(1)).alias("_n")
    )


def _by_employee_attr(t: Tables, f: Filters | None, scope_name: str, attr: str) -> DataFrame:
    scope = SCOPES[scope_name]
    requests = restrict(t.api_requests, f, scope - {"practice", "level", "user"})
    emp = select_employees(t.employees, f, scope).select(F.col("email").alias("user_email"), attr)
    joined = _per_user(requests).join(emp, "user_email", "inner")
    return joined.groupBy(attr).agg(
        F.sum("_cost").alias("_cost"),
        F.count(F.lit(1)).alias("user_count"),
        F.sum("_n").alias("request_count"),
    )


def cost_by_practice(t: Tables, f: Filters | None = None) -> DataFrame:
    """Which team spent the most: cost, active users, requests, cost per request and share.

    Requests of users without a directory row are left out.
    """
    g = _with_share(_by_employee_attr(t, f, "cost_by_practice", "practice"), "_cost")
    return g.select(
        "practice",
        F.col("_cost").cast("double").alias("total_cost"),
        "user_count",
        "request_count",
        (F.col("_cost").cast("double") / F.col("request_count")).alias("avg_cost_per_request"),
        "cost_share_pct",
    ).orderBy(F.desc("total_cost"), "practice")


def cost_by_level(t: Tables, f: Filters | None = None) -> DataFrame:
    """Cost, active users, cost per user, requests and share per seniority level."""
    g = _with_share(_by_employee_attr(t, f, "cost_by_level", "level"), "_cost")
    return g.select(
        "level",
        F.col("_cost").cast("double").alias("total_cost"),
        "user_count",
        (F.col("_cost").cast("double") / F.col("user_count")).alias("avg_cost_per_user"),
        "request_count",
        "cost_share_pct",
    ).orderBy(F.desc("total_cost"), "level")


def practice_comparison(t: Tables, f: Filters | None = None) -> DataFrame:
    """Cost and request count per practice in long form, for a grouped bar chart."""
    c = cost_by_practice(t, f).withColumn("_rank", F.row_number().over(Window.orderBy(F.desc("total_cost"), "practice")))
    long = c.selectExpr(
        "practice",
        "_rank",
        "stack(2, 1, 'total_cost', CAST(total_cost AS DOUBLE), 2, 'request_count', CAST(request_count AS DOUBLE))"
        " AS (_m, metric, value)",
    )
    return long.orderBy("_rank", "_m").select("practice", "metric", "value")


def cache_hit_by_model(t: Tables) -> DataFrame:
    """Cache hit ratio per model."""
    g = t.api_requests.groupBy("model").agg(
        F.sum("cache_read_tokens").alias("total_cache_read_tokens"),
        F.sum("input_tokens").alias("total_input_tokens"),
    )
    return g.withColumn(
        "cache_hit_ratio", _cache_hit("total_cache_read_tokens", "total_input_tokens")
    ).orderBy(F.desc("cache_hit_ratio"), "model")


def cost_trend(t: Tables, f: Filters | None = None) -> DataFrame:
    """Daily trends with 7-row trailing means and the running cost.

    "7 days" means 7 rows: days without requests are skipped, so a window can
    span more than a week.
    """
    w = Window.orderBy("date")
    trail = w.rowsBetween(-6, Window.currentRow)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily_from(restrict(t.api_requests, f, SCOPES["daily_trends"], t.employees))
        .select(
            *DAILY_COLUMNS,
            F.avg("daily_cost").over(trail).alias("cost_7d_avg"),
            F.avg("daily_requests").over(trail).alias("requests_7d_avg"),
            F.sum("daily_cost").over(run).alias("cumulative_cost"),
        )
        .orderBy("date")
    )


def week_over_week(t: Tables, f: Filters | None = None) -> DataFrame:
    """The last 7 active days against the 7 before; all zero with fewer than 14 days."""
    d = daily_from(restrict(t.api_requests, f, SCOPES["daily_trends"], t.employees))
    d = d.withColumn("_k", F.row_number().over(Window.orderBy(F.desc("date"))))
    cur, prev = F.col("_k") <= 7, (F.col("_k") > 7) & (F.col("_k") <= 14)
    s = d.agg(
        F.count(F.lit(1)).alias("_days"),
        F.sum(F.when(cur, F.col("daily_cost").cast("decimal(38,12)"))).alias("_cc"),
        F.sum(F.when(prev, F.col("daily_cost").cast("decimal(38,12)"))).alias("_pc"),
        F.sum(F.when(cur, F.col("daily_requests"))).alias("_cr"),
        F.sum(F.when(prev, F.col("daily_requests"))).alias("_pr"),
    )
    enough = F.col("_days") >= 14
    cc = F.when(enough, F.col("_cc").cast("double")).otherwise(0.0)
    pc = F.when(enough, F.col("_pc").cast("double")).otherwise(0.0)
    cr = F.when(enough, F.col("_cr")).otherwise(0).cast("long")
    pr = F.when(enough, F.col("_pr")).otherwise(0).cast("long")
    return s.select(
        cc.alias("current_week_cost"),
        pc.alias("previous_week_cost"),
        cr.alias("current_week_requests"),
        pr.alias("previous_week_requests"),
    ).select(
        "*",
        (F.lit(100.0) * ratio(F.col("current_week_cost") - F.col("previous_week_cost"), "previous_week_cost")).alias(
            "cost_change_pct"
        ),
        (
            F.lit(100.0)
            * ratio(F.col("current_week_requests") - F.col("previous_week_requests"), "previous_week_requests")
        ).alias("request_change_pct"),
    )


def cost_change_drivers(t: Tables) -> DataFrame:
    """Why cost changed between the two weeks of ``week_over_week``, per practice.

    The change is split into three effects that add up to it: more or fewer users
    (at the old requests per user and cost per request), more or fewer requests
    per user, and dearer or cheaper requests. A practice without requests in one
    of the weeks has only the first. Users without a directory row form the
    practice null. No rows with fewer than 14 days of requests.
    """
    days = t.api_requests.select("event_date").distinct()
    ranked = days.withColumn("nth", F.row_number().over(Window.orderBy(F.desc("event_date"))))
    enough = F.count(F.lit(1)).over(Window.partitionBy()) >= 14
    weeks = ranked.withColumn("enough", enough).where("enough and nth <= 14").select("event_date", (F.col("nth") <= 7).alias("current"))

    # One row per user before the directory is joined; the 14 dates are all that is broadcast.
    week = F.col("current").cast("int")
    users = t.api_requests.join(F.broadcast(weeks), "event_date").groupBy("user_email").agg(
        *[F.count_if(week == w).alias(f"requests{w}") for w in (0, 1)],
        *[F.coalesce(money_sum(F.when(week == w, F.col("cost_usd"))), F.lit(0).cast(MONEY)).alias(f"cost{w}") for w in (0, 1)],
    )
    people = t.employees.select(F.col("email").alias("user_email"), "practice")
    rows = users.join(people, "user_email", "left").groupBy("practice").agg(
        *[F.count_if(F.col(f"requests{w}") > 0).alias(f"users{w}") for w in (0, 1)],
        *[F.sum(f"{name}{w}").cast("double").alias(f"{name}{w}") for name in ("requests", "cost") for w in (0, 1)],
    )
    change = F.col("cost1") - F.col("cost0")
    both = (F.col("requests0") > 0) & (F.col("requests1") > 0)
    activity0, activity1 = [F.col(f"requests{w}") / F.col(f"users{w}") for w in (0, 1)]
    price0, price1 = [F.col(f"cost{w}") / F.col(f"requests{w}") for w in (0, 1)]
    return rows.select(
        "practice",
        F.col("cost0").alias("previous_cost"),
        F.col("cost1").alias("current_cost"),
        change.alias("cost_change"),
        F.when(both, (F.col("users1") - F.col("users0")) * activity0 * price0).otherwise(change).alias("users_effect"),
        F.when(both, F.col("users1") * (activity1 - activity0) * price0).otherwise(0.0).alias("activity_effect"),
        F.when(both, F.col("requests1") * (price1 - price0)).otherwise(0.0).alias("price_effect"),
    )


CUBE_DIMENSIONS = ["month", "practice", "level", "location", "model"]


def usage_cube(t: Tables) -> DataFrame:
    """Requests, cost, users, sessions and tokens for every combination of month, practice, level, location and model.

    A dimension that is null stands for all its values; the row of five nulls covers
    everything. Only requests of directory users count.

    Requests are added up per month, model, user and session before they meet the
    directory. The rows of each user and of each session are then brought into one
    task, which finds the groups that it counts in. So the shuffles carry these rows
    and the totals of each task, and not 32 groups for every user and session.
    """
    tokens = ["input_tokens", "output_tokens", "cache_read_tokens"]
    sums = ["requests", "cost", *tokens]
    added_up = [F.sum(name).alias(name) for name in sums]
    sessions = t.api_requests.groupBy(F.to_date(F.date_trunc("month", "timestamp")).alias("month"), "model", "user_email", "session_id").agg(
        F.count(F.lit(1)).alias("requests"),
        money_sum("cost_usd").alias("cost"),
        *[F.sum(name).alias(name) for name in tokens],
    )
    people = t.employees.select(F.col("email").alias("user_email"), "practice", "level", "location")

    # Each row stands for a user, with the sums of the user's requests, or for a session.
    # They are merged before they are dealt out, so a very busy user or session has few rows.
    names = ", ".join(sums)
    either = f"stack(2, user_email, null, {names}, null, session_id{', null' * len(sums)}) as (user_email, session_id, {names})"
    counted = sessions.join(people, "user_email").selectExpr(*CUBE_DIMENSIONS, either)
    counted = counted.groupBy(*CUBE_DIMENSIONS, "user_email", "session_id").agg(*added_up)
    # Few bytes arrive in each task, but 32 times the rows are held there: with a fixed number
    # of tasks, adaptive execution doesn't put several together.
    tasks = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # Each bit of a grouping's number tells whether one dimension stands for all its values.
    grouping = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE_DIMENSIONS) - 1))).alias("grouping")
    group = [F.when(F.col("grouping").bitwiseAND(2**i) == 0, F.col(name)).alias(name) for i, name in enumerate(CUBE_DIMENSIONS)]
    return (
        counted.repartition(tasks, "user_email", "session_id")
        .select("*", grouping)
        .select("grouping", *group, "user_email", "session_id", *sums)
        .groupBy("grouping", *CUBE_DIMENSIONS, "user_email", "session_id")
        .agg(*added_up)
        .groupBy("grouping", *CUBE_DIMENSIONS)
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("cost").cast("double").alias("total_cost"),
            F.count("user_email").alias("user_count"),
            F.count("session_id").alias("session_count"),
            *[F.sum(name).alias(name) for name in tokens],
        )
        .drop("grouping")
    )


def recent_daily_cost(t: Tables, days: int = 14) -> DataFrame:
    """Daily trends for the ``days`` calendar days ending at the latest request date.

    The cut-off is a scalar subquery on the date column, so a store
    partitioned by ``event_date`` reads only the last partitions.
    """
    req = t.api_requests
    latest = req.select(F.max("event_date")).scalar()
    recent = req.filter(F.col("event_date") > F.date_sub(latest, days))
    return daily_from(recent).orderBy("date")



def cost_by_terminal_type(t: Tables) -> DataFrame:
    """Cost, requests, active users and sessions per terminal type, costliest first."""
    g = t.api_requests.groupBy("terminal_type").agg(
        money_sum("cost_usd").alias("_cost"),
        F.count(F.lit(1)).alias("request_count"),
        F.count_distinct("user_email").alias("user_count"),
        F.count_distinct("session_id").alias("session_count"),
    )
    return _with_share(g, "_cost").select(
        "terminal_type",
        F.col("_cost").cast("double").alias("total_cost"),
        "request_count",
        "user_count",
        "session_count",
        "cost_share_pct",
    ).orderBy(F.desc("total_cost"), "terminal_type")

_DAILY_SQL = """
SELECT event_date AS date, CAST(SUM(CAST(cost_usd AS DECIMAL(38,12))) AS DOUBLE) AS daily_cost,
       COUNT(*) AS daily_requests, CAST(SUM(input_tokens) AS BIGINT) AS daily_input_tokens,
       CAST(SUM(output_tokens) AS BIGINT) AS daily_output_tokens,
       CAST(SUM(cache_read_tokens) AS BIGINT) AS daily_cache_read_tokens
FROM api_requests GROUP BY event_date
"""

DAILY_TRENDS_SQL = f"SELECT * FROM ({_DAILY_SQL}) ORDER BY date"

TOKEN_ANALYSIS_SQL = f"""
SELECT *, 100.0 * CASE WHEN daily_cache_read_tokens + daily_input_tokens > 0
        THEN daily_cache_read_tokens / (daily_cache_read_tokens + daily_input_tokens) ELSE 0.0 END AS cache_hit_ratio,
       CASE WHEN daily_input_tokens > 0 THEN daily_output_tokens / daily_input_tokens ELSE 0.0 END AS token_efficiency
FROM ({_DAILY_SQL}) ORDER BY date
"""

AVG_DAILY_CACHE_HIT_SQL = f"""
SELECT AVG(cache_hit_ratio) AS avg_cache_hit_ratio, COUNT(*) AS days FROM ({TOKEN_ANALYSIS_SQL})
"""

COST_BY_MODEL_SQL = """
WITH g AS (SELECT model, SUM(CAST(cost_usd AS DECIMAL(38,12))) AS c, COUNT(*) AS n FROM api_requests GROUP BY model)
SELECT model, CAST(c AS DOUBLE) AS total_cost, n AS request_count, CAST(c AS DOUBLE) / n AS avg_cost,
       CASE WHEN SUM(c) OVER () <> 0
            THEN round_even(CAST(c AS DOUBLE) / CAST(SUM(c) OVER () AS DOUBLE) * 100, 1) END AS cost_share_pct
FROM g ORDER BY total_cost DESC, model
"""

MODEL_USAGE_OVER_TIME_SQL = """
SELECT event_date AS date, model, COUNT(*) AS request_count,
       CAST(SUM(CAST(cost_usd AS DECIMAL(38,12))) AS DOUBLE) AS total_cost
FROM api_requests GROUP BY event_date, model ORDER BY date, model
"""

MODEL_COMPARISON_SQL = f"""
WITH m AS ({COST_BY_MODEL_SQL}),
d AS (SELECT model, COUNT(DISTINCT event_date) AS days FROM api_requests GROUP BY model)
SELECT m.*, m.request_count / d.days AS avg_daily_requests
FROM m JOIN d USING (model) ORDER BY total_cost DESC, model
"""

_EMPLOYEES_SQL = """
SELECT email, full_name, practice, level, location FROM staff_directory
WHERE email IS NOT NULL AND full_name IS NOT NULL AND practice IS NOT NULL
  AND level IS NOT NULL AND location IS NOT NULL
"""

COST_BY_PRACTICE_SQL = f"""
WITH e AS ({_EMPLOYEES_SQL}),
g AS (SELECT e.practice, SUM(CAST(r.cost_usd AS DECIMAL(38,12))) AS c, COUNT(DISTINCT r.user_email) AS users, COUNT(*) AS n
      FROM api_requests r JOIN e ON r.user_email = e.email GROUP BY e.practice)
SELECT practice, CAST(c AS DOUBLE) AS total_cost, users AS user_count, n AS request_count,
       CAST(c AS DOUBLE) / n AS avg_cost_per_request,
       CASE WHEN SUM(c) OVER () <> 0
            THEN round_even(CAST(c AS DOUBLE) / CAST(SUM(c) OVER () AS DOUBLE) * 100, 1) END AS cost_share_pct
FROM g ORDER BY total_cost DESC, practice
"""

COST_BY_LEVEL_SQL = f"""
WITH e AS ({_EMPLOYEES_SQL}),
g AS (SELECT e.level, SUM(CAST(r.cost_usd AS DECIMAL(38,12))) AS c, COUNT(DISTINCT r.user_email) AS users, COUNT(*) AS n
      FROM api_requests r JOIN e ON r.user_email = e.email GROUP BY e.level)
SELECT level, CAST(c AS DOUBLE) AS total_cost, users AS user_count, CAST(c AS DOUBLE) / users AS avg_cost_per_user,
       n AS request_count,
       CASE WHEN SUM(c) OVER () <> 0
            THEN round_even(CAST(c AS DOUBLE) / CAST(SUM(c) OVER () AS DOUBLE) * 100, 1) END AS cost_share_pct
FROM g ORDER BY total_cost DESC, level
"""

PRACTICE_COMPARISON_SQL = f"""
WITH p AS ({COST_BY_PRACTICE_SQL})
SELECT practice, metric, value FROM (
  SELECT practice, total_cost, 1 AS m, 'total_cost' AS metric, total_cost AS value FROM p
  UNION ALL SELECT practice, total_cost, 2, 'request_count', CAST(request_count AS DOUBLE) FROM p
) ORDER BY total_cost DESC, practice, m
"""

CACHE_HIT_BY_MODEL_SQL = """
WITH g AS (SELECT model, CAST(SUM(cache_read_tokens) AS BIGINT) AS total_cache_read_tokens,
                  CAST(SUM(input_tokens) AS BIGINT) AS total_input_tokens FROM api_requests GROUP BY model)
SELECT *, 100.0 * CASE WHEN total_cache_read_tokens + total_input_tokens > 0
      THEN total_cache_read_tokens / (total_cache_read_tokens + total_input_tokens) ELSE 0.0 END AS cache_hit_ratio
FROM g ORDER BY cache_hit_ratio DESC, model
"""

COST_TREND_SQL = f"""
SELECT *, AVG(daily_cost) OVER w7 AS cost_7d_avg, AVG(daily_requests) OVER w7 AS requests_7d_avg,
       SUM(daily_cost) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_cost
FROM ({_DAILY_SQL})
WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY date
"""

WEEK_OVER_WEEK_SQL = f"""
WITH d AS (SELECT *, ROW_NUMBER() OVER (ORDER BY date DESC) AS k FROM ({_DAILY_SQL})),
s AS (SELECT COUNT(*) AS days,
             CAST(SUM(CASE WHEN k <= 7 THEN CAST(daily_cost AS DECIMAL(38,12)) END) AS DOUBLE) AS cc,
             CAST(SUM(CASE WHEN k > 7 AND k <= 14 THEN CAST(daily_cost AS DECIMAL(38,12)) END) AS DOUBLE) AS pc,
             SUM(CASE WHEN k <= 7 THEN daily_requests END) AS cr,
             SUM(CASE WHEN k > 7 AND k <= 14 THEN daily_requests END) AS pr FROM d),
v AS (SELECT CASE WHEN days >= 14 THEN cc ELSE 0.0 END AS current_week_cost,
             CASE WHEN days >= 14 THEN pc ELSE 0.0 END AS previous_week_cost,
             CAST(CASE WHEN days >= 14 THEN cr ELSE 0 END AS BIGINT) AS current_week_requests,
             CAST(CASE WHEN days >= 14 THEN pr ELSE 0 END AS BIGINT) AS previous_week_requests FROM s)
SELECT *,
  100.0 * CASE WHEN previous_week_cost > 0 THEN (current_week_cost - previous_week_cost) / previous_week_cost ELSE 0.0 END
    AS cost_change_pct,
  100.0 * CASE WHEN previous_week_requests > 0
    THEN (current_week_requests - previous_week_requests) / previous_week_requests ELSE 0.0 END AS request_change_pct
FROM v
"""

RECENT_DAILY_COST_SQL = f"""
SELECT * FROM ({_DAILY_SQL})
WHERE date > (SELECT MAX(event_date) FROM api_requests) - INTERVAL 14 DAY
ORDER BY date
"""

COST_BY_TERMINAL_TYPE_SQL = """
WITH g AS (SELECT terminal_type, SUM(CAST(cost_usd AS DECIMAL(38,12))) AS c, COUNT(*) AS n,
                  COUNT(DISTINCT user_email) AS users, COUNT(DISTINCT session_id) AS sessions
           FROM api_requests GROUP BY terminal_type)
SELECT terminal_type, CAST(c AS DOUBLE) AS total_cost, n AS request_count, users AS user_count,
       sessions AS session_count,
       CASE WHEN SUM(c) OVER () <> 0
            THEN round_even(CAST(c AS DOUBLE) / CAST(SUM(c) OVER () AS DOUBLE) * 100, 1) END AS cost_share_pct
FROM g ORDER BY total_cost DESC, terminal_type
"""

COST_CHANGE_DRIVERS_SQL = f"""
WITH d AS (SELECT event_date, ROW_NUMBER() OVER (ORDER BY event_date DESC) AS k, COUNT(*) OVER () AS days
           FROM (SELECT DISTINCT event_date FROM api_requests)),
e AS ({_EMPLOYEES_SQL}),
w AS (SELECT practice, k <= 7 AS now, COUNT(DISTINCT user_email) AS u, COUNT(*) AS n,
             CAST(SUM(CAST(cost_usd AS DECIMAL(38,12))) AS DOUBLE) AS c
      FROM api_requests JOIN d USING (event_date) LEFT JOIN e ON email = user_email WHERE k <= 14 AND days >= 14 GROUP BY ALL),
p AS (SELECT x.practice, COALESCE(a.c, 0) AS c0, COALESCE(b.c, 0) AS c1, a.u AS u0, b.u AS u1,
             a.n / a.u AS a0, b.n / b.u AS a1, a.c / a.n AS p0, b.c / b.n AS p1
      FROM (SELECT DISTINCT practice FROM w) x
      LEFT JOIN w a ON a.practice IS NOT DISTINCT FROM x.practice AND NOT a.now
      LEFT JOIN w b ON b.practice IS NOT DISTINCT FROM x.practice AND b.now)
SELECT practice, c0 AS previous_cost, c1 AS current_cost, c1 - c0 AS cost_change,
       COALESCE((u1 - u0) * a0 * p0, c1 - c0) AS users_effect,
       COALESCE(u1 * (a1 - a0) * p0, 0.0) AS activity_effect, COALESCE(u1 * a1 * (p1 - p0), 0.0) AS price_effect
FROM p
"""

USAGE_CUBE_SQL = f"""
WITH e AS ({_EMPLOYEES_SQL})
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, practice, level, location, model, COUNT(*) AS request_count,
       CAST(SUM(CAST(cost_usd AS DECIMAL(38,12))) AS DOUBLE) AS total_cost, COUNT(DISTINCT user_email) AS user_count,
       COUNT(DISTINCT session_id) AS session_count, CAST(SUM(input_tokens) AS BIGINT) AS input_tokens,
       CAST(SUM(output_tokens) AS BIGINT) AS output_tokens, CAST(SUM(cache_read_tokens) AS BIGINT) AS cache_read_tokens
FROM api_requests JOIN e ON user_email = email GROUP BY CUBE (CAST(date_trunc('month', timestamp) AS DATE), practice, level, location, model)
"""
