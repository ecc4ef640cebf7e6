"""Tool metrics: usage, reliability and permission decisions.

Everything is aggregated per tool (or per tool, decision and source) first;
the global windows of the reliability score then run over one row per tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.functions.exprs import normalize_01, pct_1dp_half_up, round_half_even, share_pct
from telemetry_spark.functions.filters import SCOPES, Filters, restrict
from telemetry_spark.functions.partitions import by_session
from telemetry_spark.tables import Tables

TOOL_USAGE_COLUMNS = ["tool_name", "use_count", "avg_duration_ms", "success_rate", "success_count", "failure_count"]


def tool_usage(t: Tables, f: Filters | None = None) -> DataFrame:
    """Uses, mean duration, successes, failures and success rate per tool.

    ``success`` counts only when exactly ``'true'`` and failure only when
    exactly ``'false'``; any other text is a use that is neither.
    """
    results = restrict(t.tool_results, f, SCOPES["tool_usage"], t.employees)
    g = results.groupBy("tool_name").agg(
        F.count(F.lit(1)).alias("use_count"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.count_if(F.col("success") == F.lit("true")).alias("success_count"),
        F.count_if(F.col("success") == F.lit("false")).alias("failure_count"),
    )
    return g.select(
        "tool_name",
        "use_count",
        "avg_duration_ms",
        pct_1dp_half_up("success_count", "use_count").alias("success_rate"),
        "success_count",
        "failure_count",
    ).orderBy(F.desc("use_count"), "tool_name")


def tool_performance(t: Tables, f: Filters | None = None) -> DataFrame:
    """Tool usage with usage share, a reliability score and a reliability rank.

    ``score = 0.7 n(success_rate) + 0.3 (1 - n(avg_duration_ms))`` with
    min-max scaling over all tools, rounded half to even to 3 places (1.0 for a
    single tool). Ranks are distinct: ties go to more uses, then the name.
    """
    u = tool_usage(t, f)
    every = Window.partitionBy()
    score = F.lit(0.7) * normalize_01(
        "success_rate", F.min("success_rate").over(every), F.max("success_rate").over(every)
    ) + F.lit(0.3) * (
        F.lit(1.0)
        - normalize_01("avg_duration_ms", F.min("avg_duration_ms").over(every), F.max("avg_duration_ms").over(every))
    )
    scored = u.select(
        *TOOL_USAGE_COLUMNS,
        share_pct("use_count", F.sum("use_count").over(every)).alias("usage_share_pct"),
        F.when(F.count(F.lit(1)).over(every) == 1, F.lit(1.0))
        .otherwise(round_half_even(score, 3))
        .alias("reliability_score"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("reliability_score"), F.desc("use_count"), "tool_name"))
    return scored.withColumn("reliability_rank", rank.cast("int")).orderBy("reliability_rank")


def top_tools_by_usage(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` most used tools."""
    return tool_usage(t).limit(k)


def top_tools_by_reliability(t: Tables, k: int = 17) -> DataFrame:
    """The tools ranked 1..k by reliability."""
    return tool_performance(t).filter(F.col("reliability_rank") <= k).orderBy("reliability_rank")


def tool_decisions_summary(t: Tables, f: Filters | None = None) -> DataFrame:
    """Permission decisions per (tool, decision, source), most frequent first."""
    d = restrict(t.tool_decisions, f, SCOPES["tool_decisions_summary"], t.employees)
    return (
        d.groupBy("tool_name", "decision", "source")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "tool_name", "decision", "source")
    )


def decision_source_totals(t: Tables) -> DataFrame:
    """Decisions per decision source."""
    return (
        t.tool_decisions.groupBy("source").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "source")
    )


def top_tool_decisions(t: Tables, k: int = 10) -> DataFrame:
    """The decision breakdown of the ``k`` tools with the most decisions."""
    summary = tool_decisions_summary(t)
    top = (
        summary.groupBy("tool_name")
        .agg(F.sum("count").alias("_n"))
        .orderBy(F.desc("_n"), "tool_name")
        .limit(k)
        .select("tool_name")
    )
    return summary.join(top, "tool_name", "left_semi").orderBy(F.desc("count"), "tool_name", "decision", "source")


def tool_chains(t: Tables, min_support: float = 0.05, longest: int = 5) -> DataFrame:
    """Tools that many sessions use directly one after another in the same order.

    A chain has two to ``longest`` tools and is found in at least ``min_support`` of
    all sessions that used a tool. ``use_count`` are the places where it occurs,
    overlapping ones included. Redelivered events count once.

    The results are shuffled once, by session, for the order of the uses and the
    counts within sessions alike; only counts per chain travel after that.
    """
    uses = t.tool_results.select("session_id", "event_id", "timestamp", "tool_name")
    uses = by_session(uses).dropDuplicates(["session_id", "event_id"])
    in_order = Window.partitionBy("session_id").orderBy("timestamp", "event_id")
    names = [f"tool_{n}" for n in range(1, longest + 1)]
    following = uses.select("session_id", *[F.lead("tool_name", n).over(in_order).alias(name) for n, name in enumerate(names)])
    chains = F.array(*[
        F.when(
            F.col(names[length - 1]).isNotNull(),
            F.struct(*[(F.col(name) if n < length else F.lit(None).cast("string")).alias(name) for n, name in enumerate(names)]),
        )
        for length in range(2, longest + 1)
    ])
    found = following.select("session_id", F.explode(F.array_compact(chains)).alias("chain")).select("session_id", "chain.*")
    total = t.tool_results.select(F.count_distinct("session_id")).scalar()
    return (
        found.groupBy("session_id", *names)
        .agg(F.count(F.lit(1)).alias("uses"))
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("session_count"), F.sum("uses").alias("use_count"))
        .withColumn("support", F.col("session_count") / total)
        .where(F.col("support") >= min_support)
        .orderBy(F.desc("session_count"), *names)
    )


def decision_automation_share(t: Tables) -> DataFrame:
    """Share of decisions made by configuration (``automatic``) versus by a person."""
    mode = F.when(F.col("source") == F.lit("config"), F.lit("automatic")).otherwise(F.lit("manual"))
    g = t.tool_decisions.groupBy(mode.alias("mode")).agg(F.count(F.lit(1)).alias("count"))
    return g.withColumn("share_pct", share_pct("count", F.sum("count").over(Window.partitionBy()))).orderBy("mode")


_TOOL_USAGE_SQL = """
SELECT tool_name, COUNT(*) AS use_count, AVG(duration_ms) AS avg_duration_ms,
       ((2000 * COUNT(*) FILTER (WHERE success = 'true') + COUNT(*)) // (2 * COUNT(*))) / 10.0 AS success_rate,
       COUNT(*) FILTER (WHERE success = 'true') AS success_count,
       COUNT(*) FILTER (WHERE success = 'false') AS failure_count
FROM tool_results GROUP BY tool_name
"""

TOOL_USAGE_SQL = f"SELECT * FROM ({_TOOL_USAGE_SQL}) ORDER BY use_count DESC, tool_name"

TOP_TOOLS_BY_USAGE_SQL = f"SELECT * FROM ({_TOOL_USAGE_SQL}) ORDER BY use_count DESC, tool_name LIMIT 10"

TOOL_PERFORMANCE_SQL = f"""
WITH u AS ({_TOOL_USAGE_SQL}),
s AS (SELECT *, round_even(CAST(use_count AS DOUBLE) / SUM(use_count) OVER () * 100, 1) AS usage_share_pct,
             CASE WHEN COUNT(*) OVER () = 1 THEN 1.0 ELSE round_even(
               0.7 * (success_rate - MIN(success_rate) OVER ()) / (MAX(success_rate) OVER () - MIN(success_rate) OVER () + 1e-9)
               + 0.3 * (1 - (avg_duration_ms - MIN(avg_duration_ms) OVER ())
                            / (MAX(avg_duration_ms) OVER () - MIN(avg_duration_ms) OVER () + 1e-9)), 3) END
               AS reliability_score
      FROM u)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY reliability_score DESC, use_count DESC, tool_name) AS INTEGER)
            AS reliability_rank
FROM s ORDER BY reliability_rank
"""

TOP_TOOLS_BY_RELIABILITY_SQL = f"SELECT * FROM ({TOOL_PERFORMANCE_SQL}) WHERE reliability_rank <= 17 ORDER BY reliability_rank"

TOOL_DECISIONS_SUMMARY_SQL = """
SELECT tool_name, decision, source, COUNT(*) AS count FROM tool_decisions
GROUP BY tool_name, decision, source ORDER BY count DESC, tool_name, decision, source
"""

DECISION_SOURCE_TOTALS_SQL = """
SELECT source, COUNT(*) AS count FROM tool_decisions GROUP BY source ORDER BY count DESC, source
"""

TOP_TOOL_DECISIONS_SQL = f"""
WITH top AS (SELECT tool_name FROM tool_decisions GROUP BY tool_name ORDER BY COUNT(*) DESC, tool_name LIMIT 10)
SELECT * FROM ({TOOL_DECISIONS_SUMMARY_SQL}) WHERE tool_name IN (SELECT tool_name FROM top)
ORDER BY count DESC, tool_name, decision, source
"""

DECISION_AUTOMATION_SHARE_SQL = """
WITH g AS (SELECT CASE WHEN source = 'config' THEN 'automatic' ELSE 'manual' END AS mode, COUNT(*) AS count
           FROM tool_decisions GROUP BY 1)
SELECT mode, count, round_even(CAST(count AS DOUBLE) / SUM(count) OVER () * 100, 1) AS share_pct
FROM g ORDER BY mode
"""

_CHAINS_BY_LENGTH = " UNION ALL ".join(
    "SELECT session_id, " + ", ".join(f"{f't{n}' if n <= length else 'NULL'} AS tool_{n}" for n in range(1, 6)) + f" FROM u WHERE t{length} IS NOT NULL"
    for length in range(2, 6)
)

TOOL_CHAINS_SQL = f"""
WITH u AS (
  SELECT session_id, tool_name AS t1, {', '.join(f'LEAD(tool_name, {n - 1}) OVER w AS t{n}' for n in range(2, 6))}
  FROM (SELECT DISTINCT session_id, event_id, timestamp, tool_name FROM tool_results)
  WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, event_id)
)
SELECT tool_1, tool_2, tool_3, tool_4, tool_5, COUNT(DISTINCT session_id) AS session_count, COUNT(*) AS use_count,
       COUNT(DISTINCT session_id) / (SELECT COUNT(DISTINCT session_id) FROM tool_results) AS support
FROM ({_CHAINS_BY_LENGTH}) GROUP BY ALL HAVING support >= 0.05
ORDER BY session_count DESC, tool_1 NULLS FIRST, tool_2 NULLS FIRST, tool_3 NULLS FIRST, tool_4 NULLS FIRST, tool_5 NULLS FIRST
"""
