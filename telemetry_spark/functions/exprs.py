"""Scalar column expressions used throughout the metrics.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal so that the result does not depend on the order
# in which partitions are combined; the total is returned as a double.
MONEY = "decimal(38,12)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Order-independent sum of a double money column, as a decimal."""
    return F.sum(col(c).cast(MONEY))


def exact_sum(c) -> Column:
    """:func:`money_sum` as a double."""
    return money_sum(c).cast("double")


def ratio(a, b) -> Column:
    """``a / b`` when ``b > 0``, else 0."""
    a, b = col(a), col(b)
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def round_half_even(x, places: int) -> Column:
    """Rounds like NumPy: ``rint(x * 10^d) / 10^d`` on the double value."""
    scale = float(10**places)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def share_pct(part, total) -> Column:
    """``part / total * 100`` rounded half to even to 1 place; null when total is 0."""
    part, total = col(part).cast("double"), col(total).cast("double")
    return F.when(total != 0, round_half_even(part / total * F.lit(100.0), 1))


def floordiv(a, b) -> Column:
    """Exact integer ``floor(a / b)`` for a positive integer ``b``."""
    a, b = col(a).cast("long"), col(b).cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def pct_1dp_half_up(num, den) -> Column:
    """``round(100 * num / den, 1)``, halves away from zero, for counts ``num >= 0``.

    Computed in integers as ``floor((2000 num + den) / (2 den)) / 10`` so that no
    floating error can move a half. Null when ``den`` is 0.
    """
    num, den = col(num).cast("long"), col(den).cast("long")
    tenths = floordiv(num * F.lit(2000) + den, den * F.lit(2))
    return F.when(den > 0, tenths.cast("double") / F.lit(10.0))


def minutes_1dp(start, end) -> Column:
    """Minutes from ``start`` to ``end``, rounded to 1 place, halves away from zero.

    ``floor((ms + 3000) / 6000) / 10`` on the millisecond difference (mirrored
    for a negative difference).
    """
    ms = F.unix_millis(col(end)) - F.unix_millis(col(start))
    pos = floordiv(ms + F.lit(3000), F.lit(6000))
    neg = -floordiv(-ms + F.lit(3000), F.lit(6000))
    return F.when(ms >= 0, pos).otherwise(neg).cast("double") / F.lit(10.0)


def error_category(status_code) -> Column:
    """Error class of an HTTP-like status text."""
    s = col(status_code)
    return (
        F.when(s.startswith("4"), F.lit("Client Error"))
        .when(s.startswith("5"), F.lit("Server Error"))
        .when(s == F.lit("timeout"), F.lit("Timeout"))
        .otherwise(F.lit("Other"))
    )


def severity(mean_attempts) -> Column:
    """Severity bucket of a mean retry count: [0, 1] Low, (1, 2] Medium, above 2 High."""
    a = col(mean_attempts)
    return (
        F.when(a < 0, F.lit(None).cast("string"))
        .when(a <= 1, F.lit("Low"))
        .when(a <= 2, F.lit("Medium"))
        .when(a > 2, F.lit("High"))
    )


def normalize_01(x, lo, hi) -> Column:
    """``(x - lo) / (hi - lo + 1e-9)``: min-max scaling that tolerates ``lo == hi``."""
    return (col(x) - col(lo)) / (col(hi) - col(lo) + F.lit(1e-9))
