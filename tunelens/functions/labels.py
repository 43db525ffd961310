"""Display labels and exact numeric helpers shared by the dashboard tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Summing durations as decimals makes totals exact and independent of
# partitioning and row order.  Nine decimals hold nanoseconds.
DURATION_SCALE = 9
DURATION_DECIMAL = f"decimal(28,{DURATION_SCALE})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_duration(c: Column | str = "duration") -> Column:
    """Duration as a decimal, for order-independent sums."""
    return _col(c).cast(DURATION_DECIMAL)


def sum_seconds(c: Column | str = "duration") -> Column:
    """Exact sum of seconds as a decimal; NULL when every value is NULL."""
    return F.sum(exact_duration(c))


def minutes_of(exact_seconds: Column) -> Column:
    """An exact sum of seconds as double minutes (the division is in double)."""
    return exact_seconds.cast("double") / F.lit(60.0)


def mean_of(exact_sum: Column, n: Column) -> Column:
    """Mean from an exact sum and a count, as a double; NULL when ``n`` is 0."""
    return exact_sum.cast("double") / n.cast("double")


def rounded_label(value: Column, divisor: float, suffix: str) -> Column:
    """``value / divisor`` rounded half to even, then ``suffix``; NULL stays NULL."""
    return F.concat(F.bround(value / F.lit(divisor), 0).cast("long").cast("string"), F.lit(suffix))


def percent_label(pct: Column) -> Column:
    """A percentage with exactly one decimal and a ``%`` sign.

    ``format_number`` rounds the exact binary value half to even, so 6.25
    gives ``6.2`` and 0.05 (slightly above in binary) gives ``0.1``.
    """
    return F.concat(F.regexp_replace(F.format_number(pct, 1), ",", ""), F.lit("%"))
