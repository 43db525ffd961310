"""Calendar parts of epoch-millisecond play times, always in UTC.

The parts are computed from whole days since the epoch, so they do not depend
on the session time zone and stay simple integer arithmetic inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
#: Timestamps count microseconds in 64 bits.
MAX_MS = (2**63 - 1) // 1000 - MS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def representable(ms: Column | str) -> Column:
    """``ms``, or NULL where Spark's timestamps do not reach it (a time in nanoseconds, say)."""
    ms = _col(ms)
    return F.when(ms.between(-MAX_MS, MAX_MS), ms)


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """The instant ``ms`` milliseconds after 1970-01-01 UTC, milliseconds kept."""
    return F.timestamp_millis(representable(ms))


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    ms = representable(ms)
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def timestamp_to_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(_col(ts))


def utc_year(ms: Column | str) -> Column:
    return F.year(utc_date(ms))


def utc_month(ms: Column | str) -> Column:
    return F.month(utc_date(ms))


def utc_month_name(ms: Column | str) -> Column:
    """Full English month name, such as ``December``."""
    return F.date_format(utc_date(ms), "MMMM")


def utc_hour(ms: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return F.floor(F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def utc_iso_weekday(ms: Column | str) -> Column:
    """Day of the week in UTC, 1 = Monday to 7 = Sunday."""
    # dayofweek gives 1 = Sunday .. 7 = Saturday.
    return F.pmod(F.dayofweek(utc_date(ms)) + F.lit(5), F.lit(7)) + F.lit(1)


def utc_hour_start(ms: Column | str) -> Column:
    """The instant at the start of the UTC hour holding ``ms``."""
    ms = representable(ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))
