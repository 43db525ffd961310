"""Column layouts of the raw play events and of the cleaned listens table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 fields a player client sends for one play, in delivery order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("itemInSession", T.LongType()),
        T.StructField("auth", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("registration", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The cleaned listens table: the raw fields with `level` renamed `subscription`,
# `ts` as an instant, and three calendar columns derived from it in UTC.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("subscription" if f.name == "level" else f.name,
                      T.TimestampType() if f.name == "ts" else f.dataType)
        for f in RAW_SCHEMA.fields
    ]
    + [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
#: What tells most plays apart, without the names that cleaning repairs and what follows from ``ts``.
PLAY_MARKS = [c for c in CLEAN_COLUMNS if c not in ("song", "artist", "year", "month", "month_name")]

# Scope label for "no state filter" in all-scope jobs and scope arguments.
NATIONWIDE = "Nationwide"
