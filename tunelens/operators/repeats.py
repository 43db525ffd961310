"""Find rows that may occur more than once without moving the rows that do not.

Only 64-bit hashes are shuffled. Those that matter are marked in a table of
bits with a fixed size, which is broadcast however many there are: more marks
let more rows through, but never cost more memory. Rows let through are
compared by their real values, so results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the table of marks.
MARK_WORDS = 1 << 20


def _hash(columns: list[str]) -> Column:
    return F.xxhash64(*[F.col(c) for c in columns])


def _word(value: Column) -> Column:
    return F.pmod(F.shiftright(value, 6), F.lit(MARK_WORDS))


def _bit(value: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int"))


def _with_mark(rows: DataFrame, hashes: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``_marked``: false only if the hash of ``columns`` is not among ``hashes`` (``_hash``)."""
    marks = hashes.groupBy(_word(F.col("_hash")).alias("_word")).agg(F.bit_or(_bit(F.col("_hash"))).alias("_bits"))
    marked = F.coalesce(F.col("_bits").bitwiseAND(_bit(_hash(columns))) != 0, F.lit(False))
    return rows.withColumn("_word", _word(_hash(columns))).join(F.broadcast(marks), "_word", "left").select(*rows.columns, marked.alias("_marked"))


def _repeated_hashes(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.groupBy(_hash(columns).alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_hash")


def maybe_repeated(rows: DataFrame, columns: list[str]) -> DataFrame:
    """All rows that equal another one in ``columns``, and a few that do not."""
    return _with_mark(rows, _repeated_hashes(rows, columns), columns).where("_marked").drop("_marked")


def maybe_among(rows: DataFrame, others: DataFrame, columns: list[str]) -> DataFrame:
    """All rows that equal one of ``others`` in ``columns``, and some that do not."""
    return _with_mark(rows, others.select(_hash(columns).alias("_hash")), columns).where("_marked").drop("_marked")


def distinct_rows(rows: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Each distinct row once, NULLs being equal; of the result only ``keep`` is returned.

    ``columns`` tell most different rows apart and are cheap to compute. Rows
    that nothing equals in them stay where they are.
    """
    keep = keep or rows.columns
    marked = _with_mark(rows, _repeated_hashes(rows, columns), columns)
    once, others = marked.where("NOT _marked"), marked.where("_marked").drop("_marked")
    return once.select(*keep).unionByName(others.distinct().select(*keep))
