"""Parquet tables that many loads share, each owning its rows.

A load's rows lie in a folder of their own, ``load=<digest of its load_id>``,
below which they may be partitioned further. Writing a load again replaces
that folder and nothing else: rows that a corrected delivery no longer has are
gone, and no other load's files are read or written. ``load_id`` itself is a
column, so it may hold any text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_ID = "load_id"
#: The partition column that names a load's folder.
LOAD_KEY = "load"
#: Partitions that one task writes at a time, such as months.
OPEN_FILES = 64
#: Bytes that each of these files collects before it writes a row group. They are all
#: in memory at once, so the usual 128 MB each would let a task's memory grow with its rows.
ROW_GROUP_BYTES = 8 * 1024 * 1024


def load_key(load_id: str) -> str:
    """The folder name of a load, whatever characters its id holds."""
    return hashlib.sha256(load_id.encode()).hexdigest()[:24]


@contextmanager
def files_side_by_side(spark: SparkSession, most: int = OPEN_FILES) -> Iterator[None]:
    """Within this block, tasks write up to ``most`` partitions of a table at a time.

    Spark otherwise sorts all rows of a task by partition first, in memory and
    then on disk. Rows of further partitions are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_load(
    rows: DataFrame, path: str, load_id: str, partition_by: Sequence[str] = (), bloom_filter: str | None = None, in_order: bool = False,
) -> None:
    """Make ``rows`` the load ``load_id`` of the table at ``path``, in place of what it stored before.

    ``bloom_filter`` names a column by whose values readers can skip files.
    ``in_order`` says that each task's rows are sorted by partition already.
    """
    writer = rows.withColumn(LOAD_ID, F.lit(load_id)).write.mode("overwrite")
    if bloom_filter:
        writer = writer.option(f"parquet.bloom.filter.enabled#{bloom_filter}", "true")
    if not in_order:
        writer = writer.option("parquet.block.size", str(ROW_GROUP_BYTES))
    with nullcontext() if in_order else files_side_by_side(rows.sparkSession):
        writer.partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/{LOAD_KEY}={load_key(load_id)}")


def read_loads(spark: SparkSession, path: str, schema: T.StructType | None = None, without: str | None = None) -> DataFrame:
    """The rows of all loads, with ``load_id`` in front; ``without`` names one whose files are not touched.

    Without ``schema`` it is taken from the files.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(LOAD_ID, T.StringType()), T.StructField(LOAD_KEY, T.StringType())]))
    rows = reader.parquet(path)
    if without is not None:
        rows = rows.where(F.col(LOAD_KEY) != load_key(without))
    return rows.select(LOAD_ID, *[c for c in rows.columns if c not in (LOAD_ID, LOAD_KEY)] if schema is None else schema.names)
