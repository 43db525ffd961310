"""The stored listens table: Parquet, split by load, then by UTC year and month.

Cleaning runs once at load; every panel then reads the stored table, whose
month partitions let Spark prune whole folders for time-bounded questions and
whose columnar files give vectorised, column-pruned scans.

Batch loads, corrected deliveries and streams share one table. Each load owns
its rows (see ``sources.loads``), so it can be sent again at any time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators.repeats import maybe_among
from tunelens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, PLAY_MARKS
from tunelens.sources.loads import files_side_by_side, read_loads, write_load

PARTITION_COLUMNS = ["year", "month"]


def write_listens(listens: DataFrame, path: str, load_id: str = "initial", by_artist: bool = False) -> None:
    """Store cleaned listens as the load ``load_id`` of the table at ``path``, one folder per (year, month).

    What the same load stored before is replaced, also in months that it no
    longer has. Rows with a NULL ``ts`` go to the NULL partition. There is no
    shuffle by month before the write: a busy month would then land in one
    task. Each task writes one file per month it holds.

    ``by_artist`` sorts each month by artist over all tasks instead, which costs
    a shuffle: questions about one artist then read few files. The time of the play is part
    of the order, so that a busy artist's month is split like any other.
    """
    rows = listens.select(*CLEAN_COLUMNS)
    if by_artist:
        order = [*PARTITION_COLUMNS, "artist", "ts"]
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    write_load(rows, path, load_id, PARTITION_COLUMNS, bloom_filter="artist", in_order=by_artist)


def write_loads(loads: dict[str, DataFrame], path: str, at_once: int = 8) -> None:
    """Store several loads, by ``load_id``, as ``write_listens`` does each.

    No load touches another's rows, so up to ``at_once`` are written at a time:
    a small load has too few tasks to keep a cluster busy.
    """
    if not loads:
        return
    # Held over all writes, as the setting belongs to the session that they share.
    with files_side_by_side(next(iter(loads.values())).sparkSession), ThreadPoolExecutor(max_workers=at_once) as pool:
        for done in [pool.submit(write_listens, listens, path, load_id) for load_id, listens in loads.items()]:
            done.result()


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows, with the ``load_id`` that each belongs to in front."""
    return read_loads(spark, path, CLEAN_SCHEMA)


def read_listens(spark: SparkSession, path: str) -> DataFrame:
    """The stored listens table with its 22 columns in their usual order."""
    return read_stored(spark, path).select(*CLEAN_COLUMNS)


def write_new_listens(listens: DataFrame, path: str, load_id: str) -> None:
    """Store only the plays that no other load has, each once, as the load ``load_id``.

    Plays are the same when all 22 columns are equal, NULLs included. Of the
    stored table only the months that the delivery has are read, and only plays
    that may be in it are compared.
    """
    delivered = listens.select(*CLEAN_COLUMNS)
    months = [F.col("year").eqNullSafe(m.year) & F.col("month").eqNullSafe(m.month) for m in listens.select("year", "month").distinct().collect()]
    stored = read_loads(listens.sparkSession, path, CLEAN_SCHEMA, without=load_id)
    known = stored.where(reduce(lambda a, b: a | b, months, F.lit(False))).select(*CLEAN_COLUMNS)
    write_listens(delivered.subtract(maybe_among(known, delivered, PLAY_MARKS)), path, load_id)
