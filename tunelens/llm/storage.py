"""What jobs share with their executors: intermediate data, and this package's code."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelens.llm.tokens import forget_words

_SHIPPED: set[str] = set()


def with_package(frame: DataFrame) -> DataFrame:
    """``frame``, once the session's Python workers are sure to find this package."""
    context = frame.sparkSession.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(__file__).parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _SHIPPED.add(context.applicationId)
    return frame


def map_batches(
    frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType, tokenizes: bool = False,
) -> DataFrame:
    """``frame.mapInArrow``, with workers that give back memory they no longer need.

    Words kept by a tokenizer stay from one partition to the next only where
    ``function`` ``tokenizes``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not tokenizes:
            forget_words()
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return with_package(frame).mapInArrow(run, schema)


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, set for checkpoints too.

    Only a local session that names none gets a temporary folder; on a
    cluster a missing setting is an error, since executors do not share
    their local disks.
    """
    context = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not found:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        found = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(found)
    return context.getCheckpointDir() or found


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and stored in the shared folder, its lineage cut."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept as a Parquet table in the shared folder: smaller than a checkpoint."""
    spark = frame.sparkSession
    path = f"{shared_dir(spark)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def ready_to_join(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A narrow table of ids, stored, and broadcast in joins only if it has at most ``most`` rows."""
    rows = checkpointed(rows)
    return F.broadcast(rows) if rows.count() <= most else rows


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` that is different in every row and in the order of ``doc_id``, nulls last.

    It is the id itself where no id is null or repeated. Otherwise the rows are
    sorted, numbered and stored, so that a row has the same key in every read.
    """
    odd = docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    if odd.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id"))
    return checkpointed(docs.orderBy(F.col("doc_id").asc_nulls_last()).withColumn("row_key", F.monotonically_increasing_id()))


def without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` but those whose ``row_key`` is a ``doc_id`` in ``found``; the key is dropped."""
    keys = found.select(F.col("doc_id").alias("row_key")).distinct()
    return rows.join(ready_to_join(keys), "row_key", "left_anti").select([x for x in rows.columns if x != "row_key"])
