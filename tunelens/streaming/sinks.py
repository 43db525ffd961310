"""Result tables for streaming jobs, written from ``foreachBatch``.

- ``publish`` stores a result that the query recomputes: each micro-batch
  writes the whole of it as a new version.
- ``upsert`` merges changed rows into a table with one row per key. The table
  is split by key or by time, and a batch rewrites only the parts it changes.

Either names its files current only once all are there, so a reader always
sees a complete result. Writing a batch again after a failure gives the same
table.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Versions of a published table, or of a part, that stay readable; the next one takes the oldest one's folder.
KEPT_VERSIONS = 4
#: Parts of a table that is split by its keys.
KEY_RANGES = 16
_PART, _PLACE, _NEW = "part", "place", "_new"


def _current_version(spark: SparkSession, path: str) -> int:
    """Number of the last complete version; 0 before the first."""
    marks = spark.read.schema("version long").option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true")
    try:
        return marks.parquet(f"{path}/published").agg(F.max("version")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def publish(df: DataFrame, path: str, version: int | None = None) -> None:
    """Store ``df`` as a version of the table at ``path``, by default the next, then make it the current one."""
    if version is None:
        version = _current_version(df.sparkSession, path) + 1
    place = version % KEPT_VERSIONS
    df.write.mode("overwrite").parquet(f"{path}/versions/{place}")
    mark = df.sparkSession.range(1).coalesce(1).select(F.lit(version).cast("long").alias("version"))
    mark.write.mode("overwrite").parquet(f"{path}/published/{place}")


def read_published(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A version of a published table, by default the current one; it stays readable for the next few."""
    return spark.read.parquet(f"{path}/versions/{(version or _current_version(spark, path)) % KEPT_VERSIONS}")


def _contents(spark: SparkSession, path: str) -> tuple[dict[str, int], T.StructType | None]:
    """Where the current rows of each part lie, and the table's columns."""
    if not _current_version(spark, f"{path}/contents"):
        return {}, None
    row = read_published(spark, f"{path}/contents").first()
    return row.places, T.StructType.fromJson(json.loads(row.columns))


def upsert(changed: DataFrame, path: str, keys: list[str], part: Column | None = None) -> None:
    """Merge ``changed`` rows into the table at ``path``, which holds one row per key.

    ``part`` is a function of the keys, by default their hash: only parts in
    which rows changed are read and written. Use the week or month of keys that
    hold a time, so that new plays leave the past alone.
    """
    spark = changed.sparkSession
    part = F.pmod(F.hash(*keys), F.lit(KEY_RANGES)) if part is None else part
    places, columns = _contents(spark, path)
    changed = changed.withColumn(_PART, part.cast("string")).persist()
    try:
        moved = {row[0]: (places.get(row[0], -1) + 1) % KEPT_VERSIONS for row in changed.select(_PART).distinct().collect()}
        rows = changed.withColumn(_NEW, F.lit(1))
        if moved.keys() & places.keys():
            stored = _parts(spark, path, {x: places[x] for x in moved.keys() & places.keys()}, columns)
            rows = stored.withColumn(_NEW, F.lit(0)).unionByName(rows)
        values = [c for c in changed.columns if c not in (*keys, _PART)]
        # One aggregation with map-side combining; NULL is a key like any other.
        last = rows.groupBy(_PART, *keys).agg(F.max_by(F.struct(*values), F.col(_NEW)).alias("_last"))
        place = F.lit(0)
        for number in range(1, KEPT_VERSIONS):
            place = F.when(F.col(_PART).isin([x for x, at in moved.items() if at == number]), F.lit(number)).otherwise(place)
        last.select(*keys, *[F.col("_last")[c].alias(c) for c in values], _PART, place.alias(_PLACE)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(_PART, _PLACE).parquet(f"{path}/parts")
        schema = changed.select(*keys, *values).schema.json()
        publish(spark.createDataFrame([({**places, **moved}, schema)], "places map<string,int>, columns string").coalesce(1), f"{path}/contents")
    finally:
        changed.unpersist()


def _parts(spark: SparkSession, path: str, places: dict[str, int], columns: T.StructType) -> DataFrame:
    if not places:
        return spark.createDataFrame([], columns).withColumn(_PART, F.lit(""))
    split = T.StructType([*columns.fields, T.StructField(_PART, T.StringType()), T.StructField(_PLACE, T.StringType())])
    folder = F.concat_ws("/", _PART, _PLACE)
    return spark.read.schema(split).parquet(f"{path}/parts").where(folder.isin([f"{x}/{at}" for x, at in places.items()])).drop(_PLACE)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table kept by ``upsert``."""
    return _parts(spark, path, *_contents(spark, path)).drop(_PART)
