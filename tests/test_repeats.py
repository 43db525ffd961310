"""Rows that occur more than once, found without moving all others."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from helpers import norm_rows
from tunelens.operators import quality, trends
from tunelens.operators.cleaning import clean_listens
from tunelens.operators.repeats import distinct_rows, maybe_among
from tunelens.schema import CLEAN_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from tunelens.sources.curated import read_listens, write_listens


def made_up_plays(spark, count=40):
    """Plays of which every fourth came twice; every third has no listener."""
    plays = spark.range(count).select(*[
        {"userId": F.when(F.col("id") % 3 > 0, F.col("id")), "ts": F.lit(1704067199999) + F.col("id") * 86_400_000, "duration": F.lit(60.0),
         "state": F.lit("MA")}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields
    ])
    return plays.unionByName(plays.where(F.pmod(F.floor(F.col("ts") / 86_400_000), F.lit(4)) == 0))


@pytest.fixture
def no_small_tables(spark):
    """As with many repeats: Spark takes no table for small enough to broadcast."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plays_that_came_once_are_not_shuffled_to_find_copies(spark, no_small_tables):
    found = quality.exact_duplicate_plays(made_up_plays(spark))
    assert "SortMergeJoin" not in plan_of(found) and "ShuffledHashJoin" not in plan_of(found)
    assert [r.copies for r in found.collect()] == [2] * 10


def test_distinct_rows_compare_real_values(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (1, None, "b"), (2, 5, "c"), (None, None, None), (None, None, None)], "x int, y int, z string")
    expected = norm_rows(rows.distinct().collect())
    assert norm_rows(distinct_rows(rows, ["x", "y"]).collect()) == expected
    assert sorted(str(r.z) for r in distinct_rows(rows, ["x", "y"], keep=["z"]).collect()) == ["None", "a", "b", "c"]
    assert {r.z for r in maybe_among(rows, rows.where("x = 1"), ["x", "y"]).collect()} >= {"a", "b"}


def test_peaks_do_not_group_plays_that_came_once_by_all_columns(spark):
    plays = clean_listens(made_up_plays(spark))
    peaks = trends.peak_concurrent_plays(plays)
    assert {r.peak for r in peaks.collect()} == {1}
    assert "_marked" in peaks._jdf.queryExecution().analyzed().toString()


def test_months_are_written_side_by_side_instead_of_sorted(spark, scratch_dir, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def watched(writer, *args, **options):
        seen.append(int(spark.conf.get(setting)))
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(setting)
    # 70 months and more, so that some are written after the others.
    plays = made_up_plays(spark, 2400).coalesce(1)
    write_listens(clean_listens(plays), f"{scratch_dir}/listens")
    assert seen[0] > 1 and spark.conf.get(setting) == before
    assert norm_rows(read_listens(spark, f"{scratch_dir}/listens").collect()) == norm_rows(clean_listens(plays).select(*CLEAN_COLUMNS).collect())
    assert plays.columns == RAW_COLUMNS
