"""Cheap estimates: distinct listeners, heavy hitters and play-length quantiles.

Distinct counts use HyperLogLog sketches and quantiles Spark's
Greenwald-Khanna summary (``percentile_approx``); both are mergeable,
fixed-size partial aggregates, so each job is a single pass with map-side
combining and a constant-size shuffle per group.  Per-artist reach builds one
sketch per raw spelling and unions the sketches of spellings that repair to
the same name, so the repair runs per spelling, not per play.  Heavy hitters come
from frequent-items sketches, whose size does not grow with the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.encoding import repair
from tunelens.operators.cleaning import merge_spellings

# Relative standard deviation of the HyperLogLog++ sketches; 1% keeps the
# estimate well inside a 5% error bound.
HLL_RSD = 0.01
# log2 of the register count of the mergeable HLL sketches: 2^14 registers
# give about 0.8% relative standard error.
HLL_LG_K = 14
# Quantile summaries of accuracy 1000 place each value within n/1000 ranks.
QUANTILE_ACCURACY = 1000
# Most names a heavy-hitter sketch holds: each count is then off by under
# 0.015% of the plays, and by under 0.1% over all spellings of a name.
TRACKED_NAMES = 24_000


def approx_total_users(listens: DataFrame) -> DataFrame:
    """``approx_users``: estimated distinct non-NULL ``userId`` over all plays."""
    return listens.agg(F.approx_count_distinct("userId", HLL_RSD).cast("long").alias("approx_users"))


def approx_users_by_state_month(listens: DataFrame) -> DataFrame:
    """``state, year, month, est_users`` for each cell with a timed play."""
    return (
        listens.where(F.col("ts").isNotNull())
        .groupBy("state", "year", "month")
        .agg(F.approx_count_distinct("userId", HLL_RSD).cast("long").alias("est_users"))
    )


def approx_artist_reach(listens: DataFrame, repair_mode: str | None = None) -> DataFrame:
    """``artist, est_listeners`` for each non-NULL artist.

    With ``repair_mode`` the artist column holds raw spellings: one sketch is
    built per spelling, and spellings that repair alike have their sketches
    unioned, which counts a listener of two spellings once.
    """
    per_name = (
        listens.where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.hll_sketch_agg("userId", HLL_LG_K).alias("_sketch"))
    )
    if repair_mode:
        per_name = (
            per_name.withColumn("artist", repair("artist", repair_mode))
            .groupBy("artist")
            .agg(F.hll_union_agg("_sketch").alias("_sketch"))
        )
    return per_name.select("artist", F.hll_sketch_estimate("_sketch").cast("long").alias("est_listeners"))


def approx_duration_quantiles(listens: DataFrame, tiers: tuple[str, ...] = ("free", "paid")) -> DataFrame:
    """Median, 90th and 99th percentile of play length per recorded tier.

    Every requested tier gets a row, with NULLs when it has no durations.
    """
    spark = listens.sparkSession
    wanted = spark.createDataFrame([(t,) for t in tiers], "subscription string")
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_tier = (
        listens.where(F.col("subscription").isin(*tiers) & F.col("duration").isNotNull())
        .groupBy("subscription")
        .agg(q.alias("q"))
    )
    return wanted.join(per_tier, on="subscription", how="left").select(
        "subscription",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_hitters(listens: DataFrame, key: str, group: list[str] | None = None,
                  min_share: float = 0.0075, repair_mode: str | None = None, tracked: int = TRACKED_NAMES) -> DataFrame:
    """Values of ``key`` holding about ``min_share`` or more of their group's plays.

    ``[group...,] key, est_plays``. One pass keeps a frequent-items sketch per
    group that never holds more than ``tracked`` values, however many
    there are; counts are off by at most ``3.5 / tracked`` of the plays for each
    raw spelling. With ``repair_mode`` the tracked spellings are repaired
    and added up. The default threshold sits between the must-appear (1%) and
    the must-not-appear (0.5%) shares.
    """
    group = group or []
    sketches = listens.where(F.col(key).isNotNull()).groupBy(*group).agg(
        F.expr(f"approx_top_k({key}, {tracked}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_n"),
    )
    items = sketches.select(*group, "_n", F.inline("_top")).withColumnsRenamed({"item": key, "count": "est_plays"})
    if repair_mode:
        items = merge_spellings(items, [*group, "_n"], key, "est_plays", repair_mode)
    return items.where(F.col("est_plays") >= F.col("_n") * F.lit(min_share)).select(*group, key, "est_plays")


def approx_top_artists(listens: DataFrame, repair_mode: str | None = None) -> DataFrame:
    """Heavily played artists: every artist with at least 1% of plays, none under 0.5%."""
    return heavy_hitters(listens, "artist", repair_mode=repair_mode)


def approx_top_songs(listens: DataFrame, tiers: tuple[str, ...] = ("free", "paid"),
                     repair_mode: str | None = None) -> DataFrame:
    """Heavily played titles per recorded tier: ``tier, song, est_plays``."""
    plays = listens.where(F.col("subscription").isin(*tiers)).withColumnRenamed("subscription", "tier")
    return heavy_hitters(plays, "song", ["tier"], repair_mode=repair_mode)
