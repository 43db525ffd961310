"""Everything the dashboard shows about one artist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.functions.labels import minutes_of, sum_seconds


def month_label() -> Column:
    """The UTC month of a play, such as ``2024-03``; NULL without a time."""
    return F.when(F.col("year").isNotNull(), F.format_string("%04d-%02d", "year", "month"))


def artist_deep_dive(listens: DataFrame, artist: str) -> DataFrame:
    """One artist's plays in total and by month, state, tier and song.

    ``panel, rank, item, plays, listeners, minutes``. Panels are ``total`` (one
    row, also without any plays), ``months`` in calendar order, and ``states``,
    ``tiers`` and ``songs`` by falling plays. NULL is an item like any other.
    Plays are combined per listener and item first, so a busy listener or song
    adds one row for each task.
    """
    panels = {"months": "month_label", "states": "state", "tiers": "subscription", "songs": "song"}
    plays = listens.where(F.col("artist") == F.lit(artist)).withColumn("month_label", month_label())
    per_listener = plays.groupingSets([["userId"], *[["userId", c] for c in panels.values()]], "userId", *panels.values()).agg(
        F.count(F.lit(1)).alias("plays"), sum_seconds("duration").alias("seconds"), *[F.grouping(c).alias(f"not_{c}") for c in panels.values()],
    )
    panel = F.coalesce(*[F.when(F.col(f"not_{c}") == 0, F.lit(name)) for name, c in panels.items()], F.lit("total"))
    rows = per_listener.select(panel.alias("panel"), F.coalesce(*panels.values()).alias("item"), "userId", "plays", "seconds")
    none = listens.sparkSession.range(1).select(F.lit("total").alias("panel"), F.lit(0).cast("long").alias("plays"))
    found = rows.unionByName(none, allowMissingColumns=True).groupBy("panel", "item").agg(
        F.sum("plays").alias("plays"), F.count("userId").alias("listeners"), minutes_of(F.sum("seconds")).alias("minutes"),
    )
    order = Window.partitionBy("panel").orderBy(F.when(F.col("panel") != "months", -F.col("plays")), F.asc_nulls_first("item"))
    return found.select("panel", F.row_number().over(order).alias("rank"), "item", "plays", "listeners", "minutes")
