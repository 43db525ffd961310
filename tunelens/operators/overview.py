"""The dashboard's panels over a range of months, for the nation and every state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.operators.engagement import listening_kpis_by_state, monthly_listening_by_scope, subscription_share_by_scope
from tunelens.operators.rankings import top_artists_by_scope, top_songs_by_scope


def in_months(listens: DataFrame, first: str, last: str) -> DataFrame:
    """Plays from month ``first`` to ``last`` (``yyyy-mm``, both included); of a stored table, only those months are read."""
    begin, end = (int(x.replace("-", "")) for x in (first, last))
    return listens.where((F.col("year") * 100 + F.col("month")).between(begin, end))


def _rows(found: DataFrame, panel: Column | str, item: str, value: str) -> DataFrame:
    panel = F.lit(panel) if isinstance(panel, str) else panel
    return found.select("scope", panel.alias("panel"), "rank", F.col(item).alias("item"), F.col(value).cast("double").alias("value"))


def _ranked_panels(artists: DataFrame, songs: DataFrame, tiers: DataFrame, kpis: DataFrame) -> DataFrame:
    """The panels of every scope in one table: ``scope, panel, rank, item, value``."""
    order = Window.partitionBy("scope").orderBy(F.desc("count"), F.asc_nulls_first("subscription"))
    figures = [F.struct(F.lit(k + 1).alias("rank"), F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
               for k, c in enumerate(("total_users", "avg_duration", "paid_duration"))]
    return (
        _rows(artists, "artists", "artist", "total_streams")
        .unionByName(_rows(songs, F.concat("tier", F.lit("_songs")), "song", "listens"))
        .unionByName(_rows(tiers.withColumn("rank", F.row_number().over(order)), "tiers", "subscription", "count"))
        .unionByName(_rows(kpis.select("scope", F.inline(F.array(*figures))), "kpis", "item", "value"))
    )


def month_range_overview(listens: DataFrame, first: str, last: str) -> DataFrame:
    """Rankings, tier split and headline figures of a range of months: ``scope, panel, rank, item, value``.

    Panels are ``artists`` (top 10), ``free_songs`` and ``paid_songs`` (top 5),
    ``tiers`` (all recorded ones) and ``kpis``. Plays without a time are in no month.
    """
    plays = in_months(listens, first, last)
    return _ranked_panels(
        top_artists_by_scope(plays), top_songs_by_scope(plays), subscription_share_by_scope(plays), listening_kpis_by_state(plays),
    )


def overview(shared: dict[str, DataFrame]) -> DataFrame:
    """The same panels over all plays, and ``months``, from the dashboard's shared aggregates.

    ``scope, panel, rank, year, month, item, value``. ``months`` has the minutes
    of each month and tier, where listeners who ever paid count as paid; the
    other panels have no ``year`` and ``month``. The aggregates may have several
    rows for one key, as deliveries that were combined one by one leave them.
    """
    plays = shared["plays"]
    panels = _ranked_panels(
        top_artists_by_scope(shared["artist_state"], weight="listens"), top_songs_by_scope(shared["song_state"], weight="listens"),
        subscription_share_by_scope(plays, weight="plays"), listening_kpis_by_state(plays, partials=True),
    )
    order = Window.partitionBy("scope").orderBy(*[F.asc_nulls_first(c) for c in ("year", "month", "subscription")])
    months = monthly_listening_by_scope(plays, partials=True).select(
        "scope", F.lit("months").alias("panel"), F.row_number().over(order).alias("rank"), "year", "month",
        F.col("subscription").alias("item"), F.col("total_duration").alias("value"),
    )
    return months.unionByName(panels, allowMissingColumns=True)
