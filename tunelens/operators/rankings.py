"""Artist and song rankings for the dashboard's tables and charts.

Every ranking counts plays with map-side partial aggregation, then keeps the
top rows with ``TakeOrderedAndProject`` (one scope) or a per-scope
``row_number`` that Spark turns into a ``WindowGroupLimit`` before the
shuffle (all scopes), so no task ever sees more than the top rows of each
map partition.  Ties always break by the grouped value ascending by code
point, NULL first, which makes every cut deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelens.operators.cleaning import count_names
from tunelens.operators.scope import in_scope, play_count, with_scopes
from tunelens.schema import NATIONWIDE


def count_by(df: DataFrame, key: str, alias: str, repair_mode: str | None = None) -> DataFrame:
    """Plays per value of ``key`` (NULL a group), repeated rows counted.

    ``repair_mode`` says ``key`` holds raw spellings to repair after counting.
    """
    return count_names(df, [], key, alias, repair_mode)


def top_n(df: DataFrame, n: int, by: str, key: str) -> DataFrame:
    """The ``n`` rows with the largest ``by``, ties by ``key`` ascending, NULL first."""
    return df.orderBy(F.desc(by), F.asc_nulls_first(key)).limit(n)


def _ranked(top: DataFrame, by: str, key: str) -> DataFrame:
    # ``top`` holds at most n rows, so a global window over it is tiny.
    w = Window.orderBy(F.desc(by), F.asc_nulls_first(key))
    return top.withColumn("rank", F.row_number().over(w))


def top_artists(listens: DataFrame, state: str | None = None, n: int = 10,
                with_rank: bool = False, repair_mode: str | None = None) -> DataFrame:
    """Artists by plays in scope: ``[rank,] artist, total_streams``, top ``n``."""
    counts = count_by(in_scope(listens, state), "artist", "total_streams", repair_mode)
    top = top_n(counts, n, "total_streams", "artist")
    if not with_rank:
        return top
    return _ranked(top, "total_streams", "artist").select("rank", "artist", "total_streams") \
        .orderBy("rank")


def top_songs(listens: DataFrame, tier: str, state: str | None = None, n: int = 5,
              repair_mode: str | None = None) -> DataFrame:
    """The ``n`` most played titles among plays recorded as ``tier`` in scope.

    Titles group alone, so the same title by different artists is one row.
    Scoped results carry the state code in front: ``[state,] song, listens``.
    """
    plays = in_scope(listens, state).where(F.col("subscription") == F.lit(tier))
    top = top_n(count_by(plays, "song", "listens", repair_mode), n, "listens", "song")
    if state is None or state == NATIONWIDE:
        return top
    return top.select(F.lit(state).alias("state"), "song", "listens")


def artists_over(listens: DataFrame, min_listens: int = 1000, repair_mode: str | None = None) -> DataFrame:
    """Artists with at least ``min_listens`` plays, most played first."""
    return (
        count_by(listens, "artist", "listens", repair_mode)
        .where(F.col("listens") >= F.lit(min_listens))
        .orderBy(F.desc("listens"), F.asc_nulls_first("artist"))
    )


def top_per_group(counts: DataFrame, group: list[str], by: str, key: str, n: int) -> DataFrame:
    """Top ``n`` rows of ``counts`` within each group, with a consecutive ``rank``."""
    w = Window.partitionBy(*group).orderBy(F.desc(by), F.asc_nulls_first(key))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_artists_by_scope(listens: DataFrame, n: int = 10, repair_mode: str | None = None,
                         weight: str | None = None) -> DataFrame:
    """Top ``n`` artists for the nation and for every non-NULL state in one job.

    ``scope, rank, artist, total_streams``.  Plays are counted per
    (state, artist) first and those counts added up for the nation; its row
    set is bounded by the top-k pushed below the shuffle.
    ``weight`` names a column of play counts when the input is aggregated.
    """
    per_state = count_names(listens, ["state"], "artist", "total_streams", repair_mode, weight)
    counts = with_scopes(per_state, ["artist"], {"total_streams": play_count("total_streams")})
    return (
        top_per_group(counts, ["scope"], "total_streams", "artist", n)
        .select("scope", "rank", "artist", "total_streams")
    )


def top_songs_by_scope(listens: DataFrame, n: int = 5, tiers: tuple[str, ...] = ("free", "paid"),
                       repair_mode: str | None = None, weight: str | None = None) -> DataFrame:
    """Top ``n`` titles per scope and recorded tier: ``scope, tier, rank, song, listens``."""
    plays = listens.where(F.col("subscription").isin(*tiers)).withColumnRenamed("subscription", "tier")
    per_state = count_names(plays, ["state", "tier"], "song", "listens", repair_mode, weight)
    counts = with_scopes(per_state, ["tier", "song"], {"listens": play_count("listens")})
    return (
        top_per_group(counts, ["scope", "tier"], "listens", "song", n)
        .select("scope", "tier", "rank", "song", "listens")
    )


def monthly_artist_charts(listens: DataFrame, n: int = 10, repair_mode: str | None = None) -> DataFrame:
    """Top ``n`` artists of each month, for the nation and every state, with their way up and down.

    ``scope, year, month, rank, artist, plays, previous_rank, peak_rank,
    months_on_chart``. ``previous_rank`` is the place in the calendar month
    before; the peak and the months count this chart and all earlier ones. The
    history is computed from the charts, which hold ``n`` rows a month.
    """
    per_state = count_names(listens.where(F.col("ts").isNotNull()), ["state", "year", "month"], "artist", "plays", repair_mode)
    counts = with_scopes(per_state, ["year", "month", "artist"], {"plays": play_count("plays")})
    charts = top_per_group(counts, ["scope", "year", "month"], "plays", "artist", n)
    number = F.col("year") * 12 + F.col("month")
    history = Window.partitionBy("scope", "artist").orderBy("year", "month")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = F.lag(number).over(history) == number - 1
    return charts.select(
        "scope", "year", "month", "rank", "artist", "plays",
        F.when(follows, F.lag("rank").over(history)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"),
        F.count(F.lit(1)).over(so_far).cast("int").alias("months_on_chart"),
    )
