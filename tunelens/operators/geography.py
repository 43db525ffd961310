"""Where artists are played: per-state counts, the zero-filled map and top states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.operators.cleaning import count_names
from tunelens.operators.rankings import top_per_group


def artist_by_state(listens: DataFrame, artist: str) -> DataFrame:
    """``artist, state, listens`` for one repaired artist name, most plays first.

    States appear as stored (NULL and odd codes included); states without
    plays are absent.
    """
    return (
        listens.where(F.col("artist") == F.lit(artist))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("listens"))
        .select(F.lit(artist).alias("artist"), "state", "listens")
        .orderBy(F.desc("listens"), F.asc_nulls_first("state"))
    )


def artist_top_states(listens: DataFrame, artist: str, n: int = 5) -> DataFrame:
    """The ``n`` states where ``artist`` is played most, ties by state ascending."""
    return artist_by_state(listens, artist).limit(n)


def artist_state_map(listens: DataFrame, states: DataFrame, artist: str) -> DataFrame:
    """One row per state of the dimension: ``artist, state, listens, state_name``.

    States without plays get 0; codes outside the dimension count nowhere.
    The per-state counts are at most one row per state value, so the join to
    the 51-row dimension is a small broadcast whatever the play volume.
    """
    counts = (
        listens.where(F.col("artist") == F.lit(artist))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("listens"))
    )
    return (
        states.join(counts, on="state", how="left")
        .select(
            F.lit(artist).alias("artist"),
            "state",
            F.coalesce(F.col("listens"), F.lit(0)).cast("long").alias("listens"),
            "state_name",
        )
        .orderBy("state")
    )


def artist_state_map_all(listens: DataFrame, states: DataFrame,
                         repair_mode: str | None = None, weight: str | None = None) -> DataFrame:
    """The zero-filled state map for every non-NULL artist at once.

    ``artist, state, listens, state_name``: one row per artist and state of
    the dimension.  Each artist's per-state counts are gathered into a small
    map (bounded by the number of distinct state values), then every artist
    row is expanded over the dimension's codes and looks its count up, so
    the plays are not joined and artists whose plays all lack a state still
    get their 51 zeros.
    """
    codes = states.agg(F.sort_array(F.collect_list(F.struct("state", "state_name")))).scalar()
    in_map = F.when(F.col("state").isNotNull(), F.struct("state", "listens"))
    per_artist = (
        count_names(listens.where(F.col("artist").isNotNull()), ["state"], "artist", "listens", repair_mode, weight)
        .groupBy("artist")
        .agg(F.map_from_entries(F.collect_list(in_map)).alias("by_state"))
    )
    return (
        per_artist.select("artist", "by_state", F.explode(codes).alias("dim"))
        .select(
            "artist",
            F.col("dim.state").alias("state"),
            F.coalesce(F.element_at(F.col("by_state"), F.col("dim.state")), F.lit(0)).cast("long")
            .alias("listens"),
            F.col("dim.state_name").alias("state_name"),
        )
    )


def artist_top_states_all(listens: DataFrame, n: int = 5, repair_mode: str | None = None) -> DataFrame:
    """The ``n`` strongest states of every non-NULL artist: ``artist, rank, state, listens``."""
    counts = count_names(listens.where(F.col("artist").isNotNull()), ["state"], "artist", "listens", repair_mode)
    return top_per_group(counts, ["artist"], "listens", "state", n).select("artist", "rank", "state", "listens")


def observed_states(listens: DataFrame) -> DataFrame:
    """Distinct ``state`` values as stored, NULL included, ascending by code point."""
    return listens.select("state").distinct().orderBy(F.asc_nulls_first("state"))


def artist_name_search(listens: DataFrame, text: str, repair_mode: str | None = None) -> DataFrame:
    """Artists whose name contains ``text`` ignoring case: ``artist, plays``.

    Both sides are lower-cased with full Unicode rules; accents and spaces
    are not folded.  Plays are counted per artist before the name test, so
    the match runs once per distinct artist.
    """
    counts = count_names(listens.where(F.col("artist").isNotNull()), [], "artist", "plays", repair_mode)
    return (
        counts.where(F.lower(F.col("artist")).contains(F.lower(F.lit(text))))
        .orderBy(F.desc("plays"), "artist")
    )


def artist_state_affinity(listens: DataFrame, states: DataFrame, repair_mode: str | None = None) -> DataFrame:
    """How much more an artist is played in a state than the state's size explains.

    ``artist, state, listens, artist_share, state_share, affinity`` for each
    non-NULL artist and dimension state where the artist has plays:
    ``artist_share`` is the state's part of the artist's plays in the 51
    codes, ``state_share`` the state's part of all plays there (any artist),
    and ``affinity`` their ratio, above 1 where the artist is a regional
    favourite rather than merely played in a populous state.

    Per-(artist, state) counts come from one aggregation; the artist totals
    are a window over an artist's at most 51 rows, and the state totals a
    51-row table joined by broadcast.
    """
    codes = states.select("state")
    in_map = listens.join(codes, on="state", how="left_semi")
    per_state = in_map.groupBy("state").agg(F.count(F.lit(1)).alias("_state_total"))
    state_share = F.col("_state_total").cast("double") / F.sum("_state_total").over(Window.partitionBy())
    per_state = per_state.withColumn("state_share", state_share).select("state", "state_share")
    counts = count_names(in_map.where(F.col("artist").isNotNull()), ["state"], "artist", "listens", repair_mode)
    artist_total = F.sum("listens").over(Window.partitionBy("artist"))
    return (
        counts.withColumn("artist_share", F.col("listens").cast("double") / artist_total.cast("double"))
        .join(per_state, on="state", how="inner")
        .select("artist", "state", "listens", "artist_share", "state_share",
                (F.col("artist_share") / F.col("state_share")).alias("affinity"))
    )


#: Finest zoom level of the map grid, and the side of its cells in degrees; each level above doubles it.
FINEST_ZOOM, FINEST_SIDE = 5, 0.5


def map_grid(listens: DataFrame, repair_mode: str | None = None) -> DataFrame:
    """Plays, listeners and leading artist of every map cell, at zoom levels 0 (16 degrees a side) to 5 (half a degree).

    ``zoom, lat_cell, lon_cell, plays, listeners, top_artist``; a cell is its
    corner divided by its side. Plays without valid coordinates are left out. The
    plays are read once and counted in the finest cells, from which every
    other level is added up: four cells make one of the level above.
    ``repair_mode`` says ``artist`` holds raw spellings to repair after counting.
    """
    def cell(c: str) -> Column:
        return F.floor(F.col(c) / FINEST_SIDE)

    placed = listens.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    counted = placed.groupBy(cell("lat").alias("lat"), cell("lon").alias("lon"), "artist", "userId").agg(F.count(F.lit(1)).alias("plays"))

    def every_zoom(cells: DataFrame) -> DataFrame:
        zoom = F.explode(F.sequence(F.lit(0), F.lit(FINEST_ZOOM)))
        side = F.pow(F.lit(2), F.lit(FINEST_ZOOM) - F.col("zoom"))
        return cells.withColumn("zoom", zoom).withColumns({f"{c}_cell": F.floor(F.col(c) / side) for c in ("lat", "lon")})

    keys = ["zoom", "lat_cell", "lon_cell"]
    artists = every_zoom(count_names(counted, ["lat", "lon"], "artist", "plays", repair_mode, weight="plays"))
    artists = artists.groupBy(*keys, "artist").agg(F.sum("plays").alias("plays")).select(
        *keys, "plays", F.struct((-F.col("plays")).alias("less"), "artist").alias("top"), F.lit(0).alias("listener"),
    )
    listeners = every_zoom(counted.where(F.col("userId").isNotNull()).select("lat", "lon", "userId").distinct())
    listeners = listeners.select(*keys, "userId").distinct().select(*keys, F.lit(1).alias("listener"))
    return artists.unionByName(listeners, allowMissingColumns=True).groupBy(*keys).agg(
        F.sum("plays").alias("plays"), F.sum("listener").alias("listeners"), F.min("top")["artist"].alias("top_artist"),
    )
