"""Refresh every dashboard panel table for the nation and each state in one run.

One run cleans the plays once into the month-partitioned
listens table, reads that stored table back (which also cuts the lineage),
and writes each panel for every scope as a small table the dashboard can
look up: a map click or a scope change becomes a filter on a stored table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators import engagement, geography, prompts, rankings
from tunelens.operators.cleaning import clean_listens
from tunelens.operators.overview import overview
from tunelens.plans.tables import raw_plays, state_codes
from tunelens.sources.loads import read_loads, write_load
from tunelens.sources.curated import read_listens, write_listens


def shared_aggregates(listens: DataFrame) -> dict[str, DataFrame]:
    """The three aggregates every panel is computed from.

    ``artist_state``: plays per (state, artist); ``song_state``: free and
    paid plays per (state, tier, title); ``plays``: plays, exact seconds and
    known durations per (listener, month, state, tier).  Each is one scan of
    the listens table with map-side combining, and each is far smaller than
    the plays.
    """
    return {
        "artist_state": listens.groupBy("state", "artist").agg(F.count(F.lit(1)).alias("listens")),
        "song_state": (
            listens.where(F.col("subscription").isin("free", "paid"))
            .groupBy("state", "subscription", "song")
            .agg(F.count(F.lit(1)).alias("listens"))
        ),
        "plays": engagement.play_partials(listens),
    }


def panel_tables(shared: dict[str, DataFrame], states: DataFrame, top_artists: DataFrame) -> dict[str, DataFrame]:
    """Every all-scope panel, from the shared aggregates and the stored top-artist ranking."""
    artist_state, song_state, plays = shared["artist_state"], shared["song_state"], shared["plays"]
    kpis = engagement.kpi_labels(engagement.listening_kpis_by_state(plays, partials=True))
    return {
        "top_songs": rankings.top_songs_by_scope(song_state, 5, weight="listens"),
        "monthly_listening": engagement.monthly_listening_by_scope(plays, partials=True),
        "subscription_share": engagement.subscription_share_by_scope(plays, weight="plays"),
        "kpis": kpis,
        "artist_state_map": geography.artist_state_map_all(artist_state, states, weight="listens"),
        "genre_prompts": prompts.genre_prompts_from_lists(prompts.artist_lists(top_artists, 50)),
        "style_prompts": prompts.style_prompts_from_lists(prompts.artist_lists(top_artists, 10)),
        "states": artist_state.select("state").distinct(),
    }


def fold_in(listens: DataFrame, store: str, load_id: str) -> None:
    """Add the plays of one delivery to the dashboard data at ``store``.

    Only these plays are read. Their aggregates are stored as a load of their
    own, so folding in a delivery again, corrected or not, replaces what it
    added before.
    """
    for name, table in shared_aggregates(listens).items():
        write_load(table, f"{store.rstrip('/')}/{name}", load_id)


def stored_overview(spark: SparkSession, store: str) -> DataFrame:
    """Every panel of every scope over all deliveries folded in at ``store``, as a full rebuild would give it."""
    return overview({name: read_loads(spark, f"{store.rstrip('/')}/{name}") for name in ("artist_state", "song_state", "plays")})


def refresh_dashboard(spark: SparkSession, root: str, out: str, parallel_writes: int = 8) -> DataFrame:
    """Write the listens table and every panel table under ``out``.

    Plays are cleaned once into the stored listens table.  Three shared
    aggregates are computed from it, one scan each, and stored under
    ``out/shared`` (which also cuts the lineage); every panel then reads
    those small tables, never the plays.  Independent writes are submitted
    ``parallel_writes`` at a time and share the cluster.  Returns
    ``panel, path, rows`` for the tables written, read back from storage.
    """
    base = out.rstrip("/")
    listens_path = f"{base}/listens"
    write_listens(clean_listens(raw_plays(spark, root)), listens_path)
    listens = read_listens(spark, listens_path)

    def write_all(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
        paths = {name: f"{folder}/{name}" for name in tables}
        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            for done in [pool.submit(lambda n=name: tables[n].write.mode("overwrite").parquet(paths[n]))
                         for name in tables]:
                done.result()
        return paths

    shared_paths = write_all(shared_aggregates(listens), f"{base}/shared")
    shared = {name: spark.read.parquet(path) for name, path in shared_paths.items()}
    top_path = f"{base}/top_artists"
    top_artists = rankings.top_artists_by_scope(shared["artist_state"], 50, weight="listens")
    top_artists.write.mode("overwrite").parquet(top_path)
    panels = panel_tables(shared, state_codes(spark, root), spark.read.parquet(top_path))
    written = {"listens": listens_path, "top_artists": top_path, **write_all(panels, base)}
    summary = None
    for name, path in written.items():
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("panel"), F.lit(path).alias("path"), "rows"
        )
        summary = counted if summary is None else summary.unionByName(counted)
    return summary
