"""Per-scope request texts that ask a language model about the leading artists.

The dashboard's genre panel sends the top artists of the selected scope to a
language model.  These jobs build those requests for every scope at once,
from the same rankings as the artist tables, so the remote calls can be made
(and cached) per scope without recomputing rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.operators.rankings import top_artists_by_scope

GENRE_PROMPT_PREFIX = "These are the most played artists, in order: "
GENRE_PROMPT_SUFFIX = ". Name the three most popular music genres among them, in 30 words or fewer."

STYLE_SYSTEM_MESSAGE = "You describe music genres."
STYLE_USER_PREFIX = "The "
STYLE_USER_MIDDLE = " most played artists are: "
STYLE_USER_SUFFIX = (
    ". In two or three sentences, say which styles of music dominate this list "
    "and what draws listeners to them."
)


def ranked_artist_lists(listens: DataFrame, n: int, repair_mode: str | None = None) -> DataFrame:
    """``scope, names, artists``: each scope's top ``n`` names in rank order.

    NULL names are skipped.  The per-scope list holds at most ``n`` entries,
    so collecting it is bounded.
    """
    return artist_lists(top_artists_by_scope(listens, n, repair_mode), n)


def artist_lists(ranked: DataFrame, n: int) -> DataFrame:
    """``scope, names, artists`` from a ``scope, rank, artist`` ranking, ranks up to ``n``."""
    ranked = ranked.where(F.col("rank") <= n)
    named = F.when(F.col("artist").isNotNull(), F.struct("rank", "artist"))
    names = F.transform(F.sort_array(F.collect_list(named)), lambda s: s["artist"])
    return (
        ranked.groupBy("scope")
        .agg(names.alias("names"))
        .withColumn("artists", F.array_join("names", ", "))
    )


def genre_prompts(listens: DataFrame, n: int = 50, repair_mode: str | None = None) -> DataFrame:
    """``scope, artists, prompt`` asking for the three leading genres of the top ``n``."""
    return genre_prompts_from_lists(ranked_artist_lists(listens, n, repair_mode))


def genre_prompts_from_lists(lists: DataFrame) -> DataFrame:
    """Genre request texts from ``artist_lists`` output."""
    return lists.select(
        "scope",
        "artists",
        F.concat(F.lit(GENRE_PROMPT_PREFIX), F.col("artists"), F.lit(GENRE_PROMPT_SUFFIX)).alias("prompt"),
    )


def style_prompts(listens: DataFrame, n: int = 10, repair_mode: str | None = None) -> DataFrame:
    """``scope, artists, system_message, user_message`` about the style of the top ``n``."""
    return style_prompts_from_lists(ranked_artist_lists(listens, n, repair_mode))


def style_prompts_from_lists(lists: DataFrame) -> DataFrame:
    """Style messages from ``artist_lists`` output."""
    return lists.select(
        "scope",
        "artists",
        F.lit(STYLE_SYSTEM_MESSAGE).alias("system_message"),
        F.concat(
            F.lit(STYLE_USER_PREFIX),
            F.size("names").cast("string"),
            F.lit(STYLE_USER_MIDDLE),
            F.col("artists"),
            F.lit(STYLE_USER_SUFFIX),
        ).alias("user_message"),
    )
