"""Turn typed raw plays into the cleaned listens table every panel reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.encoding import repair, repair_columns
from tunelens.functions.time import epoch_ms_to_timestamp, utc_month, utc_month_name, utc_year


def clean_listens(raw: DataFrame, mode: str | None = "default") -> DataFrame:
    """The 22-column listens table, one row per raw row.

    ``artist`` and ``song`` get the encoding repair (``mode`` 'default' or
    'legacy'; ``None`` keeps the raw spellings for jobs that repair after
    grouping, see ``count_names``), ``level`` is renamed ``subscription``
    unchanged, ``ts`` becomes an instant, and ``year``, ``month``,
    ``month_name`` are its UTC calendar parts.  Nothing is filtered, trimmed or deduplicated: a single projection
    that Catalyst can prune column by column.
    """
    plays = repair_columns(raw, ["song", "artist"], mode) if mode else raw
    return plays.select(
        "userId",
        "lastName",
        "firstName",
        "gender",
        "song",
        "artist",
        "duration",
        "sessionId",
        "itemInSession",
        "auth",
        F.col("level").alias("subscription"),
        "city",
        "state",
        "zip",
        "lat",
        "lon",
        "registration",
        "userAgent",
        epoch_ms_to_timestamp("ts").alias("ts"),
        utc_year("ts").alias("year"),
        utc_month("ts").alias("month"),
        utc_month_name("ts").alias("month_name"),
    )


def merge_spellings(counts: DataFrame, keys: list[str], name: str, total: str, mode: str) -> DataFrame:
    """Repair ``name`` in a table of counts and add up spellings that repair alike."""
    return (
        counts.withColumn(name, repair(name, mode))
        .groupBy(*keys, name)
        .agg(F.sum(total).cast("long").alias(total))
    )


def count_names(plays: DataFrame, keys: list[str], name: str, total: str,
                repair_mode: str | None = None, weight: str | None = None) -> DataFrame:
    """Plays per (``keys``, ``name``), with NULL names a group.

    With ``repair_mode``, ``name`` still holds raw spellings: plays are
    counted per raw spelling first (map-side combined), each distinct
    spelling is repaired once, and spellings that repair to the same name
    are added up.  The repair then runs once per distinct value and map
    task instead of once per play.  ``weight`` names a column of play
    counts when the input is already aggregated.
    """
    plays_in_group = F.count(F.lit(1)) if weight is None else F.sum(weight).cast("long")
    counts = plays.groupBy(*keys, name).agg(plays_in_group.alias(total))
    if repair_mode is None:
        return counts
    return merge_spellings(counts, keys, name, total, repair_mode)


def repair_encoding(raw: DataFrame, columns: tuple[str, ...] = ("artist", "song"),
                    mode: str = "default") -> DataFrame:
    """Repair table: one row per column and distinct non-NULL raw value.

    Columns ``column, raw, repaired, plays``.  The raw values are counted
    first (map-side partial aggregation), so the repair runs once per
    distinct value rather than once per play.
    """
    parts = []
    for name in columns:
        counted = (
            raw.where(F.col(name).isNotNull())
            .groupBy(F.col(name).alias("raw"))
            .agg(F.count(F.lit(1)).alias("plays"))
        )
        parts.append(
            counted.select(
                F.lit(name).alias("column"),
                "raw",
                repair("raw", mode).alias("repaired"),
                "plays",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encoding_damage_counts(raw: DataFrame, columns: tuple[str, ...] = ("artist", "song")) -> DataFrame:
    """How many plays each repair mode changes, per column, and where they disagree.

    Columns ``column, values, changed_default, changed_legacy, modes_disagree,
    replacement_char``.  Counts are over plays (repeated rows count each time);
    the repairs run on distinct values, weighted by their play counts.
    """
    parts = []
    for name in columns:
        counted = (
            raw.where(F.col(name).isNotNull())
            .groupBy(F.col(name).alias("raw"))
            .agg(F.count(F.lit(1)).alias("plays"))
            .select("raw", "plays",
                    repair("raw", "default").alias("d"),
                    repair("raw", "legacy").alias("l"))
        )

        def plays_where(cond):
            return F.coalesce(F.sum(F.when(cond, F.col("plays"))), F.lit(0)).cast("long")

        parts.append(
            counted.agg(
                plays_where(F.lit(True)).alias("values"),
                plays_where(F.col("d") != F.col("raw")).alias("changed_default"),
                plays_where(F.col("l") != F.col("raw")).alias("changed_legacy"),
                plays_where(F.col("d") != F.col("l")).alias("modes_disagree"),
                plays_where(F.col("l").contains("�") & ~F.col("raw").contains("�"))
                .alias("replacement_char"),
            ).select(F.lit(name).alias("column"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def artist_spelling_variants(raw: DataFrame) -> DataFrame:
    """Repaired artist names reached from at least two distinct raw spellings.

    Columns ``artist, spellings, plays, raw_spellings`` (sorted by code point).
    Raw values are counted first; only the distinct spellings are repaired and
    regrouped, so the collected lists hold spellings, never plays.
    """
    by_raw = (
        raw.where(F.col("artist").isNotNull())
        .groupBy(F.col("artist").alias("raw"))
        .agg(F.count(F.lit(1)).alias("plays"))
        .withColumn("artist", repair("raw"))
    )
    return (
        by_raw.groupBy("artist")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("plays").cast("long").alias("plays"),
            F.sort_array(F.collect_list("raw")).alias("raw_spellings"),
        )
        .where(F.col("spellings") >= 2)
        .orderBy(F.desc("plays"), "artist")
    )
