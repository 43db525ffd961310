"""Cleaning, encoding-repair audits and data-quality jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators import catalogue, cleaning, quality
from tunelens.plans.tables import LISTENS_CTE_SQL, listens, log_lines, raw_plays, repair_map_sql, state_codes
from tunelens.schema import RAW_COLUMNS
from tunelens.sources.events import parse_event_fields, table_path
from tunelens.sources.loads import files_side_by_side


def clean_listens(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned 22-column listens table."""
    return listens(spark, root)


def repair_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Default repair of every distinct artist and song value, with plays."""
    return cleaning.repair_encoding(raw_plays(spark, root), mode="default")


def repair_encoding_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The legacy repair of every distinct artist and song value, faults included."""
    return cleaning.repair_encoding(raw_plays(spark, root), mode="legacy")


def encoding_damage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays each repair mode changes, and where the modes disagree."""
    return cleaning.encoding_damage_counts(raw_plays(spark, root))


def artist_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings the repair merges into each artist name."""
    return cleaning.artist_spelling_variants(raw_plays(spark, root))


def artist_catalogue_match(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue's correct name for each raw artist spelling, also where the encoding repair falls short."""
    return catalogue.match_catalogue(raw_plays(spark, root), spark.read.parquet(table_path(root, "artist_genres")))


def listen_events_validation(spark: SparkSession, root: str) -> DataFrame:
    """Raw plays breaking at least one rule, with the names of the rules."""
    return quality.failing_plays(raw_plays(spark, root), state_codes(spark, root))


def exact_duplicate_plays(spark: SparkSession, root: str) -> DataFrame:
    """Raw plays delivered more than once as identical rows, with copies."""
    return quality.exact_duplicate_plays(raw_plays(spark, root))


def log_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines that cannot be read as plays, with their place."""
    return quality.quarantined_lines(log_lines(spark, root))


def repeated_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delivered line texts seen more than once, with the files holding them."""
    return quality.repeated_lines(log_lines(spark, root))


def route_plays(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Check raw plays against the rules and store them by outcome; return the quarantine.

    One pass over the plays writes ``<out>/checked`` partitioned by
    ``outcome`` ('quarantined' rows with the rules they break, 'passed' rows
    unchanged), then ``<out>/rule_counts`` from the quarantined partition
    only.  Readers of ``passed_plays`` get the 19 raw columns.
    """
    checked = quality.with_broken_rules(raw_plays(spark, root), state_codes(spark, root))
    outcome = F.when(F.size("rules") > 0, F.lit("quarantined")).otherwise(F.lit("passed"))
    with files_side_by_side(spark):
        checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/checked")
    quarantined = quarantined_plays(spark, out)
    quality.rule_counts(quarantined).write.mode("overwrite").parquet(f"{out}/rule_counts")
    return quarantined


def quarantined_plays(spark: SparkSession, out: str) -> DataFrame:
    """Stored plays that broke at least one rule, with ``rules``."""
    stored = spark.read.parquet(f"{out}/checked")
    return stored.where(F.col("outcome") == "quarantined").select(*RAW_COLUMNS, "rules")


def passed_plays(spark: SparkSession, out: str) -> DataFrame:
    """Stored plays that broke no rule, unchanged."""
    stored = spark.read.parquet(f"{out}/checked")
    return stored.where(F.col("outcome") == "passed").select(*RAW_COLUMNS)


def store_play_fields(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write delivered plays with their undeclared fields to ``<out>/plays``; return which of those occur.

    Of a key that an object holds twice, the last value is kept.
    """
    allowed = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(allowed)
    spark.conf.set(allowed, "true")
    try:
        parse_event_fields(log_lines(spark, root), keep=("file_name", "line_no")).write.mode("overwrite").parquet(f"{out}/plays")
    finally:
        spark.conf.set(allowed, before)
    return quality.undeclared_fields(spark.read.parquet(f"{out}/plays"))


def store_bad_lines(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write delivered lines that are not plays to ``<out>/bad_lines``; return them."""
    quality.quarantined_lines(log_lines(spark, root)).write.mode("overwrite").parquet(f"{out}/bad_lines")
    return spark.read.parquet(f"{out}/bad_lines")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose result a statement can state.

_W = "WITH " + LISTENS_CTE_SQL
_RAW = ", ".join(RAW_COLUMNS)

CLEAN_LISTENS_SQL = f"{_W} SELECT * FROM listens"

REPAIR_ENCODING_SQL = f"""
WITH artist_map AS ({repair_map_sql('artist')}),
song_map AS ({repair_map_sql('song')}),
artist_counts AS (SELECT artist AS raw, count(*) AS plays FROM listen_events WHERE artist IS NOT NULL GROUP BY artist),
song_counts AS (SELECT song AS raw, count(*) AS plays FROM listen_events WHERE song IS NOT NULL GROUP BY song)
SELECT 'artist' AS "column", c.raw, m.repaired, c.plays FROM artist_counts c JOIN artist_map m ON c.raw = m.raw
UNION ALL
SELECT 'song' AS "column", c.raw, m.repaired, c.plays FROM song_counts c JOIN song_map m ON c.raw = m.raw"""

ARTIST_SPELLING_VARIANTS_SQL = f"""
WITH artist_map AS ({repair_map_sql('artist')}),
counts AS (SELECT artist AS raw, count(*) AS plays FROM listen_events WHERE artist IS NOT NULL GROUP BY artist)
SELECT m.repaired AS artist, count(*) AS spellings, CAST(sum(c.plays) AS BIGINT) AS plays,
       list_sort(list(c.raw)) AS raw_spellings
FROM counts c JOIN artist_map m ON c.raw = m.raw
GROUP BY m.repaired HAVING count(*) >= 2 ORDER BY plays DESC, artist"""

LISTEN_EVENTS_VALIDATION_SQL = f"""
WITH checked AS (
  SELECT {_RAW}, list_filter([
    CASE WHEN duration IS NULL OR duration <= 0 THEN 'duration_invalid' END,
    CASE WHEN artist IS NULL OR song IS NULL THEN 'name_missing' END,
    CASE WHEN state IS NULL OR state NOT IN (SELECT state FROM state_codes) THEN 'state_unknown' END,
    CASE WHEN level IS NULL OR level NOT IN ('free', 'paid') THEN 'tier_unknown' END,
    CASE WHEN ts IS NULL THEN 'time_missing' END,
    CASE WHEN userId IS NULL THEN 'user_missing' END], lambda r: r IS NOT NULL) AS rules
  FROM listen_events)
SELECT * FROM checked WHERE len(rules) > 0"""

EXACT_DUPLICATE_PLAYS_SQL = f"""
SELECT {_RAW}, count(*) AS copies FROM listen_events GROUP BY ALL HAVING count(*) >= 2"""

LOG_LINE_QUARANTINE_SQL = r"""
SELECT file_name, line_no, line FROM listen_log_lines
WHERE NOT regexp_full_match(line, '\s*') AND coalesce(try(json_type(line)), '') <> 'OBJECT'"""

REPEATED_LOG_LINES_SQL = r"""
SELECT line, count(*) AS copies, list_sort(list(DISTINCT file_name)) AS file_names
FROM listen_log_lines WHERE NOT regexp_full_match(line, '\s*')
GROUP BY line HAVING count(*) >= 2"""
