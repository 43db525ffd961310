"""Access to the stored input tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.encoding import spellings_of
from tunelens.operators.cleaning import clean_listens
from tunelens.sources.curated import read_listens
from tunelens.sources.events import read_listen_events, read_state_codes, table_path

#: Session setting with the path of a stored listens table. Jobs then read it instead of cleaning plays again.
LISTENS_TABLE = "spark.tunelens.listens"


def raw_plays(spark: SparkSession, root: str) -> DataFrame:
    """``listen_events``: typed raw plays, 19 columns."""
    return read_listen_events(spark, table_path(root, "listen_events"))


def stored_table(spark: SparkSession) -> str | None:
    """The stored listens table that the session's jobs read, if it names one."""
    return spark.conf.get(LISTENS_TABLE, None)


def repair_mode(spark: SparkSession) -> str | None:
    """How jobs that take names raw (``mode=None``) repair them after counting; stored names are repaired already."""
    return None if stored_table(spark) else "default"


def listens(spark: SparkSession, root: str, mode: str | None = "default") -> DataFrame:
    """The cleaned listens: those of ``stored_table``, or else computed from ``listen_events``.

    ``mode=None`` leaves artist and title spellings raw, for jobs that repair
    them after grouping by ``repair_mode``.
    """
    table = stored_table(spark)
    return read_listens(spark, table) if table else clean_listens(raw_plays(spark, root), mode)


def listens_of(spark: SparkSession, root: str, artist: str) -> DataFrame:
    """Cleaned plays that may be of ``artist``: the scan reads only raw names that repair to it."""
    if stored_table(spark):
        return listens(spark, root).where(F.col("artist") == F.lit(artist))
    return clean_listens(raw_plays(spark, root).where(F.col("artist").isin(spellings_of(artist))))


def state_codes(spark: SparkSession, root: str) -> DataFrame:
    """``state_codes``: the 50 states and DC."""
    return read_state_codes(spark, table_path(root, "state_codes"))


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """``listen_log_lines``: delivered JSON lines with their file and line number."""
    return spark.read.parquet(table_path(root, "listen_log_lines")).select("file_name", "line_no", "line")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same stored tables registered as
# views by name.  The queries' tests compare each job with its statement.


def _peel_layer_sql(x: str) -> str:
    # One repair layer: code points as bytes, decoded as UTF-8; NULL on failure.
    return (
        rf"(CASE WHEN NOT regexp_matches({x}, '[^\x00-\x7F]') THEN {x} "
        rf"WHEN regexp_matches({x}, '[^\x00-\x{{FF}}]') THEN NULL "
        rf"ELSE try(decode(unhex(array_to_string(list_transform(string_split({x}, ''), "
        rf"lambda c: printf('%02X', unicode(c))), '')))) END)"
    )


def _repaired_sql(x: str, once: str) -> str:
    return f"(CASE WHEN {once} IS NULL THEN {x} ELSE coalesce({_peel_layer_sql(once)}, {once}) END)"


def listens_cte_sql(source: str = "listen_events", name: str = "listens") -> str:
    """The cleaned listens of ``source`` as common table expressions ending in ``name``."""
    return f"""
{name}_peeled AS (
  SELECT *, {_peel_layer_sql('artist')} AS artist_once, {_peel_layer_sql('song')} AS song_once
  FROM {source}
),
{name} AS (
  SELECT userId, lastName, firstName, gender,
         {_repaired_sql('song', 'song_once')} AS song,
         {_repaired_sql('artist', 'artist_once')} AS artist,
         duration, sessionId, itemInSession, auth, level AS subscription,
         city, state, zip, lat, lon, registration, userAgent,
         make_timestamp(ts * 1000) AS ts,
         CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
         CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
         monthname(epoch_ms(ts)) AS month_name
  FROM {name}_peeled
)"""


LISTENS_CTE_SQL = listens_cte_sql()


def repair_map_sql(column: str) -> str:
    """Repair of one text column as a distinct-value table: ``raw, repaired``."""
    once = _peel_layer_sql("raw")
    return (
        f"SELECT raw, {_repaired_sql('raw', 'once')} AS repaired FROM "
        f"(SELECT raw, {once} AS once FROM (SELECT DISTINCT {column} AS raw FROM listen_events))"
    )
