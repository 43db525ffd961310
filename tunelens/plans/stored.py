"""Questions answered from stored tables: the listens, and small summaries of them.

``table`` is a listens table written by ``sources.curated``; ``summaries`` a
table written by ``store_summaries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.operators import deep_dive
from tunelens.operators import summaries as monthly
from tunelens.plans.tables import LISTENS_CTE_SQL
from tunelens.sources.curated import read_listens
from tunelens.sources.loads import read_loads, write_load

DEFAULT_ARTIST = "Zoë & the Paper Lanterns"


def artist_deep_dive(spark: SparkSession, table: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """One artist's totals, months, states, tiers and songs.

    Files without the artist are skipped; write the table ``by_artist`` to make
    these most files.
    """
    return deep_dive.artist_deep_dive(read_listens(spark, table), artist)


def store_summaries(listens: DataFrame, summaries: str, load_id: str) -> None:
    """Summarise the plays of one load by state and month; running it again replaces that load's part."""
    write_load(monthly.play_summaries(listens), summaries, load_id, ["year", "month"])


def shared_listeners_by_state(spark: SparkSession, summaries: str, first: str = "2024-01", last: str = "2024-06") -> DataFrame:
    """Estimated listeners that any two states have in common over a range of months."""
    return monthly.shared_listeners_by_state(read_loads(spark, summaries), first, last)


def play_length_quantiles(spark: SparkSession, summaries: str, first: str = "2023-12", last: str = "2024-02") -> DataFrame:
    """Approximate quantiles of play length over a range of months, for the nation and every state."""
    return monthly.play_length_quantiles(read_loads(spark, summaries), first, last)


# ------------------------------------------------------------------------
# Reference SQL (DuckDB).

ARTIST_DEEP_DIVE_SQL = f"""WITH {LISTENS_CTE_SQL},
found AS (SELECT *, strftime(ts, '%Y-%m') AS m FROM listens WHERE artist = '{DEFAULT_ARTIST}'),
items AS (
  SELECT 'total' AS panel, NULL AS item, userId, duration FROM found
  UNION ALL SELECT 'months', m, userId, duration FROM found UNION ALL SELECT 'states', state, userId, duration FROM found
  UNION ALL SELECT 'tiers', subscription, userId, duration FROM found UNION ALL SELECT 'songs', song, userId, duration FROM found),
counted AS (
  SELECT panel, item, count(*) AS plays, count(DISTINCT userId) AS listeners,
         CAST(sum(CAST(duration AS DECIMAL(18,5))) AS DOUBLE) / 60.0 AS minutes
  FROM items GROUP BY panel, item
  UNION ALL SELECT 'total', NULL, 0, 0, NULL WHERE NOT EXISTS (SELECT 1 FROM found))
SELECT panel, CAST(row_number() OVER (PARTITION BY panel ORDER BY CASE WHEN panel <> 'months' THEN -plays END, item NULLS FIRST) AS INTEGER) AS rank,
       item, plays, listeners, minutes FROM counted"""
