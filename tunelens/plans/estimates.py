"""Estimates and time trends over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.operators import sessions, sketches, trends
from tunelens.plans.tables import LISTENS_CTE_SQL, listens, repair_mode


def approx_total_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners over the whole history."""
    return sketches.approx_total_users(listens(spark, root))


def approx_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Heavily played artists with their plays."""
    return sketches.approx_top_artists(listens(spark, root, mode=None), repair_mode=repair_mode(spark))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate play-length percentiles for free and paid plays."""
    return sketches.approx_duration_quantiles(listens(spark, root))


def approx_users_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per state and month."""
    return sketches.approx_users_by_state_month(listens(spark, root))


def approx_artist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per artist."""
    return sketches.approx_artist_reach(listens(spark, root, mode=None), repair_mode=repair_mode(spark))


def approx_top_songs(spark: SparkSession, root: str) -> DataFrame:
    """Heavily played titles per recorded tier."""
    return sketches.approx_top_songs(listens(spark, root, mode=None), repair_mode=repair_mode(spark))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Listeners, paying listeners and plays per calendar month."""
    return trends.monthly_active_users(listens(spark, root))


def listening_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Plays and minutes by weekday and hour."""
    return trends.listening_heatmap(listens(spark, root))


def artist_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's plays, listeners and rank per month."""
    return trends.artist_monthly_trend(listens(spark, root))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) for the exact trend jobs.  The estimates have error
# bounds instead; their tests check those bounds against exact counts.

_W = "WITH " + LISTENS_CTE_SQL

MONTHLY_ACTIVE_USERS_SQL = f"""{_W}
SELECT year, month, count(DISTINCT userId) AS listeners,
       count(DISTINCT CASE WHEN subscription = 'paid' THEN userId END) AS paid_listeners,
       count(*) AS plays
FROM listens WHERE ts IS NOT NULL GROUP BY year, month ORDER BY year, month"""

LISTENING_HEATMAP_SQL = f"""{_W}
SELECT CAST(isodow(ts) AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS plays,
       CAST(sum(CAST(duration AS DECIMAL(18,5))) AS DOUBLE) / 60.0 AS minutes
FROM listens WHERE ts IS NOT NULL GROUP BY ALL ORDER BY day_of_week, hour"""

ARTIST_MONTHLY_TREND_SQL = f"""{_W},
per_artist AS (
  SELECT artist, year, month, count(*) AS plays, count(DISTINCT userId) AS listeners
  FROM listens WHERE ts IS NOT NULL AND artist IS NOT NULL GROUP BY artist, year, month)
SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY plays DESC) AS INTEGER) AS rank FROM per_artist"""


def listening_sessions_batch(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions of every listener computed in one batch job.

    The same sessions the streaming job keeps, rebuilt from the stored plays:
    for a first load, or to restore the streaming result after its state is
    lost.
    """
    return sessions.listening_sessions(listens(spark, root))

LISTENING_SESSIONS_SQL = f"""{_W},
timed AS (SELECT userId, epoch_ms(ts) AS ms, duration FROM listens WHERE userId IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY userId ORDER BY ms) <= 1800000 THEN 0 ELSE 1 END
           AS opens FROM timed),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY userId ORDER BY ms ROWS UNBOUNDED PRECEDING) AS session
             FROM marked)
SELECT userId, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end,
       count(*) AS plays, CAST(sum(CAST(duration AS DECIMAL(18,5))) AS DOUBLE) / 60.0 AS minutes
FROM numbered GROUP BY userId, session"""


def paid_conversions_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Listeners whose first paid play falls in each month, and how many came from free."""
    return trends.paid_conversions_by_month(listens(spark, root))


PAID_CONVERSIONS_BY_MONTH_SQL = f"""{_W},
per_user AS (
  SELECT userId, min(ts) FILTER (WHERE subscription = 'paid') AS first_paid,
         min(ts) FILTER (WHERE subscription = 'free') AS first_free
  FROM listens WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY userId)
SELECT CAST(year(first_paid) AS INTEGER) AS year, CAST(month(first_paid) AS INTEGER) AS month,
       count(*) AS new_paid_listeners, count(*) FILTER (WHERE first_free < first_paid) AS upgraded_from_free
FROM per_user WHERE first_paid IS NOT NULL GROUP BY ALL ORDER BY year, month"""


def listening_heatmap_all_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Activity heatmap of the nation and of every state, so that it follows the map."""
    return trends.listening_heatmap_by_scope(listens(spark, root))


LISTENING_HEATMAP_ALL_SCOPES_SQL = f"""{_W},
cells AS (SELECT state, CAST(isodow(ts) AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, duration
          FROM listens WHERE ts IS NOT NULL),
scoped AS (SELECT 'Nationwide' AS scope, * FROM cells UNION ALL SELECT state, * FROM cells WHERE state IS NOT NULL)
SELECT scope, day_of_week, hour, count(*) AS plays, CAST(sum(CAST(duration AS DECIMAL(18,5))) AS DOUBLE) / 60.0 AS minutes
FROM scoped GROUP BY scope, day_of_week, hour"""


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many new listeners still play one, two and three months after they registered."""
    return trends.listener_retention(listens(spark, root))


LISTENER_RETENTION_SQL = f"""{_W},
recorded AS (SELECT DISTINCT year * 12 + month AS m FROM listens WHERE ts IS NOT NULL),
users AS (SELECT userId, make_timestamp(min(registration) * 1000) AS r FROM listens WHERE userId IS NOT NULL
          GROUP BY userId HAVING min(registration) IS NOT NULL),
joined AS (SELECT userId, CAST(year(r) * 12 + month(r) AS INTEGER) AS m FROM users),
active AS (SELECT DISTINCT userId, year * 12 + month AS m FROM listens WHERE ts IS NOT NULL AND userId IS NOT NULL),
later AS (SELECT j.userId, j.m, k, max(CASE WHEN a.m = j.m + k THEN 1 ELSE 0 END) AS came
          FROM joined j CROSS JOIN range(1, 4) s(k) LEFT JOIN active a USING (userId) GROUP BY ALL),
shares AS (SELECT m, k, CASE WHEN m + k IN (SELECT m FROM recorded) THEN avg(came) END AS share, count(*) AS listeners
           FROM later GROUP BY m, k)
SELECT CAST((m - 1) // 12 AS INTEGER) AS registration_year, CAST((m - 1) % 12 + 1 AS INTEGER) AS registration_month,
       max(listeners) AS listeners, max(share) FILTER (WHERE k = 1) AS share_1, max(share) FILTER (WHERE k = 2) AS share_2,
       max(share) FILTER (WHERE k = 3) AS share_3
FROM shares GROUP BY m"""
