"""Charts, genres, yearly reviews and month ranges over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.operators import cleaning, genres, overview, rankings, sessions, trends
from tunelens.plans.ingest import JSON_EVENTS_CTE_SQL
from tunelens.plans.tables import LISTENS_CTE_SQL, listens, listens_cte_sql, repair_mode
from tunelens.sources.curated import read_listens
from tunelens.sources.events import table_path

#: What stands before the artist's name in recorded requests for genres.
GENRE_REQUEST = "Which music genres does this artist play? "
FIRST_MONTH, LAST_MONTH = "2023-12", "2024-02"


def monthly_artist_charts(spark: SparkSession, root: str) -> DataFrame:
    """Each month's top 10 artists per scope, with last month's place, best place and months on the chart."""
    return rankings.monthly_artist_charts(listens(spark, root, mode=None), repair_mode=repair_mode(spark))


def listener_year_review(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's plays, minutes, active days and favourites of a year."""
    return trends.listener_year_review(listens(spark, root))


def session_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How long free and paid activity sessions are, in minutes and in plays."""
    return sessions.session_length_distribution(listens(spark, root))


def genre_popularity_all_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Genres by plays for the nation and every state, each with its leading artist."""
    return genres.genre_popularity_by_scope(listens(spark, root), spark.read.parquet(table_path(root, "artist_genres")))


def genre_filter_panels(spark: SparkSession, root: str) -> DataFrame:
    """Every genre's leading artists and songs, its states and tiers, and its popularity over time."""
    return genres.genre_filter_panels(listens(spark, root), _catalogue(spark, root))


def model_genre_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, how well a language model's recorded replies agree with the catalogue."""
    return genres.reply_agreement(_catalogue(spark, root), _replies(spark, root))


def artist_genre_labels(spark: SparkSession, root: str) -> DataFrame:
    """The genres that a language model's recorded replies name for each artist with plays: ``artist, genres``."""
    labels = genres.genres_in_replies(_replies(spark, root), genres.catalogue_labels(_catalogue(spark, root)))
    artists = cleaning.count_names(listens(spark, root, mode=None), [], "artist", "plays", repair_mode(spark)).where("artist IS NOT NULL")
    return artists.join(labels, "artist", "left").groupBy("artist").agg(F.array_sort(F.collect_set("genre")).alias("genres"))


def genre_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per month and genre, by the genres that a language model named for each artist."""
    labels = genres.genres_in_replies(_replies(spark, root), genres.catalogue_labels(_catalogue(spark, root)))
    return genres.genre_monthly_trend(listens(spark, root), labels)


def _catalogue(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "artist_genres"))


def _replies(spark: SparkSession, root: str) -> DataFrame:
    """``artist, reply`` of the requests that ask for one artist's genres."""
    requests = spark.read.parquet(table_path(root, "model_replies")).where(F.col("request").startswith(GENRE_REQUEST))
    return requests.select(F.substring("request", F.lit(len(GENRE_REQUEST) + 1), F.length("request")).alias("artist"), "reply")


def listener_history(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's home state and tier as dated periods."""
    return trends.listener_history(listens(spark, root))


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """The most plays running at the same time, per day, for the nation and every state."""
    return trends.peak_concurrent_plays(listens(spark, root))


def month_range_overview(spark: SparkSession, table: str, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """The dashboard's panels for a range of months, from the listens table stored at ``table``."""
    return overview.month_range_overview(read_listens(spark, table), first, last)


# ------------------------------------------------------------------------
# Reference SQL (DuckDB).

_W = "WITH " + LISTENS_CTE_SQL
_SCOPED = """SELECT 'Nationwide' AS scope, * FROM {0} UNION ALL SELECT state AS scope, * FROM {0} WHERE state IS NOT NULL"""
_SECONDS = "sum(CAST(duration AS DECIMAL(18,5)))"

MONTHLY_ARTIST_CHARTS_SQL = f"""{_W},
scoped AS ({_SCOPED.format('listens')}),
counted AS (SELECT scope, year, month, artist, count(*) AS plays FROM scoped WHERE ts IS NOT NULL GROUP BY ALL),
charts AS (
  SELECT scope, year, month, CAST(row_number() OVER (PARTITION BY scope, year, month ORDER BY plays DESC, artist NULLS FIRST)
         AS INTEGER) AS rank, artist, plays, year * 12 + month AS number FROM counted QUALIFY rank <= 10)
SELECT c.scope, c.year, c.month, c.rank, c.artist, c.plays, max(b.rank) FILTER (WHERE b.number = c.number - 1) AS previous_rank,
       min(b.rank) AS peak_rank, CAST(count(*) AS INTEGER) AS months_on_chart
FROM charts c JOIN charts b ON b.scope = c.scope AND b.artist IS NOT DISTINCT FROM c.artist AND b.number <= c.number
GROUP BY ALL"""

LISTENER_YEAR_REVIEW_SQL = f"""{_W},
played AS (SELECT * FROM listens WHERE userId IS NOT NULL AND ts IS NOT NULL),
best_artist AS (
  SELECT userId, year, artist, count(*) AS n FROM played WHERE artist IS NOT NULL GROUP BY userId, year, artist
  QUALIFY row_number() OVER (PARTITION BY userId, year ORDER BY n DESC, artist) = 1),
best_song AS (
  SELECT userId, year, song, count(*) AS n FROM played WHERE song IS NOT NULL GROUP BY userId, year, song
  QUALIFY row_number() OVER (PARTITION BY userId, year ORDER BY n DESC, song) = 1),
totals AS (
  SELECT userId, year, count(*) AS plays, CAST({_SECONDS} AS DOUBLE) / 60.0 AS minutes,
         count(DISTINCT CAST(ts AS DATE)) AS active_days, count(DISTINCT artist) AS artists
  FROM played GROUP BY userId, year)
SELECT t.*, a.artist AS top_artist, coalesce(a.n, 0) AS top_artist_plays, s.song AS top_song
FROM totals t LEFT JOIN best_artist a ON a.userId = t.userId AND a.year = t.year
LEFT JOIN best_song s ON s.userId = t.userId AND s.year = t.year"""

GENRE_POPULARITY_ALL_SCOPES_SQL = f"""{_W},
labels AS (SELECT artist, unnest(list_distinct(genres)) AS genre FROM artist_genres),
labelled AS (SELECT l.*, g.genre FROM listens l LEFT JOIN labels g ON g.artist = l.artist),
scoped AS ({_SCOPED.format('labelled')}),
totals AS (SELECT scope, count(*) AS n FROM ({_SCOPED.format('listens')}) GROUP BY scope),
found AS (SELECT scope, genre, count(*) AS plays, count(DISTINCT userId) AS listeners FROM scoped GROUP BY scope, genre),
best AS (
  SELECT scope, genre, artist, count(*) AS n FROM scoped GROUP BY scope, genre, artist
  QUALIFY row_number() OVER (PARTITION BY scope, genre ORDER BY n DESC, artist NULLS FIRST) = 1)
SELECT f.scope, f.genre,
       CASE WHEN f.genre IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY f.scope, f.genre IS NULL ORDER BY f.plays DESC) AS INTEGER) END AS rank,
       f.plays, f.listeners, f.plays / t.n AS share, b.artist AS top_artist
FROM found f JOIN totals t ON t.scope = f.scope
JOIN best b ON b.scope = f.scope AND b.genre IS NOT DISTINCT FROM f.genre"""

_PANELS_SQL = f"""scoped AS ({_SCOPED.format('ranged')}),
items AS (
  SELECT scope, 'artists' AS panel, artist AS item, count(*) AS n FROM scoped GROUP BY scope, artist
  UNION ALL SELECT scope, subscription || '_songs', song, count(*) FROM scoped WHERE subscription IN ('free', 'paid')
            GROUP BY scope, subscription, song
  UNION ALL SELECT scope, 'tiers', subscription, count(*) FROM scoped GROUP BY scope, subscription),
ranked AS (
  SELECT scope, panel, CAST(row_number() OVER (PARTITION BY scope, panel ORDER BY n DESC, item NULLS FIRST) AS INTEGER) AS rank,
         item, CAST(n AS DOUBLE) AS value FROM items),
kpis AS (
  SELECT scope, count(DISTINCT userId) + max(CASE WHEN userId IS NULL THEN 1 ELSE 0 END) AS users,
         CAST({_SECONDS} AS DOUBLE) / count(duration) AS mean,
         CAST({_SECONDS} FILTER (WHERE subscription = 'paid') AS DOUBLE) AS paid FROM scoped GROUP BY scope)
SELECT * FROM ranked WHERE panel = 'tiers' OR rank <= CASE panel WHEN 'artists' THEN 10 ELSE 5 END
UNION ALL SELECT scope, 'kpis', 1, 'total_users', users FROM kpis
UNION ALL SELECT scope, 'kpis', 2, 'avg_duration', mean FROM kpis
UNION ALL SELECT scope, 'kpis', 3, 'paid_duration', paid FROM kpis"""

MONTH_RANGE_OVERVIEW_SQL = f"""{_W},
ranged AS (
  SELECT * FROM listens
  WHERE year * 100 + month BETWEEN {FIRST_MONTH.replace('-', '')} AND {LAST_MONTH.replace('-', '')}),
{_PANELS_SQL}"""

DELIVERY_OVERVIEW_SQL = f"""WITH {JSON_EVENTS_CTE_SQL}, {listens_cte_sql('json_events', 'delivered_listens')}, {listens_cte_sql('listen_events', 'stored_listens')},
ranged AS (SELECT * FROM stored_listens UNION ALL SELECT * FROM delivered_listens),
relabelled AS (
  SELECT * REPLACE (CASE WHEN userId IN (SELECT userId FROM ranged WHERE subscription = 'paid' AND userId IS NOT NULL)
                    THEN 'paid' ELSE subscription END AS subscription) FROM ranged),
months AS (SELECT scope, year, month, subscription, CAST({_SECONDS} AS DOUBLE) / 60.0 AS value
           FROM ({_SCOPED.format('relabelled')}) GROUP BY ALL),
panels AS (WITH {_PANELS_SQL})
SELECT scope, 'months' AS panel,
       CAST(row_number() OVER (PARTITION BY scope ORDER BY year NULLS FIRST, month NULLS FIRST, subscription NULLS FIRST) AS INTEGER) AS rank,
       year, month, subscription AS item, value FROM months
UNION ALL SELECT scope, panel, rank, NULL, NULL, item, value FROM panels"""

LISTENER_HISTORY_SQL = f"""{_W},
played AS (SELECT userId, ts, state, subscription FROM listens
           WHERE userId IS NOT NULL AND ts IS NOT NULL AND state IS NOT NULL AND subscription IN ('free', 'paid')),
marked AS (SELECT *, CASE WHEN (state, subscription) IS NOT DISTINCT FROM lag((state, subscription)) OVER w THEN 0 ELSE 1 END AS fresh
           FROM played WINDOW w AS (PARTITION BY userId ORDER BY ts, state, subscription)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY userId ORDER BY ts, state, subscription ROWS UNBOUNDED PRECEDING) AS period FROM marked),
periods AS (SELECT userId, CAST(period AS INTEGER) AS period, state, subscription, min(ts) AS valid_from, count(*) AS plays
            FROM numbered GROUP BY userId, numbered.period, state, subscription)
SELECT userId, period, state, subscription, valid_from, lead(valid_from) OVER (PARTITION BY userId ORDER BY period) AS valid_to, plays FROM periods"""

PEAK_CONCURRENT_PLAYS_SQL = f"""{_W},
played AS (SELECT DISTINCT * FROM listens WHERE ts IS NOT NULL AND duration > 0 AND duration <= 86400),
timed AS (SELECT scope, epoch_us(ts) AS b, epoch_us(ts) + CAST(round(duration * 1000000) AS BIGINT) AS e FROM ({_SCOPED.format('played')})),
marks AS (SELECT scope, b AS t, 1 AS d FROM timed UNION ALL SELECT scope, e, -1 FROM timed
          UNION ALL SELECT scope, greatest(b, (e - 1) // 86400000000 * 86400000000), 0 FROM timed),
summed AS (SELECT scope, t, sum(d) AS d FROM marks GROUP BY scope, t),
levels AS (SELECT scope, t, sum(d) OVER (PARTITION BY scope ORDER BY t) AS n FROM summed)
SELECT scope, CAST(make_timestamp(t // 86400000000 * 86400000000) AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak, make_timestamp(arg_min(t, (-n, t))) AS peak_at
FROM levels GROUP BY scope, day HAVING max(n) > 0"""

GENRE_FILTER_PANELS_SQL = f"""{_W},
labels AS (SELECT artist, unnest(list_distinct(genres)) AS genre FROM artist_genres),
items AS (
  SELECT unnest([{{'panel': 'artists', 'item': artist}}, {{'panel': 'songs', 'item': song}}, {{'panel': 'states', 'item': state}},
                 {{'panel': 'tiers', 'item': subscription}}, {{'panel': 'months', 'item': strftime(ts, '%Y-%m')}}]) AS i, artist, userId FROM listens),
totals AS (SELECT i.panel AS panel, i.item AS item, count(*) AS n FROM items GROUP BY ALL),
found AS (SELECT g.genre, i.panel AS panel, i.item AS item, count(*) AS plays, count(DISTINCT userId) AS listeners
          FROM items LEFT JOIN labels g ON g.artist = items.artist GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre, panel ORDER BY CASE WHEN panel <> 'months' THEN -plays END, item NULLS FIRST) AS INTEGER) AS rank
  FROM found)
SELECT genre, r.panel, rank, r.item, plays, listeners, CASE WHEN r.panel NOT IN ('artists', 'songs') THEN plays / n END AS share
FROM ranked r JOIN totals t ON t.panel = r.panel AND t.item IS NOT DISTINCT FROM r.item
WHERE rank <= CASE r.panel WHEN 'artists' THEN 10 WHEN 'songs' THEN 5 ELSE 1000000 END"""
