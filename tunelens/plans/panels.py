"""Dashboard panel jobs over the stored tables under ``root``.

Each function takes ``(spark, root)`` and returns the lazy DataFrame behind
one dashboard panel, computed from the cleaned listens.  Scoped variants take
a state code; the defaults are the dashboard's initial selections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.operators import engagement, geography, prompts, rankings
from tunelens.plans.tables import LISTENS_CTE_SQL, listens, listens_of, repair_mode, state_codes

DEFAULT_STATE = "CA"
DEFAULT_ARTIST = "Zoë & the Paper Lanterns"
DEFAULT_SEARCH = "lantern"
DEFAULT_MIN_LISTENS = 1000


def named_plays(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned plays whose names ``repair_mode`` still has to repair.

    Jobs that group by artist or title repair each distinct spelling once,
    after counting (see ``cleaning.count_names``).
    """
    return listens(spark, root, mode=None)


# ----------------------------------------------------------- rankings


def top_10_artists(spark: SparkSession, root: str) -> DataFrame:
    """Nationwide artist table: ``artist, total_streams``, top 10."""
    return rankings.top_artists(named_plays(spark, root), None, 10, repair_mode=repair_mode(spark))


def top_10_artists_state(spark: SparkSession, root: str, state: str = DEFAULT_STATE) -> DataFrame:
    """One state's artist table: ``artist, total_streams``, top 10."""
    return rankings.top_artists(named_plays(spark, root), state, 10, repair_mode=repair_mode(spark))


def top_50_artists(spark: SparkSession, root: str) -> DataFrame:
    """Nationwide genre input: ``rank, artist, total_streams``, top 50."""
    return rankings.top_artists(named_plays(spark, root), None, 50, with_rank=True, repair_mode=repair_mode(spark))


def top_50_artists_state(spark: SparkSession, root: str, state: str = DEFAULT_STATE) -> DataFrame:
    """One state's genre input: ``rank, artist, total_streams``, top 50."""
    return rankings.top_artists(named_plays(spark, root), state, 50, with_rank=True, repair_mode=repair_mode(spark))


def top_free_songs(spark: SparkSession, root: str) -> DataFrame:
    """Five most played titles among free plays nationwide."""
    return rankings.top_songs(named_plays(spark, root), "free", repair_mode=repair_mode(spark))


def top_free_songs_state(spark: SparkSession, root: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Five most played titles among free plays in one state."""
    return rankings.top_songs(named_plays(spark, root), "free", state, repair_mode=repair_mode(spark))


def top_paid_songs(spark: SparkSession, root: str) -> DataFrame:
    """Five most played titles among paid plays nationwide."""
    return rankings.top_songs(named_plays(spark, root), "paid", repair_mode=repair_mode(spark))


def top_paid_songs_state(spark: SparkSession, root: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Five most played titles among paid plays in one state."""
    return rankings.top_songs(named_plays(spark, root), "paid", state, repair_mode=repair_mode(spark))


def artists_over_threshold(spark: SparkSession, root: str, n: int = DEFAULT_MIN_LISTENS) -> DataFrame:
    """Artists with at least ``n`` plays, most played first."""
    return rankings.artists_over(named_plays(spark, root), n, repair_mode=repair_mode(spark))


def top_artists_all_scopes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top artists for the nation and every state: ``scope, rank, artist, total_streams``."""
    return rankings.top_artists_by_scope(named_plays(spark, root), n, repair_mode=repair_mode(spark))


def top_songs_all_scopes(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top free and paid titles per scope: ``scope, tier, rank, song, listens``."""
    return rankings.top_songs_by_scope(named_plays(spark, root), n, repair_mode=repair_mode(spark))


# --------------------------------------------------------- engagement


def listening_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures with their display labels, over all plays."""
    return engagement.listening_kpis(listens(spark, root))


def listening_kpis_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures for the nation and every state."""
    return engagement.listening_kpis_by_state(listens(spark, root))


def paid_users(spark: SparkSession, root: str) -> DataFrame:
    """Listeners with at least one paid play."""
    return engagement.paid_users(listens(spark, root))


def ever_paid_relabel(spark: SparkSession, root: str) -> DataFrame:
    """All plays, with every play of an ever-paying listener marked paid."""
    return engagement.relabel_ever_paid(listens(spark, root))


def monthly_listening(spark: SparkSession, root: str) -> DataFrame:
    """Nationwide monthly minutes by relabelled tier."""
    return engagement.monthly_listening(listens(spark, root))


def monthly_listening_state(spark: SparkSession, root: str, state: str = DEFAULT_STATE) -> DataFrame:
    """One state's monthly minutes by tier, relabelled before the state filter."""
    return engagement.monthly_listening(listens(spark, root), state)


def monthly_listening_all_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Monthly minutes by relabelled tier for the nation and every state."""
    return engagement.monthly_listening_by_scope(listens(spark, root))


def subscription_share(spark: SparkSession, root: str) -> DataFrame:
    """Nationwide split of plays by recorded tier, with percentage labels."""
    return engagement.subscription_share(listens(spark, root))


def subscription_share_state(spark: SparkSession, root: str, state: str = DEFAULT_STATE) -> DataFrame:
    """One state's split of plays by recorded tier."""
    return engagement.subscription_share(listens(spark, root), state)


def subscription_share_all_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Tier shares for the nation and every state."""
    return engagement.subscription_share_by_scope(listens(spark, root))


def relabel_impact_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state, how many plays the ever-paid relabel moves to paid."""
    return engagement.relabel_impact_by_state(listens(spark, root))


# ---------------------------------------------------------- geography


def artist_state_listens(spark: SparkSession, root: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """One artist's plays per state, most first."""
    return geography.artist_by_state(listens_of(spark, root, artist), artist)


def artist_state_map(spark: SparkSession, root: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """One artist's zero-filled 51-state map with state names."""
    return geography.artist_state_map(listens_of(spark, root, artist), state_codes(spark, root), artist)


def artist_top_states(spark: SparkSession, root: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The five states where one artist is played most."""
    return geography.artist_top_states(listens_of(spark, root, artist), artist)


def states_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct state values in the plays, for the scope selector."""
    return geography.observed_states(listens(spark, root))


def artist_state_map_all_artists(spark: SparkSession, root: str) -> DataFrame:
    """The zero-filled state map of every artist."""
    return geography.artist_state_map_all(named_plays(spark, root), state_codes(spark, root), repair_mode=repair_mode(spark))


def artist_top_states_all_artists(spark: SparkSession, root: str) -> DataFrame:
    """The five strongest states of every artist."""
    return geography.artist_top_states_all(named_plays(spark, root), repair_mode=repair_mode(spark))


def artist_name_search(spark: SparkSession, root: str, text: str = DEFAULT_SEARCH) -> DataFrame:
    """Artists whose name contains ``text`` regardless of case."""
    return geography.artist_name_search(named_plays(spark, root), text, repair_mode=repair_mode(spark))


# ------------------------------------------------------------ prompts


def genre_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Per-scope genre request texts built from the top 50 artists."""
    return prompts.genre_prompts(named_plays(spark, root), 50, repair_mode=repair_mode(spark))


def style_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Per-scope system and user messages about the top 10 artists' style."""
    return prompts.style_prompts(named_plays(spark, root), 10, repair_mode=repair_mode(spark))


def map_grid_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and leading artist of every map cell at six zoom levels."""
    return geography.map_grid(named_plays(spark, root), repair_mode=repair_mode(spark))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) for the panel jobs, over the cleaned listens CTE.

_W = "WITH " + LISTENS_CTE_SQL
_RELABELLED = """,
ever_paid AS (SELECT DISTINCT userId FROM listens WHERE subscription = 'paid' AND userId IS NOT NULL),
relabelled AS (
  SELECT l.* REPLACE (CASE WHEN p.userId IS NOT NULL THEN 'paid' ELSE l.subscription END AS subscription)
  FROM listens l LEFT JOIN ever_paid p ON l.userId = p.userId
)"""
_SCOPED = """,
scoped AS (
  SELECT 'Nationwide' AS scope, * FROM listens
  UNION ALL SELECT state AS scope, * FROM listens WHERE state IS NOT NULL
)"""
_EXACT_MINUTES = "CAST(sum(CAST(duration AS DECIMAL(18,5))) AS DOUBLE) / 60.0"


def _top_artists_sql(where: str, n: int, rank: bool) -> str:
    cols = "CAST(row_number() OVER (ORDER BY count(*) DESC, artist ASC NULLS FIRST) AS INTEGER) AS rank, " \
        if rank else ""
    return (f"{_W} SELECT {cols}artist, count(*) AS total_streams FROM listens {where} GROUP BY artist "
            f"ORDER BY total_streams DESC, artist ASC NULLS FIRST LIMIT {n}")


def _top_songs_sql(tier: str, state: str | None) -> str:
    where = f"WHERE subscription = '{tier}'" + (f" AND state = '{state}'" if state else "")
    lead = f"'{state}' AS state, " if state else ""
    return (f"{_W} SELECT {lead}song, count(*) AS listens FROM listens {where} GROUP BY song "
            "ORDER BY listens DESC, song ASC NULLS FIRST LIMIT 5")


TOP_10_ARTISTS_SQL = _top_artists_sql("", 10, False)
TOP_10_ARTISTS_STATE_SQL = _top_artists_sql(f"WHERE state = '{DEFAULT_STATE}'", 10, False)
TOP_50_ARTISTS_SQL = _top_artists_sql("", 50, True)
TOP_50_ARTISTS_STATE_SQL = _top_artists_sql(f"WHERE state = '{DEFAULT_STATE}'", 50, True)
TOP_FREE_SONGS_SQL = _top_songs_sql("free", None)
TOP_FREE_SONGS_STATE_SQL = _top_songs_sql("free", DEFAULT_STATE)
TOP_PAID_SONGS_SQL = _top_songs_sql("paid", None)
TOP_PAID_SONGS_STATE_SQL = _top_songs_sql("paid", DEFAULT_STATE)

ARTISTS_OVER_THRESHOLD_SQL = f"""{_W}
SELECT artist, count(*) AS listens FROM listens GROUP BY artist HAVING count(*) >= {DEFAULT_MIN_LISTENS}
ORDER BY listens DESC, artist ASC NULLS FIRST"""

TOP_ARTISTS_ALL_SCOPES_SQL = f"""{_W}{_SCOPED},
counted AS (SELECT scope, artist, count(*) AS total_streams FROM scoped GROUP BY scope, artist),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY total_streams DESC, artist ASC NULLS FIRST)
           AS rn FROM counted)
SELECT scope, CAST(rn AS INTEGER) AS rank, artist, total_streams FROM ranked WHERE rn <= 10"""

TOP_SONGS_ALL_SCOPES_SQL = f"""{_W}{_SCOPED},
counted AS (SELECT scope, subscription AS tier, song, count(*) AS listens FROM scoped
            WHERE subscription IN ('free', 'paid') GROUP BY scope, subscription, song),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scope, tier ORDER BY listens DESC, song ASC NULLS FIRST)
           AS rn FROM counted)
SELECT scope, tier, CAST(rn AS INTEGER) AS rank, song, listens FROM ranked WHERE rn <= 5"""

_KPI_COLUMNS = """
  CAST(count(DISTINCT userId) + coalesce(max(CASE WHEN userId IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
    AS total_users,
  CAST(sum(CAST(duration AS DECIMAL(18,5))) AS DOUBLE) / CAST(count(duration) AS DOUBLE) AS avg_duration,
  CAST(sum(CASE WHEN subscription = 'paid' THEN CAST(duration AS DECIMAL(18,5)) END) AS DOUBLE)
    AS paid_duration"""

LISTENING_KPIS_SQL = f"""{_W},
k AS (SELECT {_KPI_COLUMNS} FROM listens)
SELECT *,
  CAST(CAST(round_even(total_users / 1000.0, 0) AS BIGINT) AS VARCHAR) || 'k+' AS users_label,
  CAST(CAST(round_even(avg_duration / 60.0, 0) AS BIGINT) AS VARCHAR) || ' MIN' AS avg_label,
  CAST(CAST(round_even(paid_duration / 3600000.0, 0) AS BIGINT) AS VARCHAR) || 'k+ H' AS paid_label
FROM k"""

LISTENING_KPIS_BY_STATE_SQL = f"""{_W}{_SCOPED}
SELECT scope, {_KPI_COLUMNS} FROM scoped GROUP BY scope"""

PAID_USERS_SQL = f"""{_W}
SELECT DISTINCT userId FROM listens WHERE subscription = 'paid' AND userId IS NOT NULL"""

EVER_PAID_RELABEL_SQL = f"""{_W}{_RELABELLED}
SELECT * FROM relabelled"""

MONTHLY_LISTENING_SQL = f"""{_W}{_RELABELLED}
SELECT year, month, month_name, subscription, {_EXACT_MINUTES} AS total_duration
FROM relabelled GROUP BY year, month, month_name, subscription
ORDER BY year NULLS FIRST, month NULLS FIRST, subscription NULLS FIRST"""

MONTHLY_LISTENING_STATE_SQL = f"""{_W}{_RELABELLED}
SELECT year, month, month_name, subscription, {_EXACT_MINUTES} AS total_duration
FROM relabelled WHERE state = '{DEFAULT_STATE}' GROUP BY year, month, month_name, subscription
ORDER BY year NULLS FIRST, month NULLS FIRST, subscription NULLS FIRST"""

MONTHLY_LISTENING_ALL_SCOPES_SQL = f"""{_W}{_RELABELLED},
scoped AS (
  SELECT 'Nationwide' AS scope, * FROM relabelled
  UNION ALL SELECT state AS scope, * FROM relabelled WHERE state IS NOT NULL
)
SELECT scope, year, month, month_name, subscription, {_EXACT_MINUTES} AS total_duration
FROM scoped GROUP BY scope, year, month, month_name, subscription"""


def _share_sql(source: str, where: str, group: str) -> str:
    part = f"PARTITION BY {group}" if group else ""
    lead = f"{group}, " if group else ""
    return f"""
SELECT {lead}subscription, count, percentage, printf('%.1f', percentage) || '%' AS label FROM (
  SELECT {lead}subscription, count(*) AS count,
         CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER ({part}) AS DOUBLE) * 100.0 AS percentage
  FROM {source} {where} GROUP BY {lead}subscription)
ORDER BY {lead}count DESC, subscription ASC NULLS FIRST"""


SUBSCRIPTION_SHARE_SQL = _W + _share_sql("listens", "", "")
SUBSCRIPTION_SHARE_STATE_SQL = _W + _share_sql("listens", f"WHERE state = '{DEFAULT_STATE}'", "")
SUBSCRIPTION_SHARE_ALL_SCOPES_SQL = _W + _SCOPED + _share_sql("scoped", "", "scope")

RELABEL_IMPACT_BY_STATE_SQL = f"""{_W},
ever_paid AS (SELECT DISTINCT userId FROM listens WHERE subscription = 'paid' AND userId IS NOT NULL),
marked AS (SELECT l.state, l.subscription = 'paid' AS was_paid, p.userId IS NOT NULL AS ever
           FROM listens l LEFT JOIN ever_paid p ON l.userId = p.userId)
SELECT state, count(*) AS plays,
       count(*) FILTER (WHERE was_paid) AS recorded_paid,
       count(*) FILTER (WHERE was_paid OR ever) AS relabelled_paid,
       count(*) FILTER (WHERE ever AND NOT coalesce(was_paid, false)) AS relabelled
FROM marked GROUP BY state"""

ARTIST_STATE_LISTENS_SQL = f"""{_W}
SELECT artist, state, count(*) AS listens FROM listens WHERE artist = '{DEFAULT_ARTIST}'
GROUP BY artist, state ORDER BY listens DESC, state ASC NULLS FIRST"""

ARTIST_TOP_STATES_SQL = ARTIST_STATE_LISTENS_SQL + " LIMIT 5"

ARTIST_STATE_MAP_SQL = f"""{_W},
counted AS (SELECT state, count(*) AS listens FROM listens WHERE artist = '{DEFAULT_ARTIST}' GROUP BY state)
SELECT '{DEFAULT_ARTIST}' AS artist, s.state, CAST(coalesce(c.listens, 0) AS BIGINT) AS listens, s.state_name
FROM state_codes s LEFT JOIN counted c ON s.state = c.state ORDER BY s.state"""

STATES_LIST_SQL = "SELECT DISTINCT state FROM listen_events ORDER BY state ASC NULLS FIRST"

ARTIST_STATE_MAP_ALL_ARTISTS_SQL = f"""{_W},
counted AS (SELECT artist, state, count(*) AS listens FROM listens WHERE artist IS NOT NULL GROUP BY artist, state),
artists AS (SELECT DISTINCT artist FROM counted)
SELECT a.artist, s.state, CAST(coalesce(c.listens, 0) AS BIGINT) AS listens, s.state_name
FROM artists a CROSS JOIN state_codes s LEFT JOIN counted c ON c.artist = a.artist AND c.state = s.state"""

ARTIST_TOP_STATES_ALL_ARTISTS_SQL = f"""{_W},
counted AS (SELECT artist, state, count(*) AS listens FROM listens WHERE artist IS NOT NULL GROUP BY artist, state),
ranked AS (SELECT *, row_number() OVER (PARTITION BY artist ORDER BY listens DESC, state ASC NULLS FIRST) AS rn
           FROM counted)
SELECT artist, CAST(rn AS INTEGER) AS rank, state, listens FROM ranked WHERE rn <= 5"""

ARTIST_NAME_SEARCH_SQL = f"""{_W}
SELECT artist, count(*) AS plays FROM listens
WHERE artist IS NOT NULL AND contains(lower(artist), lower('{DEFAULT_SEARCH}'))
GROUP BY artist ORDER BY plays DESC, artist"""


def _prompt_lists_sql(n: int) -> str:
    return f"""{_W}{_SCOPED},
counted AS (SELECT scope, artist, count(*) AS total_streams FROM scoped GROUP BY scope, artist),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY total_streams DESC, artist ASC NULLS FIRST)
           AS rn FROM counted),
lists AS (SELECT scope, coalesce(list(artist ORDER BY rn) FILTER (WHERE artist IS NOT NULL), []) AS names
          FROM ranked WHERE rn <= {n} GROUP BY scope)"""


GENRE_PROMPTS_SQL = _prompt_lists_sql(50) + f"""
SELECT scope, array_to_string(names, ', ') AS artists,
       '{prompts.GENRE_PROMPT_PREFIX}' || array_to_string(names, ', ') || '{prompts.GENRE_PROMPT_SUFFIX}' AS prompt
FROM lists"""

STYLE_PROMPTS_SQL = _prompt_lists_sql(10) + f"""
SELECT scope, array_to_string(names, ', ') AS artists,
       '{prompts.STYLE_SYSTEM_MESSAGE}' AS system_message,
       '{prompts.STYLE_USER_PREFIX}' || CAST(len(names) AS VARCHAR) || '{prompts.STYLE_USER_MIDDLE}'
         || array_to_string(names, ', ') || '{prompts.STYLE_USER_SUFFIX}' AS user_message
FROM lists"""


def artist_state_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's share of plays per state against the state's share of all plays."""
    return geography.artist_state_affinity(named_plays(spark, root), state_codes(spark, root), repair_mode=repair_mode(spark))


ARTIST_STATE_AFFINITY_SQL = f"""{_W},
in_map AS (SELECT * FROM listens WHERE state IN (SELECT state FROM state_codes)),
counted AS (SELECT artist, state, count(*) AS listens FROM in_map WHERE artist IS NOT NULL GROUP BY artist, state),
artist_totals AS (SELECT artist, sum(listens) AS artist_total FROM counted GROUP BY artist),
state_totals AS (SELECT state, count(*) AS state_total FROM in_map GROUP BY state),
shares AS (SELECT state, CAST(state_total AS DOUBLE) / CAST(sum(state_total) OVER () AS DOUBLE) AS state_share
           FROM state_totals)
SELECT c.artist, c.state, c.listens,
       CAST(c.listens AS DOUBLE) / CAST(a.artist_total AS DOUBLE) AS artist_share, s.state_share,
       (CAST(c.listens AS DOUBLE) / CAST(a.artist_total AS DOUBLE)) / s.state_share AS affinity
FROM counted c JOIN artist_totals a ON c.artist = a.artist JOIN shares s ON c.state = s.state"""

MAP_GRID_SQL = f"""{_W},
placed AS (
  SELECT zoom, CAST(floor(lat / (16.0 / 2 ** zoom)) AS BIGINT) AS lat_cell, CAST(floor(lon / (16.0 / 2 ** zoom)) AS BIGINT) AS lon_cell, artist, userId
  FROM listens, range(6) AS z(zoom) WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
best AS (
  SELECT zoom, lat_cell, lon_cell, artist FROM placed GROUP BY zoom, lat_cell, lon_cell, artist
  QUALIFY row_number() OVER (PARTITION BY zoom, lat_cell, lon_cell ORDER BY count(*) DESC, artist NULLS FIRST) = 1)
SELECT CAST(p.zoom AS INTEGER) AS zoom, p.lat_cell, p.lon_cell, count(*) AS plays, count(DISTINCT userId) AS listeners, any_value(b.artist) AS top_artist
FROM placed p JOIN best b USING (zoom, lat_cell, lon_cell) GROUP BY p.zoom, p.lat_cell, p.lon_cell"""
