"""Panels on eight hand-written plays covering NULLs, ties, tier changes and month edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunelens.operators import engagement, genres, geography, overview, rankings, trends
from tunelens.operators.cleaning import clean_listens
from tunelens.schema import RAW_COLUMNS, RAW_SCHEMA

# The last millisecond of 2023, the first of 2024 and the last of 29 February 2024.
END_2023, START_2024, END_FEB_2024 = 1704067199999, 1704067200000, 1709251199999

# Plays made up for the test: userId, level, state, artist, song, duration, ts.
PLAYS = [
    (1, "free", "NY", "Alpha", "Intro", 120.0, END_2023),
    (1, "paid", "CA", "Alpha", "Intro", 180.0, START_2024),
    (2, "free", "NY", "Beta", "Intro", 240.0, START_2024),
    (2, "free", "NY", "Alpha", "Tide", 60.0, END_FEB_2024),
    (3, "paid", "CA", "Beta", "Dusk", 300.0, START_2024),
    (3, "free", "CA", "Beta", "Dusk", None, END_FEB_2024),
    (None, "free", "PR", "Alpha", "Tide", 60.0, END_FEB_2024),
    (4, "paid", "TX", "Beta", "Dusk", 90.0, START_2024),
]


@pytest.fixture(scope="module")
def listens(spark):
    rows = []
    for user, level, state, artist, song, duration, ts in PLAYS:
        row = dict.fromkeys(RAW_COLUMNS)
        row.update(userId=user, level=level, state=state, artist=artist, song=song, duration=duration, ts=ts)
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    cached = clean_listens(spark.createDataFrame(rows, RAW_SCHEMA)).cache()
    yield cached
    cached.unpersist()


@pytest.fixture(scope="module")
def states(spark):
    codes = [("New York", "NY"), ("California", "CA"), ("Texas", "TX")]
    extra = [(f"State {i:02d}", f"Z{i:02d}") for i in range(48)]
    return spark.createDataFrame(codes + extra, "state_name string, state string")


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_calendar_parts(listens):
    got = as_set(listens, "year", "month", "month_name")
    assert got == {(2023, 12, "December"), (2024, 1, "January"), (2024, 2, "February")}
    assert listens.count() == len(PLAYS)


def test_artist_by_state(listens):
    got = [(r.state, r.listens) for r in geography.artist_by_state(listens, "Alpha").collect()]
    assert got == [("NY", 2), ("CA", 1), ("PR", 1)]


def test_state_map_zero_fills_and_drops_unknown_codes(listens, states):
    rows = geography.artist_state_map(listens, states, "Alpha").collect()
    assert len(rows) == 51
    by_state = {r.state: r.listens for r in rows}
    assert by_state["NY"] == 2 and by_state["CA"] == 1 and "PR" not in by_state
    assert sum(by_state.values()) == 3
    unknown = geography.artist_state_map(listens, states, "Nobody").collect()
    assert len(unknown) == 51 and {r.listens for r in unknown} == {0}


def test_state_map_all_artists_equals_single_maps(listens, states):
    every = geography.artist_state_map_all(listens, states)
    assert every.count() == 2 * 51
    for artist in ("Alpha", "Beta"):
        single = as_set(geography.artist_state_map(listens, states, artist), "artist", "state", "listens", "state_name")
        assert as_set(every.where(F.col("artist") == artist), "artist", "state", "listens", "state_name") == single


def test_threshold_is_inclusive(listens):
    assert as_set(rankings.artists_over(listens, 4), "artist", "listens") == {("Alpha", 4), ("Beta", 4)}
    assert rankings.artists_over(listens, 5).count() == 0


def test_kpis(listens):
    r = engagement.listening_kpis(listens).collect()[0]
    assert (r.total_users, r.avg_duration, r.paid_duration) == (5, 150.0, 570.0)
    assert (r.users_label, r.avg_label, r.paid_label) == ("0k+", "2 MIN", "0k+ H")


def test_kpis_on_empty_input(listens):
    r = engagement.listening_kpis(listens.limit(0)).collect()[0]
    assert (r.total_users, r.avg_duration, r.paid_duration) == (0, None, None)
    assert (r.users_label, r.avg_label, r.paid_label) == ("0k+", None, None)


def test_paid_users_and_relabel(listens):
    assert as_set(engagement.paid_users(listens), "userId") == {(1,), (3,), (4,)}
    relabelled = engagement.relabel_ever_paid(listens)
    assert relabelled.columns == listens.columns
    tiers = [(r.userId, r.subscription) for r in relabelled.collect()]
    assert sorted(tiers, key=str) == sorted(
        [(1, "paid"), (1, "paid"), (2, "free"), (2, "free"), (3, "paid"), (3, "paid"), (None, "free"), (4, "paid")],
        key=str)


def test_monthly_listening_nationwide(listens):
    got = as_set(engagement.monthly_listening(listens), "year", "month", "subscription", "total_duration")
    assert got == {(2023, 12, "paid", 2.0), (2024, 1, "free", 4.0), (2024, 1, "paid", 9.5),
                   (2024, 2, "free", 2.0), (2024, 2, "paid", None)}


def test_monthly_listening_relabels_before_the_state_filter(listens):
    got = as_set(engagement.monthly_listening(listens, "NY"), "year", "month", "subscription", "total_duration")
    assert got == {(2023, 12, "paid", 2.0), (2024, 1, "free", 4.0), (2024, 2, "free", 1.0)}


def test_subscription_share(listens):
    rows = engagement.subscription_share(listens).collect()
    assert [(r.subscription, r["count"], r.label) for r in rows] == [("free", 5, "62.5%"), ("paid", 3, "37.5%")]
    assert sum(r.percentage for r in rows) == pytest.approx(100.0)


def test_observed_states(listens):
    assert [r.state for r in geography.observed_states(listens).collect()] == ["CA", "NY", "PR", "TX"]


def test_top_artists_ties_break_by_name(listens):
    assert [(r.artist, r.total_streams) for r in rankings.top_artists(listens).collect()] == [("Alpha", 4), ("Beta", 4)]


def test_top_songs_merge_titles_across_artists(listens):
    free = [(r.song, r.listens) for r in rankings.top_songs(listens, "free").collect()]
    assert free == [("Intro", 2), ("Tide", 2), ("Dusk", 1)]
    paid = [(r.song, r.listens) for r in rankings.top_songs(listens, "paid").collect()]
    assert paid == [("Dusk", 2), ("Intro", 1)]
    scoped = rankings.top_songs(listens, "free", "NY").collect()
    assert [(r.state, r.song, r.listens) for r in scoped] == [("NY", "Intro", 2), ("NY", "Tide", 1)]


def test_all_scope_ranking_equals_single_scopes(listens):
    every = rankings.top_artists_by_scope(listens, 10)
    for scope in ("Nationwide", "NY", "CA", "PR", "TX"):
        single = rankings.top_artists(listens, scope, 10, with_rank=True)
        assert as_set(every.where(F.col("scope") == scope), "rank", "artist", "total_streams") == \
            as_set(single, "rank", "artist", "total_streams")


def test_relabel_impact(listens):
    got = {r.state: (r.plays, r.recorded_paid, r.relabelled_paid, r.relabelled)
           for r in engagement.relabel_impact_by_state(listens).collect()}
    assert got == {"NY": (3, 0, 1, 1), "CA": (3, 2, 3, 1), "PR": (1, 0, 0, 0), "TX": (1, 1, 1, 0)}


def test_built_in_state_dimension_matches_the_stored_one(spark):
    from conftest import data_root
    from tunelens.sources.states import state_dimension

    built_in = state_dimension(spark)
    stored = spark.read.parquet(str(data_root() / "sf0.01" / "state_codes.parquet"))
    assert built_in.count() == 51
    assert as_set(built_in, "state_name", "state") == as_set(stored, "state_name", "state")


def test_affinity_shares(listens, states):
    rows = geography.artist_state_affinity(listens, states).collect()
    by_artist = {}
    for r in rows:
        by_artist.setdefault(r.artist, 0.0)
        by_artist[r.artist] += r.artist_share
        assert r.affinity == pytest.approx(r.artist_share / r.state_share)
    assert by_artist == pytest.approx({"Alpha": 1.0, "Beta": 1.0})
    # PR is outside the dimension: Alpha counts NY 2 and CA 1 only.
    alpha = {r.state: (r.listens, r.artist_share) for r in rows if r.artist == "Alpha"}
    assert alpha == {"NY": (2, pytest.approx(2 / 3)), "CA": (1, pytest.approx(1 / 3))}


def test_paid_conversions(listens):
    from tunelens.operators.trends import paid_conversions_by_month

    got = [(r.year, r.month, r.new_paid_listeners, r.upgraded_from_free)
           for r in paid_conversions_by_month(listens).collect()]
    # Users 1, 3 and 4 first pay on 2024-01-01; only user 1 played free before.
    assert got == [(2024, 1, 3, 1)]


def test_heatmap_and_monthly_users_at_month_edges(listens):
    from tunelens.operators.trends import listening_heatmap, monthly_active_users

    cells = {(r.day_of_week, r.hour): (r.plays, r.minutes) for r in listening_heatmap(listens).collect()}
    # 2023-12-31 is a Sunday, 2024-01-01 a Monday and 2024-02-29 a Thursday.
    assert cells == {(7, 23): (1, 2.0), (1, 0): (4, 13.5), (4, 23): (3, 2.0)}
    months = [(r.year, r.month, r.listeners, r.paid_listeners, r.plays)
              for r in monthly_active_users(listens).collect()]
    assert months == [(2023, 12, 1, 0, 1), (2024, 1, 4, 3, 4), (2024, 2, 2, 0, 3)]


def test_name_search_ignores_case_but_not_accents(spark):
    # Artist names made up for the test.
    names = ["The Paper Lanterns", "LANTERN", "Lantérn", "Lanterns", None, "Ölantern"]
    rows = []
    for i, name in enumerate(names):
        row = dict.fromkeys(RAW_COLUMNS)
        row.update(userId=i, artist=name, ts=START_2024)
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    plays = clean_listens(spark.createDataFrame(rows, RAW_SCHEMA))
    for text in ("lantern", "LANTERN", "LaNtErN"):
        found = {r.artist for r in geography.artist_name_search(plays, text).collect()}
        assert found == {"The Paper Lanterns", "LANTERN", "Lanterns", "Ölantern"}


def test_year_review(listens):
    rows = {(r.userId, r.year): tuple(r)[2:] for r in trends.listener_year_review(listens).collect()}
    assert rows == {
        (1, 2023): (1, 2.0, 1, 1, "Alpha", 1, "Intro"), (1, 2024): (1, 3.0, 1, 1, "Alpha", 1, "Intro"),
        (2, 2024): (2, 5.0, 2, 2, "Alpha", 1, "Intro"), (3, 2024): (2, 5.0, 2, 1, "Beta", 2, "Dusk"),
        (4, 2024): (1, 1.5, 1, 1, "Beta", 1, "Dusk"),
    }


def test_monthly_charts_follow_artists(listens):
    charts = rankings.monthly_artist_charts(listens).where("scope = 'Nationwide'").drop("scope")
    assert as_set(charts, *charts.columns) == {
        (2023, 12, 1, "Alpha", 1, None, 1, 1), (2024, 1, 1, "Beta", 3, None, 1, 1), (2024, 1, 2, "Alpha", 1, 1, 1, 2),
        (2024, 2, 1, "Alpha", 2, 2, 1, 3), (2024, 2, 2, "Beta", 1, 1, 1, 2),
    }


def test_genres_of_plays(spark, listens):
    labels = spark.createDataFrame([("Alpha", ["pop", None, "pop", "folk"]), ("Gamma", ["pop"])], "artist string, genres array<string>")
    found = genres.genre_popularity_by_scope(listens, labels).where("scope = 'Nationwide'").drop("scope")
    assert as_set(found, *found.columns) == {
        ("pop", 1, 4, 2, 0.5, "Alpha"), ("folk", 1, 4, 2, 0.5, "Alpha"), (None, None, 4, 3, 0.5, "Beta"),
    }


def test_overview_counts_its_months_only(listens):
    found = overview.month_range_overview(listens, "2023-12", "2023-12").where("scope = 'Nationwide'").drop("scope")
    assert as_set(found, *found.columns) == {
        ("artists", 1, "Alpha", 1.0), ("free_songs", 1, "Intro", 1.0), ("tiers", 1, "free", 1.0),
        ("kpis", 1, "total_users", 1.0), ("kpis", 2, "avg_duration", 120.0), ("kpis", 3, "paid_duration", None),
    }
