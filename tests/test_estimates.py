"""Estimates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tunelens.operators import sketches
from tunelens.plans.tables import listens as load_listens


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def listens(spark, request):
    cached = load_listens(spark, str(data_root() / request.param)).cache()
    yield cached
    cached.unpersist()


def within(est, exact, rel=0.05, small=40, slack=2):
    return abs(est - exact) <= (slack if exact < small else rel * exact)


def test_total_users(listens):
    est = sketches.approx_total_users(listens).collect()[0].approx_users
    exact = listens.where(F.col("userId").isNotNull()).select("userId").distinct().count()
    assert within(est, exact, small=0)


def test_users_by_state_month(listens):
    est = {(r.state, r.year, r.month): r.est_users for r in sketches.approx_users_by_state_month(listens).collect()}
    exact = {(r.state, r.year, r.month): r.n for r in listens.where(F.col("ts").isNotNull())
             .groupBy("state", "year", "month").agg(F.count_distinct("userId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(within(est[k], exact[k]) for k in exact)


def test_artist_reach(listens):
    est = {r.artist: r.est_listeners for r in sketches.approx_artist_reach(listens).collect()}
    exact = {r.artist: r.n for r in listens.where(F.col("artist").isNotNull())
             .groupBy("artist").agg(F.count_distinct("userId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(within(est[k], exact[k]) for k in exact)


def check_heavy_hitters(rows, counts):
    n = sum(counts.values())
    got = dict(rows)
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert key is not None and abs(est - counts[key]) <= 0.001 * n


def test_top_artists(listens):
    counts = {r.artist: r["count"] for r in listens.where(F.col("artist").isNotNull()).groupBy("artist").count().collect()}
    rows = [(r.artist, r.est_plays) for r in sketches.approx_top_artists(listens).collect()]
    check_heavy_hitters(rows, counts)


def test_top_songs(listens):
    result = sketches.approx_top_songs(listens).collect()
    for tier in ("free", "paid"):
        counts = {r.song: r["count"] for r in listens.where((F.col("subscription") == tier) & F.col("song").isNotNull())
                  .groupBy("song").count().collect()}
        check_heavy_hitters([(r.song, r.est_plays) for r in result if r.tier == tier], counts)


def test_duration_quantiles(listens):
    rows = {r.subscription: r for r in sketches.approx_duration_quantiles(listens).collect()}
    assert set(rows) == {"free", "paid"}
    for tier, r in rows.items():
        values = sorted(x.duration for x in listens.where((F.col("subscription") == tier) & F.col("duration").isNotNull())
                        .select("duration").collect())
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (tier, q, v)


def test_quantiles_of_an_empty_tier(spark, listens):
    r = sketches.approx_duration_quantiles(listens.where(F.lit(False))).collect()
    assert {(x.subscription, x.p50, x.p90, x.p99) for x in r} == {("free", None, None, None), ("paid", None, None, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_from_raw_spellings(spark, scale):
    from tunelens.plans import estimates

    root = str(data_root() / scale)
    est = {r.artist: r.est_listeners for r in estimates.approx_artist_reach(spark, root).collect()}
    exact = {r.artist: r.n for r in load_listens(spark, root).where(F.col("artist").isNotNull())
             .groupBy("artist").agg(F.count_distinct("userId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(within(est[k], exact[k]) for k in exact)


def test_retention_and_scoped_heatmap_of_hand_written_plays(spark):
    from tunelens.operators import trends
    from tunelens.operators.cleaning import clean_listens
    from tunelens.schema import RAW_COLUMNS, RAW_SCHEMA

    # Made-up plays; 2024-01-01 was a Monday.
    january, day = 1704067200000, 86_400_000

    def play(user, ts, registered, state="CA"):
        row = dict.fromkeys(RAW_COLUMNS) | {"userId": user, "ts": ts, "registration": registered, "state": state, "duration": 90.0, "level": "free"}
        return tuple(row[c] for c in RAW_COLUMNS)

    rows = [play(1, january + 35 * day, january), play(2, january, january), play(2, None, january + 99 * day), play(3, january + 35 * day, None),
            play(None, january + 91 * day, january, None)]
    listens = clean_listens(spark.createDataFrame(rows, RAW_SCHEMA))
    assert [tuple(r) for r in trends.listener_retention(listens).collect()] == [(2024, 1, 2, 0.5, None, 0.0)]
    cells = {tuple(r) for r in trends.listening_heatmap_by_scope(listens).collect()}
    assert cells == {("CA", 1, 0, 3, 4.5), ("Nationwide", 1, 0, 4, 6.0)}


def test_state_map_takes_any_number_of_states(spark):
    from tunelens.operators.geography import artist_state_map_all

    states = spark.range(1001).selectExpr("concat('state ', id) AS state_name", "cast(id AS string) AS state")
    plays = spark.createDataFrame([("A", "7")], "artist string, state string")
    rows = artist_state_map_all(plays, states).collect()
    assert len(rows) == 1001 and sum(r.listens for r in rows) == 1
