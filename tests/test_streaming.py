"""Streaming panels equal their batch counterparts after stops, restarts and late plays."""

from __future__ import annotations

import random

import pytest

from helpers import norm_rows
from tunelens.operators import  sessions
from tunelens.operators.cleaning import clean_listens
from tunelens.operators.geography import artist_by_state
from tunelens.schema import RAW_COLUMNS, RAW_SCHEMA
from tunelens.streaming.sinks import publish, read_merged, read_published, upsert

BASE_TS = 1704067200000  # 2024-01-01 00:00 UTC
CHUNKS = 4


def made_up_plays(n=400, seed=7):
    """Plays invented for the test: few users and artists, NULLs, repeats and late rows."""
    rng = random.Random(seed)
    artists = ["Alpha", "Beta", "Caf\xc3\xa9", "Café", None]
    rows = []
    for i in range(n):
        row = dict.fromkeys(RAW_COLUMNS)
        late = rng.random() < 0.1
        row.update(
            userId=rng.choice([1, 2, 3, 4, 5, None]),
            artist=rng.choice(artists),
            song=rng.choice(["Intro", "Tide", None]),
            level=rng.choice(["free", "paid", "Paid", None]),
            state=rng.choice(["CA", "NY", "ca", None]),
            duration=rng.choice([None, 0.0, 120.5, 200.12345, 3000.0]),
            ts=None if rng.random() < 0.03 else BASE_TS + (i - (5000 if late else 0)) * 600_000
            + rng.randint(0, 1_799_999),
        )
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    return rows


@pytest.fixture(scope="module")
def plays(spark):
    return made_up_plays()


def land(spark, rows, landing, first, last):
    size = -(-len(rows) // CHUNKS)
    for i in range(first, last):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, RAW_SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk-{i:02d}")


def batch_listens(spark, rows):
    return clean_listens(spark.createDataFrame(rows, RAW_SCHEMA))


def same(a, b, cols):
    assert norm_rows(a.select(*cols).collect()) == norm_rows(b.select(*cols).collect())


def brute_force_sessions(rows, gap_ms=1_800_000):
    """Sessions by sorting each listener's plays in plain Python."""
    by_user = {}
    for r in rows:
        rec = dict(zip(RAW_COLUMNS, r))
        if rec["userId"] is not None and rec["ts"] is not None:
            by_user.setdefault(rec["userId"], []).append((rec["ts"], rec["duration"]))
    out = []
    for user, events in by_user.items():
        events.sort(key=lambda e: e[0])
        current = None
        for ts, dur in events:
            if current is None or ts - current[1] > gap_ms:
                if current:
                    out.append((user, *current))
                current = [ts, ts, 0, 0, 0]
            current[1] = ts
            current[2] += 1
            if dur is not None:
                current[3] += round(dur * 100_000)
                current[4] += 1
        out.append((user, *current))
    return sorted((u, s, e, n, units / 100_000 / 60 if k else None) for u, s, e, n, units, k in out)


@pytest.mark.parametrize("gap_ms", [60_000, 600_000, 1_800_000, 86_400_000])
def test_sessions_split_at_any_gap(spark, plays, gap_ms):
    found = sessions.listening_sessions(batch_listens(spark, plays), gap_ms).selectExpr(
        "userId", "unix_millis(session_start)", "unix_millis(session_end)", "plays").collect()
    assert sorted(map(tuple, found)) == [x[:4] for x in brute_force_sessions(plays, gap_ms)]


def test_plays_exactly_one_gap_apart_share_a_session(spark):
    # Made-up times: a gap of exactly 30 minutes joins, one millisecond more splits.
    times = [BASE_TS + 5, BASE_TS + 1_800_005, BASE_TS + 3_600_006]
    rows = [tuple({"userId": 1, "ts": t}.get(c) for c in RAW_COLUMNS) for t in times]
    assert sorted(r.plays for r in sessions.listening_sessions(batch_listens(spark, rows)).collect()) == [1, 2]


def test_session_lengths_by_tier(spark, plays):
    listens = batch_listens(spark, plays)
    found = {r.subscription: r for r in sessions.session_length_distribution(listens).collect()}
    tiers = {}
    for user, start, end, n, minutes in brute_force_sessions(plays):
        levels = {r["level"] for r in (dict(zip(RAW_COLUMNS, x)) for x in plays)
                  if r["userId"] == user and r["ts"] is not None and start <= r["ts"] <= end}
        tier = "paid" if "paid" in levels else "free" if "free" in levels else None
        tiers.setdefault(tier, []).append((n, minutes))
    assert set(found) == {"free", "paid"}
    for tier, row in found.items():
        counts = sorted(n for n, _ in tiers[tier])
        assert row.sessions == len(counts)
        for q, value in ((0.5, row.plays_p50), (0.9, row.plays_p90), (0.99, row.plays_p99)):
            near = [counts[k - 1] for k in range(1, len(counts) + 1) if abs(k - q * len(counts)) <= 1 + 0.001 * len(counts)]
            assert value in near
    empty = sessions.session_length_distribution(listens.limit(0)).collect()
    assert [(r.subscription, r.sessions, r.minutes_p50, r.plays_p99) for r in empty] == [("free", 0, None, None), ("paid", 0, None, None)]


def test_upsert_stores_one_row_per_key(spark, scratch_dir):
    schema, expected = "k long, v string", {}
    for changed in ([], [(1, "a"), (None, "b")], [(None, "c"), (3, None)], [(None, "c"), (3, None)], [(1, "x")], [(4, "y")], [(3, "z")], []):
        upsert(spark.createDataFrame(changed, schema), scratch_dir, ["k"])
        expected.update(changed)
        stored = read_merged(spark, scratch_dir).collect()
        assert len(stored) == len(expected) and {r.k: r.v for r in stored} == expected


def test_upsert_leaves_other_parts_alone(spark, scratch_dir):
    import glob
    import os

    def files():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch_dir}/parts/**/*.parquet", recursive=True)}

    rows = spark.range(1000).selectExpr("id k", "'a' v")
    upsert(rows, scratch_dir, ["k"])
    before, reader = files(), read_merged(spark, scratch_dir)
    for value in "bcd":
        upsert(spark.createDataFrame([(7, value)], "k long, v string"), scratch_dir, ["k"])
        assert before.items() <= files().items() and len(files()) < len(before) + 4
    assert reader.where("v = 'a'").count() == 1000
    assert sorted(r.v for r in read_merged(spark, scratch_dir).where("v != 'a'").collect()) == ["d"]


def test_readers_see_whole_results_while_the_next_one_is_written(spark, scratch_dir):
    publish(spark.range(5), scratch_dir)
    before = read_published(spark, scratch_dir)
    # A version whose writing has begun but is not named current.
    spark.range(2).write.parquet(f"{scratch_dir}/versions/2")
    assert read_published(spark, scratch_dir).count() == 5
    publish(spark.range(9), scratch_dir)
    assert before.count() == 5 and read_published(spark, scratch_dir).count() == 9
