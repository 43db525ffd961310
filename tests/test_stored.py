"""Jobs over stored tables and summaries, the catalogue match and undeclared fields."""

from __future__ import annotations

import bisect
import itertools
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from helpers import norm_rows
from tunelens.operators import catalogue, deep_dive, genres, geography, sketches
from tunelens.operators.quality import undeclared_fields
from tunelens.plans import audits, estimates, history, panels, stored, tables
from tunelens.schema import CLEAN_SCHEMA, RAW_COLUMNS
from tunelens.sources.curated import write_listens
from tunelens.sources.events import parse_event_fields


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return str(data_root() / request.param)


def test_summaries_answer_within_their_errors(spark, root, scratch_dir):
    listens, halves = tables.listens(spark, root), f"{scratch_dir}/halves"
    rows = listens.select("userId", "state", "year", "month", "duration").collect()
    # Two loads, one of them sent twice, count like one.
    for load, part in (("even", "month % 2 = 0"), ("odd", "month % 2 = 1 OR month IS NULL"), ("even", "month % 2 = 0")):
        stored.store_summaries(listens.where(part), halves, load)
    users: dict[str, set] = {}
    for r in rows:
        if r.userId is not None and r.state is not None and r.year == 2024 and r.month <= 6:
            users.setdefault(r.state, set()).add(r.userId)
    pairs = {(r.state_a, r.state_b): r for r in stored.shared_listeners_by_state(spark, halves).collect()}
    assert pairs.keys() == set(itertools.combinations(sorted(users), 2))
    for (a, b), r in pairs.items():
        either = len(users[a] | users[b])
        slack = 2 if either < 40 else 0.05 * either
        assert abs(r.listeners_either - either) <= slack and abs(r.listeners_both - len(users[a] & users[b])) <= slack

    stored.store_summaries(listens, f"{scratch_dir}/all", "all")
    lengths: dict[str, list] = {}
    for r in rows:
        if (r.year, r.month) in ((2023, 12), (2024, 1), (2024, 2)):
            for scope in {"Nationwide", r.state} - {None}:
                known = lengths.setdefault(scope, [])
                if r.duration is not None and r.duration == r.duration:
                    bisect.insort(known, r.duration)
    found = {r.scope: r for r in stored.play_length_quantiles(spark, f"{scratch_dir}/all").collect()}
    assert {s: r.plays for s, r in found.items()} == {s: len(x) for s, x in lengths.items()}
    for scope, r in found.items():
        n = len(lengths[scope])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = bisect.bisect_left(lengths[scope], value) + 1, bisect.bisect_right(lengths[scope], value)
            assert low - 1 - 0.01 * n <= q * n <= high + 1 + 0.01 * n
    plan = stored.shared_listeners_by_state(spark, halves)._jdf.queryExecution().toString()
    assert "listen_events" not in plan and re.search(r"PartitionFilters: \[[^\]]*year", plan)


def test_quantiles_without_any_length_are_null(spark, scratch_dir):
    plays = spark.createDataFrame([(1, "CA", 2024, 1, None), (1, "CA", 2024, 1, float("nan"))], "userId long, state string, year int, month int, duration double")
    stored.store_summaries(plays, scratch_dir, "a")
    assert {tuple(r) for r in stored.play_length_quantiles(spark, scratch_dir).collect()} == {(x, 0, None, None, None) for x in ("CA", "Nationwide")}


def test_jobs_read_a_stored_table_if_the_session_names_one(spark, root, scratch_dir):
    jobs = [panels.top_10_artists, panels.top_songs_all_scopes, panels.artist_state_map, panels.monthly_listening, panels.genre_prompts,
            estimates.approx_artist_reach, history.monthly_artist_charts, panels.map_grid_drilldown]
    expected = [norm_rows(job(spark, root).collect()) for job in jobs]
    write_listens(tables.listens(spark, root), f"{scratch_dir}/listens")
    spark.conf.set(tables.LISTENS_TABLE, f"{scratch_dir}/listens")
    try:
        for job, rows in zip(jobs, expected):
            found = job(spark, root)
            assert norm_rows(found.collect()) == rows
            assert "listen_events" not in found._jdf.queryExecution().toString()
    finally:
        spark.conf.unset(tables.LISTENS_TABLE)


def test_deep_dive_reads_few_files(spark, scratch_dir):
    """Made-up plays of 2000 artists in two months."""
    columns = {"userId": "id % 50", "artist": "concat('artist ', id % 2000)", "duration": "60D", "ts": "timestamp_millis(1704067200000 + id % 2 * 2764800000)"}
    row = {c: "cast(null AS string)" for c in RAW_COLUMNS} | columns
    types = {f.name: f.dataType for f in CLEAN_SCHEMA}
    plays = spark.range(40_000).selectExpr(*[f"{v} AS {'subscription' if c == 'level' else c}" for c, v in row.items()])
    plays = plays.selectExpr("*", "year(ts) year", "month(ts) month", "'m' month_name").select(*[F.col(c).cast(t) for c, t in types.items()])
    joining = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joining, "false")
    try:
        write_listens(plays, scratch_dir, by_artist=True)
    finally:
        spark.conf.unset(joining)
    stored_plays = spark.read.parquet(scratch_dir)
    files = stored_plays.select("_metadata.file_path").distinct().count()
    own = stored_plays.where("artist = 'artist 7'").select("_metadata.file_path").distinct().count()
    assert files >= 8 and own <= 2
    total = [tuple(r) for r in stored.artist_deep_dive(spark, scratch_dir, "artist 7").where("panel = 'total'").collect()]
    assert total == [("total", 1, None, 20, 1, 20.0)]


def test_deep_dive_into_hand_written_plays(spark):
    schema = "artist string, userId long, year int, month int, state string, subscription string, song string, duration double"
    plays = [("A", 1, 2024, 2, "NY", "free", "x", 60.0), ("A", 1, 2023, 12, "NY", "free", "x", None), ("A", None, None, None, None, "paid", "y", 120.0),
             ("A", 2, 2024, 2, "CA", "paid", "y", 60.0), ("a", 3, 2024, 2, "CA", "paid", "y", 60.0)]
    listens = spark.createDataFrame(plays, schema)
    assert {tuple(r) for r in deep_dive.artist_deep_dive(listens, "A").collect()} == {
        ("total", 1, None, 4, 2, 4.0), ("months", 1, None, 1, 0, 2.0), ("months", 2, "2023-12", 1, 1, None), ("months", 3, "2024-02", 2, 2, 2.0),
        ("states", 1, "NY", 2, 1, 1.0), ("states", 2, None, 1, 0, 2.0), ("states", 3, "CA", 1, 1, 1.0),
        ("tiers", 1, "free", 2, 1, 1.0), ("tiers", 2, "paid", 2, 1, 3.0), ("songs", 1, "x", 2, 1, 1.0), ("songs", 2, "y", 2, 1, 3.0),
    }
    assert [tuple(r) for r in deep_dive.artist_deep_dive(listens, "B").collect()] == [("total", 1, None, 0, 0, None)]


def test_map_cells_of_hand_written_plays(spark):
    nan = float("nan")
    plays = [(0.1, -0.1, "A", 1), (0.1, -0.6, "B", 1), (0.1, -0.6, None, 2), (90.0, 180.0, "A", None), (nan, 0.0, "A", 1), (None, 0.0, "A", 1), (91.0, 0.0, "A", 1)]
    cells = {tuple(r) for r in geography.map_grid(spark.createDataFrame(plays, "lat double, lon double, artist string, userId long")).collect()}
    assert {x for x in cells if x[0] >= 4} == {
        (5, 0, -1, 1, 1, "A"), (5, 0, -2, 2, 2, None), (5, 180, 360, 1, 0, "A"), (4, 0, -1, 3, 2, None), (4, 90, 180, 1, 0, "A"),
    }
    assert Counter(x[0] for x in cells for _ in range(x[3])) == dict.fromkeys(range(6), 4)


def test_heavy_hitters_with_few_tracked_names(spark):
    """Made-up plays: 30 heavy names among 200,000 that occur once, with a sketch of 3000."""
    plays = spark.range(400_000).selectExpr("CASE WHEN id % 2 = 0 THEN concat('heavy ', id % 60) ELSE concat('rare ', id) END AS artist", "'free' AS subscription")
    rows = {r.artist: r.est_plays for r in sketches.heavy_hitters(plays, "artist", tracked=3000).collect()}
    assert rows.keys() == {f"heavy {n}" for n in range(0, 60, 2)}
    assert all(abs(n - 400_000 / 60) <= 0.002 * 400_000 for n in rows.values())


def _misread(text):
    yield text.encode().decode("latin-1")
    try:
        yield text.encode().decode("cp1252")
    except UnicodeDecodeError:
        pass


def _match(raw, names):
    def bare(text):
        return re.sub(" +", " ", text).strip(" ")
    forms = {name: [name] for name in names}
    for step in range(4):
        for name in sorted(names):
            if bare(raw) in map(bare, forms[name]):
                return name, step
        forms = {name: [y for x in texts for y in _misread(x)] for name, texts in forms.items()}
    return None, None


def test_damaged_spellings_match_the_catalogue(spark):
    names = ["Zoë & the Paper Lanterns", "Łódź – 1", "Кино", "Ábc", "Plain Name", "É", "Ã‰"]
    raws = {None, "", " ", "plain name", "Plain  Name ", "\tPlain Name", "nobody"}
    for name in names:
        forms = [name]
        for _ in range(4):
            raws |= {*forms, *(f" {x.replace(' ', '  ')}" for x in forms)}
            forms = [y for x in forms for y in _misread(x)]
    found = catalogue.match_catalogue(
        spark.createDataFrame([(x,) for x in raws for _ in range(2)], "artist string"), spark.createDataFrame([(x, []) for x in names], "artist string, genres array<string>"),
    ).collect()
    assert {r.raw: (r.artist, r.misreadings) for r in found} == {x: _match(x, names) for x in raws if x is not None}
    assert {r.plays for r in found} == {2}


def test_catalogue_match_of_stored_names(spark, root):
    names = [r.artist for r in spark.read.parquet(f"{root}/artist_genres.parquet").collect()]
    found = audits.artist_catalogue_match(spark, root).collect()
    assert len(found) == spark.read.parquet(f"{root}/listen_events.parquet").where("artist IS NOT NULL").select("artist").distinct().count()
    for r in found[::40]:
        assert (r.artist, r.misreadings) == _match(r.raw, names)


def _json_type(value):
    return {bool: "boolean", int: "number", float: "number", str: "string", dict: "object", list: "array", type(None): "null"}[type(value)]


def test_undeclared_fields_of_delivered_lines(spark, root, scratch_dir):
    expected: dict[tuple, list] = {}
    for r in tables.log_lines(spark, root).collect():
        try:
            play = json.loads(r.line)
        except ValueError:
            continue
        for name, value in play.items() if isinstance(play, dict) else ():
            if name not in RAW_COLUMNS:
                expected.setdefault((name, _json_type(value)), []).append(r.file_name)
    found = {(r.field, r.type): (r.lines, r.first_file, r.last_file) for r in audits.store_play_fields(spark, root, scratch_dir).collect()}
    assert found == {x: (len(files), min(files), max(files)) for x, files in expected.items()} and found


def test_undeclared_fields_keep_their_values(spark):
    """Made-up lines: escapes, repeated keys, each type, and damage."""
    lines = [r'{"userId": 3, "ab": "x", "UserId": 1.5, "n": null, "l": [1], "o": {"artist": true}, "b": false, "b": false}', '{"ab": 7} x', "{'ab': 7}", "[1]", "{}", '{"ab": 8}']
    plays = parse_event_fields(spark.createDataFrame([(f"f{n}", x) for n, x in enumerate(lines)], "file_name string, line string"), keep=("file_name",))
    got = plays.selectExpr("userId", "undeclared['ab']::string ab", "undeclared['o']:artist::boolean artist").where("ab IS NOT NULL").collect()
    assert sorted(map(tuple, got), key=str) == [(3, "x", True), (None, "8", None)]
    assert {tuple(r) for r in undeclared_fields(plays).collect()} == {
        ("ab", "string", 1, "f0", "f0"), ("ab", "number", 1, "f5", "f5"), ("UserId", "number", 1, "f0", "f0"), ("n", "null", 1, "f0", "f0"),
        ("l", "array", 1, "f0", "f0"), ("o", "object", 1, "f0", "f0"), ("b", "boolean", 1, "f0", "f0"),
    }


def _named(reply, labels):
    """Labels in a reply by plain search, without those inside a longer one's place."""
    text, places = reply.lower().replace("-", " "), []
    for label in labels:
        phrase = label.lower().replace("-", " ")
        for at in range(len(text)):
            end = at + len(phrase)
            if text.startswith(phrase, at) and not text[at - 1:at].isalnum() and not text[end:end + 1].isalnum():
                places.append((at, end, label))
    return {x[2] for x in places if not any(y[0] <= x[0] and x[1] <= y[1] and y[1] - y[0] > x[1] - x[0] for y in places)}


def _check_agreement(spark, catalogue_rows, replies):
    labels = {g for _, own in catalogue_rows for g in own or () if g}
    expected = {g: [0, 0, 0] for g in labels}
    for artist, own in catalogue_rows:
        known = {g for g in own or () if g}
        if known and replies.get(artist) is not None:
            named = _named(replies[artist], labels)
            for g in known | named:
                expected[g] = [a + b for a, b in zip(expected[g], (g in known, g in named, g in known & named))]
    found = genres.reply_agreement(
        spark.createDataFrame(catalogue_rows, "artist string, genres array<string>"), spark.createDataFrame(list(replies.items()), "artist string, reply string"),
    )
    assert {tuple(r) for r in found.collect()} == {
        (g, k, m, both, both / m if m else None, both / k if k else None) for g, (k, m, both) in expected.items()}


def test_agreement_of_hand_written_replies(spark):
    catalogue_rows = [("A", ["rock", "indie rock", None, "", "rock"]), ("B", ["hip-hop", "rock pop"]), ("C", None), ("D", ["drum & bass", "é-pop"]), ("E", ["soul"])]
    replies = {"A": "Indie-Rock, mostly.", "B": "1. HIP HOP\n2. indie rock pop; rocks", "C": "rock", "D": "Drum & Bass and É pop! rock", "E": None, "F": "soul"}
    _check_agreement(spark, catalogue_rows, replies)


def test_agreement_of_recorded_replies(spark, root):
    catalogue_rows = [(r.artist, r.genres) for r in spark.read.parquet(f"{root}/artist_genres.parquet").collect()]
    replies = {r.artist: r.reply for r in history._replies(spark, root).collect()}
    assert len(replies) > 10
    _check_agreement(spark, catalogue_rows, replies)
