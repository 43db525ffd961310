"""JSON-lines scan, the stored listens table, month merges and incremental loading."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import norm_rows
from tunelens.operators.cleaning import clean_listens
from tunelens.plans import ingest
from tunelens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS
from tunelens.sources.curated import read_listens, read_stored, write_listens, write_loads, write_new_listens
from tunelens.sources.events import parse_event_lines, read_events

# A delivered play, made up for the test.
PLAY = {"userId": 1, "lastName": "Doe", "firstName": "Sam", "gender": "X", "song": "CafÃ\u0083Â©",
        "artist": "Alpha", "duration": 120.5, "sessionId": 7, "itemInSession": 0, "auth": "Logged In",
        "level": "free", "city": "Boston", "state": "MA", "zip": "02134", "lat": 42.35, "lon": -71.13,
        "registration": 1700000000000, "userAgent": "test", "ts": 1704067199999, "extra": True}

# Odd lines, made up for the test: escapes, wrong types, damage and junk.
ODD_LINES = [
    json.dumps(PLAY),
    json.dumps(PLAY, ensure_ascii=False),
    json.dumps({**PLAY, "userId": "", "ts": 1704067200000}),
    '{"ts": 1709251199999, "artist": null}',
    '{"ts":1714432086963,"userId":1167,"sessionId":5000',
    "<html><body>Service Unavailable</body></html>",
    '[{"userId": 3}]',
    "",
    "   ",
]


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_scan_keeps_every_non_blank_line(spark, scratch_dir):
    write_lines(f"{scratch_dir}/landing/2024/01/01", "a.json", ODD_LINES)
    rows = read_events(spark, f"{scratch_dir}/landing").collect()
    assert len(rows) == 7
    assert rows[0].asDict() == {c: PLAY[c] for c in RAW_COLUMNS}
    assert rows[1].asDict() == rows[0].asDict()
    assert rows[2].userId is None and rows[2].ts == 1704067200000 and rows[2].zip == "02134"
    assert rows[3].ts == 1709251199999 and rows[3].artist is None
    for r in rows[4:]:
        assert all(v is None for v in r.asDict().values())


def test_parse_matches_file_scan(spark, scratch_dir):
    write_lines(f"{scratch_dir}/landing", "a.json", ODD_LINES)
    lines = spark.createDataFrame([(x,) for x in ODD_LINES], "line string")
    assert norm_rows(parse_event_lines(lines).collect()) == norm_rows(read_events(spark, f"{scratch_dir}/landing").collect())


def test_clean_after_scan(spark, scratch_dir):
    write_lines(f"{scratch_dir}/landing", "a.json", ODD_LINES[:1])
    row = clean_listens(read_events(spark, f"{scratch_dir}/landing")).collect()[0]
    assert row.song == "Café" and row.zip == "02134" and row.registration == 1700000000000
    assert row.month_name == "December" and row.year == 2023
    assert row.ts.isoformat() == "2023-12-31T23:59:59.999000"


def test_stored_table_round_trip(spark, scratch_dir):
    write_lines(f"{scratch_dir}/landing", "a.json", ODD_LINES)
    stored = ingest.load_json_events(spark, f"{scratch_dir}/landing", f"{scratch_dir}/listens")
    assert stored.columns == CLEAN_COLUMNS
    expected = clean_listens(read_events(spark, f"{scratch_dir}/landing"))
    assert norm_rows(stored.collect()) == norm_rows(expected.collect())
    load = next(d for d in os.listdir(f"{scratch_dir}/listens") if d.startswith("load="))
    folders = sorted(d for d in os.listdir(f"{scratch_dir}/listens/{load}") if d.startswith("year="))
    assert folders == ["year=2023", "year=2024", "year=__HIVE_DEFAULT_PARTITION__"]


def files_under(path):
    found = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                found[p] = os.stat(p).st_mtime_ns
    return found


def test_month_merge_touches_only_its_months_and_is_idempotent(spark, scratch_dir):
    base = [json.dumps({**PLAY, "ts": ts}) for ts in (1696204044306, 1704067199999, 1709251199999)]
    write_lines(f"{scratch_dir}/base", "b.json", base)
    table = f"{scratch_dir}/listens"
    write_listens(clean_listens(read_events(spark, f"{scratch_dir}/base")), table)
    october = {p: t for p, t in files_under(table).items() if "month=10" in p}
    delivery = [json.dumps({**PLAY, "ts": 1704067100000, "userId": 9}), json.dumps({**PLAY, "ts": None})]
    write_lines(f"{scratch_dir}/delivery", "d.json", delivery)
    for _ in range(2):
        merged = ingest.load_json_events(spark, f"{scratch_dir}/delivery", table, "d1")
        assert merged.count() == 5
    assert {p: t for p, t in files_under(table).items() if "month=10" in p} == october
    by_month = {(r.year, r.month): r["count"] for r in merged.groupBy("year", "month").count().collect()}
    assert by_month == {(2023, 10): 1, (2023, 12): 2, (2024, 2): 1, (None, None): 1}


def test_each_load_owns_its_rows(spark, scratch_dir):
    """Loads with odd ids, a correction that lacks a month, and one that is empty."""
    table, march = f"{scratch_dir}/listens", 1709251200000
    sent = {"2024/01": [(1, None), (2, march)], "": [(3, march)], "a b%2F=": [(4, march)], "2024": [(5, march), (5, march)]}

    def load(load_id, plays):
        folder = f"{scratch_dir}/{len(os.listdir(scratch_dir))}"
        write_lines(folder, "a.json", [json.dumps({**PLAY, "userId": user, "ts": ts}) for user, ts in plays])
        write_listens(clean_listens(read_events(spark, folder)), table, load_id)

    def stored():
        return sorted((r.load_id, r.userId) for r in read_stored(spark, table).collect())

    for load_id, plays in sent.items():
        load(load_id, plays)
    files = files_under(table)
    assert stored() == sorted((x, user) for x, plays in sent.items() for user, _ in plays)
    load("2024/01", [(6, march)])
    load("a b%2F=", [])
    assert stored() == [("", 3), ("2024", 5), ("2024", 5), ("2024/01", 6)]
    assert len(files.items() & files_under(table).items()) >= 2
    plan = read_listens(spark, table).where("year = 2024 AND month = 3")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_a_month_is_stored_in_small_row_groups(spark, scratch_dir):
    """A task keeps one row group of each month in memory, so its size must not follow the rows."""
    made_up = {"song": F.sha2(F.col("id").cast("string"), 512), "year": F.lit(2024), "month": F.lit(1)}
    rows = spark.range(0, 200_000, numPartitions=1).select("id", *[made_up.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA])
    write_listens(rows, scratch_dir)
    groups = [g for p in files_under(scratch_dir) for f in [pq.ParquetFile(p).metadata] for g in map(f.row_group, range(f.num_row_groups))]
    assert sum(g.num_rows for g in groups) == 200_000
    assert max(g.total_byte_size for g in groups) < 10_000_000


def test_loads_written_together_each_own_their_rows(spark, scratch_dir):
    table, setting = f"{scratch_dir}/listens", "spark.sql.maxConcurrentOutputFileWriters"
    before, loads = spark.conf.get(setting), {}
    for n in range(12):
        write_lines(f"{scratch_dir}/{n}", "a.json", [json.dumps({**PLAY, "userId": n}), "not a play"])
        loads[f"load {n}"] = clean_listens(read_events(spark, f"{scratch_dir}/{n}"))
    write_loads(loads, table)
    write_loads({x: plays.dropna("all") for x, plays in loads.items() if x != "load 3"}, table)
    stored = [(r.load_id, r.userId) for r in read_stored(spark, table).collect()]
    assert sorted(stored, key=str) == sorted([(f"load {n}", n) for n in range(12)] + [("load 3", None)], key=str)
    assert spark.conf.get(setting) == before


def test_new_plays_are_compared_with_their_own_months(spark, scratch_dir):
    table = f"{scratch_dir}/listens"
    write_lines(f"{scratch_dir}/a", "a.json", [json.dumps({**PLAY, "userId": n, "ts": None if n == 3 else PLAY["ts"]}) for n in (1, 2, 3)])
    write_lines(f"{scratch_dir}/b", "a.json", [json.dumps({**PLAY, "userId": n, "ts": None if n == 3 else PLAY["ts"]}) for n in (2, 3, 4, 4)])
    first, second = (clean_listens(read_events(spark, f"{scratch_dir}/{x}")) for x in "ab")
    write_listens(first, table, "a")
    for _ in range(2):
        write_new_listens(second, table, "b")
        assert sorted((r.load_id, r.userId) for r in read_stored(spark, table).collect()) == [("a", 1), ("a", 2), ("a", 3), ("b", 4)]


@pytest.mark.parametrize("line", [
    '{"userId":1} trailing text', '{"userId":1}{"userId":2}', '{"userId":1},{"userId":2}', '{"userId":1}]', '[{"userId":1}]', '{"userId":1', "7",
])
def test_lines_that_are_not_one_object_are_listed_and_read_as_nulls(spark, line):
    from tunelens.operators.quality import quarantined_lines

    # Made-up broken lines.
    lines = spark.createDataFrame([("f", 1, line), ("f", 2, ' {"userId":1} ')], "file_name string, line_no long, line string")
    assert [r.line_no for r in quarantined_lines(lines).collect()] == [1]
    assert sorted(str(r.userId) for r in parse_event_lines(lines).collect()) == ["1", "None"]


def test_times_beyond_timestamps_are_null(spark, scratch_dir):
    write_lines(f"{scratch_dir}/landing", "a.json", [json.dumps({**PLAY, "ts": 1700000000000000000})])
    row = clean_listens(read_events(spark, f"{scratch_dir}/landing")).collect()[0]
    assert row.ts is None and row.year is None and row.month is None


def test_routing_splits_every_play_once(spark, scratch_dir):
    from conftest import data_root
    from tunelens.operators.quality import failing_plays, passing_plays
    from tunelens.plans import audits
    from tunelens.plans.tables import raw_plays, state_codes

    root = str(data_root() / "odd")
    quarantined = audits.route_plays(spark, root, scratch_dir)
    passed = audits.passed_plays(spark, scratch_dir)
    raw = raw_plays(spark, root)
    assert quarantined.count() + passed.count() == raw.count()
    assert norm_rows(quarantined.collect()) == norm_rows(failing_plays(raw, state_codes(spark, root)).collect())
    assert norm_rows(passed.union(quarantined.drop("rules")).collect()) == norm_rows(raw.collect())
    assert norm_rows(passed.collect()) == norm_rows(passing_plays(raw, state_codes(spark, root)).collect())
    counts = {r.rule: r.rows for r in spark.read.parquet(f"{scratch_dir}/rule_counts").collect()}
    assert sum(counts.values()) == quarantined.selectExpr("sum(size(rules))").collect()[0][0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dashboard_refresh_equals_the_single_panel_jobs(spark, scratch_dir, scale):
    from conftest import data_root
    from tunelens.operators import engagement
    from tunelens.plans import panels, refresh

    root = str(data_root() / scale)
    summary = {r.panel: r.rows for r in refresh.refresh_dashboard(spark, root, scratch_dir).collect()}
    assert summary["listens"] == spark.read.parquet(f"{root}/listen_events.parquet").count()

    def stored(name):
        return spark.read.parquet(f"{scratch_dir}/{name}")

    def same(a, b):
        assert norm_rows(a.select(*b.columns).collect()) == norm_rows(b.collect())

    same(stored("top_artists").where("rank <= 10"), panels.top_artists_all_scopes(spark, root))
    same(stored("top_songs"), panels.top_songs_all_scopes(spark, root))
    same(stored("monthly_listening"), panels.monthly_listening_all_scopes(spark, root))
    same(stored("subscription_share"), panels.subscription_share_all_scopes(spark, root))
    same(stored("kpis").drop("users_label", "avg_label", "paid_label"), panels.listening_kpis_by_state(spark, root))
    same(stored("artist_state_map"), panels.artist_state_map_all_artists(spark, root))
    same(stored("genre_prompts"), panels.genre_prompts(spark, root))
    same(stored("style_prompts"), panels.style_prompts(spark, root))
    same(stored("states"), panels.states_list(spark, root))
    nation = stored("kpis").where("scope = 'Nationwide'").drop("scope")
    same(nation, panels.listening_kpis(spark, root))
