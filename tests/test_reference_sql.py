"""Every job with a reference statement equals it, on normal and on odd data."""

from __future__ import annotations

import re

import pytest

from helpers import assert_same_rows
from tunelens.operators.cleaning import clean_listens
from tunelens.plans import audits, estimates, history, ingest, panels, refresh, stored
from tunelens.plans.tables import listens, log_lines
from tunelens.sources.curated import write_listens
from tunelens.sources.events import parse_event_lines

from conftest import data_root

CASES = [
    (panels.top_10_artists, panels.TOP_10_ARTISTS_SQL),
    (estimates.listening_heatmap_all_scopes, estimates.LISTENING_HEATMAP_ALL_SCOPES_SQL),
    (estimates.listener_retention, estimates.LISTENER_RETENTION_SQL),
    (panels.top_10_artists_state, panels.TOP_10_ARTISTS_STATE_SQL),
    (panels.top_50_artists, panels.TOP_50_ARTISTS_SQL),
    (panels.top_50_artists_state, panels.TOP_50_ARTISTS_STATE_SQL),
    (panels.top_free_songs, panels.TOP_FREE_SONGS_SQL),
    (panels.top_free_songs_state, panels.TOP_FREE_SONGS_STATE_SQL),
    (panels.top_paid_songs, panels.TOP_PAID_SONGS_SQL),
    (panels.top_paid_songs_state, panels.TOP_PAID_SONGS_STATE_SQL),
    (panels.artists_over_threshold, panels.ARTISTS_OVER_THRESHOLD_SQL),
    (panels.top_artists_all_scopes, panels.TOP_ARTISTS_ALL_SCOPES_SQL),
    (panels.top_songs_all_scopes, panels.TOP_SONGS_ALL_SCOPES_SQL),
    (panels.listening_kpis, panels.LISTENING_KPIS_SQL),
    (panels.listening_kpis_by_state, panels.LISTENING_KPIS_BY_STATE_SQL),
    (panels.paid_users, panels.PAID_USERS_SQL),
    (panels.ever_paid_relabel, panels.EVER_PAID_RELABEL_SQL),
    (panels.monthly_listening, panels.MONTHLY_LISTENING_SQL),
    (panels.monthly_listening_state, panels.MONTHLY_LISTENING_STATE_SQL),
    (panels.monthly_listening_all_scopes, panels.MONTHLY_LISTENING_ALL_SCOPES_SQL),
    (panels.subscription_share, panels.SUBSCRIPTION_SHARE_SQL),
    (panels.subscription_share_state, panels.SUBSCRIPTION_SHARE_STATE_SQL),
    (panels.subscription_share_all_scopes, panels.SUBSCRIPTION_SHARE_ALL_SCOPES_SQL),
    (panels.relabel_impact_by_state, panels.RELABEL_IMPACT_BY_STATE_SQL),
    (panels.artist_state_listens, panels.ARTIST_STATE_LISTENS_SQL),
    (panels.artist_state_map, panels.ARTIST_STATE_MAP_SQL),
    (panels.artist_top_states, panels.ARTIST_TOP_STATES_SQL),
    (panels.states_list, panels.STATES_LIST_SQL),
    (panels.artist_state_map_all_artists, panels.ARTIST_STATE_MAP_ALL_ARTISTS_SQL),
    (panels.artist_top_states_all_artists, panels.ARTIST_TOP_STATES_ALL_ARTISTS_SQL),
    (panels.artist_name_search, panels.ARTIST_NAME_SEARCH_SQL),
    (panels.genre_prompts, panels.GENRE_PROMPTS_SQL),
    (panels.style_prompts, panels.STYLE_PROMPTS_SQL),
    (panels.map_grid_drilldown, panels.MAP_GRID_SQL),
    (panels.artist_state_affinity, panels.ARTIST_STATE_AFFINITY_SQL),
    (audits.clean_listens, audits.CLEAN_LISTENS_SQL),
    (audits.repair_encoding, audits.REPAIR_ENCODING_SQL),
    (audits.artist_spelling_variants, audits.ARTIST_SPELLING_VARIANTS_SQL),
    (audits.listen_events_validation, audits.LISTEN_EVENTS_VALIDATION_SQL),
    (audits.exact_duplicate_plays, audits.EXACT_DUPLICATE_PLAYS_SQL),
    (audits.log_line_quarantine, audits.LOG_LINE_QUARANTINE_SQL),
    (audits.repeated_log_lines, audits.REPEATED_LOG_LINES_SQL),
    (estimates.monthly_active_users, estimates.MONTHLY_ACTIVE_USERS_SQL),
    (estimates.listening_heatmap, estimates.LISTENING_HEATMAP_SQL),
    (estimates.artist_monthly_trend, estimates.ARTIST_MONTHLY_TREND_SQL),
    (estimates.listening_sessions_batch, estimates.LISTENING_SESSIONS_SQL),
    (estimates.paid_conversions_by_month, estimates.PAID_CONVERSIONS_BY_MONTH_SQL),
    (history.monthly_artist_charts, history.MONTHLY_ARTIST_CHARTS_SQL),
    (history.listener_year_review, history.LISTENER_YEAR_REVIEW_SQL),
    (history.genre_filter_panels, history.GENRE_FILTER_PANELS_SQL),
    (history.listener_history, history.LISTENER_HISTORY_SQL),
    (history.peak_concurrent_plays, history.PEAK_CONCURRENT_PLAYS_SQL),
    (history.genre_popularity_all_scopes, history.GENRE_POPULARITY_ALL_SCOPES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_equals_reference_sql(spark, job, sql, scale):
    root = str(data_root() / scale)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_jobs_equal_reference_sql(spark, scale, scratch_dir):
    from pyspark.sql import functions as F

    from tunelens.plans import ingest

    root = str(data_root() / scale)
    lines = spark.read.parquet(f"{root}/listen_log_lines.parquet")
    # Lay the delivered lines out as files, one folder per delivered file.
    (lines.select("file_name", "line_no", F.col("line").alias("value")).repartition("file_name")
     .sortWithinPartitions("file_name", "line_no").drop("line_no")
     .write.partitionBy("file_name").text(f"{scratch_dir}/landing"))
    assert_same_rows(ingest.scan_json_events(spark, f"{scratch_dir}/landing"), root,
                     ingest.LISTEN_EVENTS_JSON_SCAN_SQL)
    assert_same_rows(ingest.load_json_events(spark, f"{scratch_dir}/landing", f"{scratch_dir}/listens"), root,
                     ingest.LISTEN_JSON_INGEST_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_table_jobs_equal_reference_sql(spark, scale, scratch_dir):
    root = str(data_root() / scale)
    for _ in range(2):
        assert_same_rows(ingest.merge_distinct_plays(spark, root, f"{scratch_dir}/distinct"), root, ingest.DISTINCT_PLAYS_SQL)
    write_listens(listens(spark, root), f"{scratch_dir}/listens", by_artist=True)
    assert_same_rows(stored.artist_deep_dive(spark, f"{scratch_dir}/listens"), root, stored.ARTIST_DEEP_DIVE_SQL)
    overview = history.month_range_overview(spark, f"{scratch_dir}/listens")
    assert_same_rows(overview, root, history.MONTH_RANGE_OVERVIEW_SQL)
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", overview._jdf.queryExecution().toString())
    assert filters and all("year" in x and "month" in x for x in filters)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_folded_in_deliveries_equal_a_full_rebuild(spark, scale, scratch_dir):
    root = str(data_root() / scale)
    refresh.fold_in(listens(spark, root), scratch_dir, "history")
    delivered = clean_listens(parse_event_lines(log_lines(spark, root)))
    refresh.fold_in(delivered.limit(9), scratch_dir, "delivery")
    for _ in range(2):
        refresh.fold_in(delivered, scratch_dir, "delivery")
    assert_same_rows(refresh.stored_overview(spark, scratch_dir), root, history.DELIVERY_OVERVIEW_SQL)
