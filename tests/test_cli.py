"""The command line runs jobs over stored tables and writes their results."""

from __future__ import annotations

from helpers import norm_rows
from tunelens.__main__ import run, table_jobs
from tunelens.plans import panels
from tunelens.sources.events import read_events

from conftest import data_root


def test_every_table_job_is_listed(capsys):
    assert run(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_10_artists" in listed and "listening_sessions_batch" in listed
    assert set(listed) == set(table_jobs())


def test_run_writes_the_job_result(spark, scratch_dir):
    root = str(data_root() / "sf0.001")
    assert run(["run", "top_10_artists", "--root", root, "--out", f"{scratch_dir}/top"], spark) == 0
    written = spark.read.parquet(f"{scratch_dir}/top")
    assert norm_rows(written.collect()) == norm_rows(panels.top_10_artists(spark, root).collect())


def test_jobs_run_on_what_was_loaded(spark, scratch_dir):
    from tunelens.plans.tables import LISTENS_TABLE

    root, landing = str(data_root() / "sf0.001"), f"{scratch_dir}/landing"
    spark.read.parquet(f"{root}/listen_log_lines.parquet").select("line").write.text(f"{landing}/1")
    for load in ("--load-id=a", "--load-id=a", "--load-id=b"):
        assert run(["load", "--landing", landing, "--table", f"{scratch_dir}/listens", load], spark) == 0
    try:
        for name in ("states_list", "monthly_active_users", "monthly_artist_charts"):
            args = ["run", name, "--root", root, "--listens", f"{scratch_dir}/listens", "--out", f"{scratch_dir}/{name}"]
            assert run(args, spark) == 0 and spark.read.parquet(f"{scratch_dir}/{name}").count() > 0
        plays = spark.read.parquet(f"{scratch_dir}/monthly_active_users").agg({"plays": "sum"}).first()[0]
        assert plays == 2 * read_events(spark, landing).where("ts IS NOT NULL").count()
    finally:
        spark.conf.unset(LISTENS_TABLE)
