"""Physical plans: no Python in batch jobs, filters and columns pushed to the scan, single scans."""

from __future__ import annotations

import inspect
import re

import pytest

from conftest import data_root
from tunelens.plans import audits, estimates, history, panels



def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M))


def is_table_job(fn) -> bool:
    # Jobs of (spark, root) that only read; writers take an output folder too.
    if not callable(fn) or fn.__name__.startswith("_"):
        return False
    params = list(inspect.signature(fn).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "root"] and all(p.default is not p.empty for p in params[2:])


JOBS = [getattr(m, n) for m in (panels, audits, estimates, history) for n in dir(m)
        if getattr(getattr(m, n), "__module__", "") == m.__name__ and is_table_job(getattr(m, n))]


@pytest.fixture(scope="module")
def root():
    return str(data_root() / "sf0.01")


# Jobs that run Arrow-batched Python inside tasks by design; all others run
# entirely in the JVM.
ARROW_JOBS: set[str] = set()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_batch_jobs_run_without_python_workers(spark, root, job):
    plan = formatted(job(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if job.__name__ in ARROW_JOBS:
        assert "MapInArrow" in plan
    else:
        assert "MapInArrow" not in plan and "MapInPandas" not in plan and "InPandas" not in plan


@pytest.mark.parametrize("job", [panels.top_10_artists_state, panels.top_free_songs_state,
                                 panels.subscription_share_state])
def test_state_filter_reaches_the_scan(spark, root, job):
    assert "EqualTo(state,CA)" in formatted(job(spark, root))


@pytest.mark.parametrize("job", [panels.artist_state_listens, panels.artist_state_map, panels.artist_top_states])
def test_artist_filter_reaches_the_scan(spark, root, job):
    pushed = re.findall(r"PushedFilters: .*", formatted(job(spark, root, artist="Café")))
    assert any("In(artist, [" in x for x in pushed)


def test_ranking_reads_only_needed_columns_and_uses_top_k(spark, root):
    plan = formatted(panels.top_10_artists(spark, root))
    assert "ReadSchema: struct<artist:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_all_scope_ranking_limits_before_the_shuffle(spark, root):
    plan = formatted(panels.top_artists_all_scopes(spark, root))
    assert "WindowGroupLimit" in plan
    assert scans(plan) == 1


@pytest.mark.parametrize("job", [panels.listening_kpis, panels.monthly_listening, panels.monthly_listening_state,
                                 panels.relabel_impact_by_state, panels.listening_kpis_by_state])
def test_one_scan_per_job(spark, root, job):
    assert scans(formatted(job(spark, root))) == 1


def test_relabel_never_collects_the_paid_users(spark, root):
    plan = formatted(panels.ever_paid_relabel(spark, root))
    assert "Join" in plan and "InSet" not in plan


def shuffles_by_listener(df) -> list[str]:
    return [keys for keys in re.findall(r"hashpartitioning\(([^)]*)\)", formatted(df)) if "userId" in keys]


def test_genre_filter_combines_plays_by_genre(spark, root):
    # A listener has far fewer genres than artists.
    found = shuffles_by_listener(history.genre_filter_panels(spark, root))
    assert found and all("genre" in keys for keys in found)


def test_genre_trend_combines_plays_by_genre(spark, root):
    found = shuffles_by_listener(history.genre_monthly_trend(spark, root))
    assert found and all("genre" in keys for keys in found)
