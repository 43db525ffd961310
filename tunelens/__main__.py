"""Command line: run a job over stored tables and write its result as Parquet.

    python -m tunelens list
    python -m tunelens run top_10_artists --root s3://bucket/tables --out s3://bucket/out/top10
    python -m tunelens refresh --root s3://bucket/tables --out s3://bucket/dashboard
    python -m tunelens load --landing s3://bucket/landing --table s3://bucket/curated/listens
    python -m tunelens run top_10_artists --root s3://bucket/tables --listens s3://bucket/curated/listens --out s3://bucket/out/top10

On a cluster, submit this file with the package shipped alongside, for
example ``spark-submit --py-files tunelens.zip tunelens/__main__.py run ...``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tunelens.plans import audits, estimates, history, ingest, panels, refresh
from tunelens.plans.tables import LISTENS_TABLE


def table_jobs() -> dict:
    """Every job of ``(spark, root)`` that returns a DataFrame, by name."""
    jobs = {}
    for module in (panels, audits, estimates, history):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and \
                    all(p.default is not p.empty for p in params[2:]):
                jobs[name] = fn
    return jobs


def run(argv: list[str], spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tunelens", description="Listening analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    job = sub.add_parser("run", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--root", required=True, help="folder holding <table>.parquet")
    job.add_argument("--out", required=True, help="where to write the result")
    job.add_argument("--listens", help="a table written by 'load' to read instead of cleaning <root>/listen_events.parquet")
    job.add_argument("--mode", default="errorifexists", help="save mode for the result")
    dash = sub.add_parser("refresh", help="write every dashboard table for every scope")
    dash.add_argument("--root", required=True)
    dash.add_argument("--out", required=True)
    load = sub.add_parser("load", help="load delivered JSON-lines files into the listens table")
    load.add_argument("--landing", required=True)
    load.add_argument("--table", required=True)
    load.add_argument("--load-id", help="what to call this load (default: the landing path); loading it again replaces its rows only")
    args = parser.parse_args(argv)

    jobs = table_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.command == "run" and args.name not in jobs:
        parser.error(f"unknown job {args.name!r}; see 'list'")
    spark = spark or SparkSession.builder.appName(f"tunelens {args.command}").getOrCreate()
    if args.command == "run":
        if args.listens:
            spark.conf.set(LISTENS_TABLE, args.listens)
        jobs[args.name](spark, args.root).write.mode(args.mode).parquet(args.out)
    elif args.command == "refresh":
        refresh.refresh_dashboard(spark, args.root, args.out).show(truncate=False)
    elif args.command == "load":
        ingest.load_json_events(spark, args.landing, args.table, args.load_id)
    return 0


if __name__ == "__main__":
    sys.exit(run(sys.argv[1:]))
