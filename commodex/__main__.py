"""Command-line entry points, for a scheduler or ``spark-submit``.

    python -m commodex refresh --landing DIR --target DIR|jdbc:URL [--jdbc-properties FILE] [--as-of YYYY-MM-DD]
    python -m commodex job NAME --landing DIR --output DIR
    python -m commodex stream {bars,ytd,indicators,policy} --landing DIR --target DIR --checkpoint DIR

``refresh`` publishes yf_rate, bi_rate and inflasi_rate and prints the report. A
target that starts with ``jdbc:`` is a database; its user, password and driver
come from a JSON file, never from the command line. ``job`` writes any ``run_*`` job of ``commodex.plans`` as Parquet; ``stream``
runs one streaming job over everything landed so far and stops.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from commodex.plans import analytics, backtests, dashboard, indicators, prices, publishing, tables
from commodex.sinks.tables import JdbcTarget, ParquetTarget, TableTarget
from commodex.streaming import jobs as streaming

STREAMS = {
    "bars": streaming.streaming_bar_upsert,
    "ytd": streaming.streaming_ytd_volume,
    "indicators": streaming.streaming_indicator_ingest,
    "policy": streaming.latest_snapshot_refresh,
}

JOB_MODULES = [prices, indicators, tables, analytics, publishing, dashboard, backtests]


def table_target(target: str, properties_file: str | None = None) -> TableTarget:
    """A database for ``jdbc:`` addresses, else a folder of Parquet tables."""
    if not target.startswith("jdbc:"):
        return ParquetTarget(target)
    if properties_file is None:
        return JdbcTarget(target)
    with open(properties_file, encoding="utf-8") as file:
        return JdbcTarget(target, json.load(file))


def find_job(name: str):
    """The ``run_<name>`` job of the plan modules."""
    for module in JOB_MODULES:
        job = getattr(module, f"run_{name}", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen command; returns the exit status."""
    parser = argparse.ArgumentParser(prog="commodex")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="publish the three daily tables")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--target", required=True)
    refresh.add_argument("--jdbc-properties", default=None)
    refresh.add_argument("--as-of", default=None)
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--landing", required=True)
    job.add_argument("--output", required=True)
    stream = sub.add_parser("stream", help="run a streaming job over everything landed so far")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--landing", required=True)
    stream.add_argument("--target", required=True)
    stream.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"commodex-{args.command}").getOrCreate()
    if args.command == "refresh":
        target = table_target(args.target, args.jdbc_properties)
        publishing.full_refresh(spark, args.landing, target, as_of=args.as_of).show()
    elif args.command == "job":
        find_job(args.name)(spark, args.landing).write.mode("overwrite").parquet(args.output)
    else:
        STREAMS[args.name](spark, args.landing, args.target, args.checkpoint)
    return 0


if __name__ == "__main__":
    sys.exit(main())
