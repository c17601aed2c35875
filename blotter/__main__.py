"""Run one analysis by name and write its result.

    python -m blotter run NAME --root DATA_ROOT --out PATH [--format parquet|csv|text]
    python -m blotter list
    python -m blotter explain NAME --root DATA_ROOT [--mode formatted|simple|extended|cost]
    python -m blotter stream NAME --source ARRIVING --work WORK [--updates UPDATES] [--root DATA_ROOT] [--interval "1 minute"]

Parquet and CSV output replace earlier output at PATH; text output (for the
one-column line exports) refuses an existing PATH. ``stream`` runs a streaming
job over the incident files arriving under ARRIVING, keeping its checkpoint and
sink in WORK: once over what has arrived, or continuously with ``--interval``.
Jobs that use the station list or code list read them from DATA_ROOT.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from blotter.plans.catalog import all_jobs, find_job
from blotter.sources import Tables, write_csv, write_lines, write_parquet
from blotter.streaming import jobs


def _lookups(spark, args):
    if not args.root:
        raise SystemExit("--root is needed for this job")
    return Tables(spark, args.root)


STREAMS = {
    "ingest": lambda spark, a: jobs.incident_ingest_stream(spark, a.source, a.work),
    "assault_age_bands": lambda spark, a: jobs.assault_age_bands_stream(spark, a.source, a.work),
    "closure_rates": lambda spark, a: jobs.closure_rates_stream(spark, a.source, a.work),
    "distinct_incidents": lambda spark, a: jobs.distinct_incidents_stream(spark, a.source, a.work),
    "daily_area_counts": lambda spark, a: jobs.daily_area_counts_stream(spark, a.source, a.work),
    "weapon_alerts": lambda spark, a: jobs.weapon_alerts_stream(spark, a.source, a.work, _lookups(spark, a).code_lines),
    "status_updates": lambda spark, a: jobs.status_updates_stream(spark, a.source, a.updates or sys.exit("--updates is needed for this job"), a.work),
    "weapon_distance": lambda spark, a: jobs.weapon_distance_stream(
        spark, a.source, a.work, _lookups(spark, a).stations, _lookups(spark, a).code_lines
    ),
    "incident_upsert": lambda spark, a: jobs.incident_upsert_stream(spark, _lookups(spark, a).early, a.source, a.work),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blotter")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list analysis names")
    run = sub.add_parser("run", help="run one analysis and write its result")
    run.add_argument("name")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--out", required=True, help="output path")
    run.add_argument("--format", choices=("parquet", "csv", "text"), default="parquet")
    explain = sub.add_parser("explain", help="print an analysis's physical plan without running it")
    explain.add_argument("name")
    explain.add_argument("--root", required=True, help="folder holding <table>.parquet datasets")
    explain.add_argument("--mode", choices=("formatted", "simple", "extended", "cost"), default="formatted")
    stream = sub.add_parser("stream", help="run a streaming job")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True, help="folder or glob where incident Parquet files arrive")
    stream.add_argument("--work", required=True, help="folder for the job's checkpoint and sink")
    stream.add_argument("--updates", help="folder or glob where status updates arrive, for status_updates")
    stream.add_argument("--root", help="folder holding the station list and code list")
    stream.add_argument("--interval", help="keep running, one micro-batch per interval, e.g. '1 minute'")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(all_jobs())))
        return 0
    spark = SparkSession.builder.appName(f"blotter-{args.name}").getOrCreate()
    if args.command == "stream":
        job = STREAMS[args.name](spark, args)
        if args.interval:
            job.start(args.interval).awaitTermination()
        else:
            job.run_available()
        return 0
    result = find_job(args.name)(spark, args.root)
    if args.command == "explain":
        result.explain(args.mode)
        return 0
    if args.format == "parquet":
        write_parquet(result, args.out)
    elif args.format == "csv":
        write_csv(result, args.out)
    else:
        write_lines(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
