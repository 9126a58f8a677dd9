"""Command line: list the reports, run one over a folder of input tables, or publish.

    python -m ballotlens list
    python -m ballotlens run precinct_summary /data/tables [--out results.json] [--show 20]
    python -m ballotlens publish /data/tables /data/site [--as-of 2026-04-20] [--resumable]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from ballotlens.plans.catalog import JOBS

    parser = argparse.ArgumentParser(prog="ballotlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list report names")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as JSON Lines to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--input-gb", type=float, help="expected input size, to size partitions")
    run.add_argument("--cores", type=int, default=8, help="total executor cores, with --input-gb")
    pub = sub.add_parser("publish", help="publish precincts, counties, summary, daily and the manifest")
    pub.add_argument("tables_dir")
    pub.add_argument("out_dir")
    pub.add_argument("--as-of", help="cut-off date of the daily series (default: today)")
    pub.add_argument("--resumable", action="store_true", help="write a run folder and switch the pointer last")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0

    if args.command == "publish":
        return _publish(args)

    builder = SparkSession.builder.appName(f"ballotlens-{args.report}")
    if args.input_gb:
        from ballotlens.session import scale_settings

        for key, value in scale_settings(int(args.input_gb * 1024**3), args.cores).items():
            builder = builder.config(key, value)
    spark = builder.getOrCreate()
    df = JOBS[args.report](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").option("ignoreNullFields", False).json(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


def _publish(args) -> int:
    import datetime as dt

    from ballotlens.plans import snapshot
    from ballotlens.sources.tables import read_tables

    spark = SparkSession.builder.appName("ballotlens-publish").getOrCreate()
    tables = read_tables(spark, args.tables_dir)
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.date.today()
    if args.resumable:
        run_ts = dt.datetime.combine(as_of, dt.time())
        folder = snapshot.publish_snapshot_run(tables, args.out_dir, as_of, run_ts, source=args.tables_dir)
        print(folder)
    else:
        snapshot.publish_snapshot(tables, args.out_dir, as_of, source=args.tables_dir).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
