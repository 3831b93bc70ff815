"""Command-line entry point of the staging, archive and backfill jobs.

Run with ``python -m voltarc`` where PySpark is installed (cluster settings
come from ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``). Examples::

    python -m voltarc daily --analog /in/analog_event --discrete /in/discrete_event \
        --root /lake/telemetry --day 2025-10-27
    python -m voltarc backfill --event /lake/ev --state /lake/st --family analog \
        --archive /lake/archive --first 2025-10-26 --last 2025-11-08 --run-name nov-catchup
    python -m voltarc archive --root /lake/telemetry --archive /lake/archive --family discrete \
        --first 2025-10-27 --last 2025-10-27

Inputs are Parquet folders read under the declared schemas; the session's
``spark.checkpoint.dir`` must name the cluster's shared storage.
"""

from __future__ import annotations

import argparse
from datetime import date, datetime

from pyspark.sql import SparkSession

from .plans import archive, daily, staging, upkeep
from .profiles import ANALOG, ARCHIVE_END, ARCHIVE_START, DISCRETE
from .schemas import ANALOG_EVENT, ANALOG_STATE, DISCRETE_EVENT_RAW, DISCRETE_STATE_RAW, PAGE_INDEX
from .sources.layout import PAGES
from .sources.staged import staged_scan

READ_SCHEMAS = {
    (ANALOG, "event"): ANALOG_EVENT, (ANALOG, "state"): ANALOG_STATE,
    (DISCRETE, "event"): DISCRETE_EVENT_RAW, (DISCRETE, "state"): DISCRETE_STATE_RAW,
}


def _day(text: str) -> date:
    return date.fromisoformat(text)


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="voltarc", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    d = sub.add_parser("daily", help="stage all four subsystems for one load day, then archive both families")
    d.add_argument("--analog", required=True)
    d.add_argument("--discrete", required=True)
    d.add_argument("--root", required=True)
    d.add_argument("--day", required=True, type=_day)

    s = sub.add_parser("stage", help="stage readings of one shape for every load day they hold")
    s.add_argument("--readings", required=True)
    s.add_argument("--root", required=True)
    s.add_argument("--shape", choices=["analog-events", "analog-snapshots", "discrete"], required=True)

    a = sub.add_parser("archive", help="archive staged load days of one family")
    a.add_argument("--root", required=True)
    a.add_argument("--archive", required=True)
    a.add_argument("--family", choices=[ANALOG, DISCRETE], required=True)
    a.add_argument("--first", required=True, type=_day)
    a.add_argument("--last", required=True, type=_day)
    a.add_argument("--mode", choices=["replace", "append"], default="replace")

    b = sub.add_parser("backfill", help="archive a range of load days from event and state tables, resumably")
    b.add_argument("--event", required=True)
    b.add_argument("--state", required=True)
    b.add_argument("--family", choices=[ANALOG, DISCRETE], required=True)
    b.add_argument("--archive", required=True)
    b.add_argument("--first", required=True, type=_day)
    b.add_argument("--last", required=True, type=_day)
    b.add_argument("--run-name", default=None)
    b.add_argument("--days-per-pass", type=int, default=None)

    c = sub.add_parser("compact", help="pack the small files of one archived month into fewer larger ones")
    c.add_argument("--archive", required=True)
    c.add_argument("--family", choices=[ANALOG, DISCRETE], required=True)
    c.add_argument("--month", required=True, type=lambda text: date.fromisoformat(f"{text}-01"), help="such as 2025-10")

    for command in (d, a, b):
        command.add_argument("--archive-start", type=datetime.fromisoformat, default=ARCHIVE_START, help="first instant the archive admits (UTC)")
        command.add_argument("--archive-end", type=datetime.fromisoformat, default=ARCHIVE_END, help="first instant after the archive's range (UTC)")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"voltarc-{args.command}").getOrCreate()
    rng = archive.ArchiveRange(args.archive_start, args.archive_end) if "archive_start" in args else None
    if args.command == "daily":
        result = daily.run_day(spark, spark.read.schema(ANALOG_EVENT).parquet(args.analog),
                               spark.read.schema(DISCRETE_EVENT_RAW).parquet(args.discrete), args.root, args.day, rng)
        result.show(truncate=False)
    elif args.command == "stage":
        if args.shape == "discrete":
            staging.stage_discrete(spark.read.schema(DISCRETE_EVENT_RAW).parquet(args.readings), args.root)
        elif args.shape == "analog-events":
            staging.stage_analog_events(spark.read.schema(ANALOG_EVENT).parquet(args.readings), args.root)
        else:
            pages = staged_scan(spark, args.root, ANALOG, PAGES, PAGE_INDEX)
            staging.stage_analog_snapshots(spark.read.schema(ANALOG_EVENT).parquet(args.readings), pages, args.root)
    elif args.command == "archive":
        keys = archive.archive_staged(spark, args.root, args.archive, args.family, first_day=args.first,
                                      last_day=args.last, mode=args.mode, rng=rng)
        archive.load_report(spark, args.archive, args.family, keys).show(truncate=False)
    elif args.command == "compact":
        leaves = upkeep.compact_month(spark, args.archive, args.family, args.month.year, args.month.month)
        print(f"rewrote {len(leaves)} partitions")
    elif args.command == "backfill":
        event = spark.read.schema(READ_SCHEMAS[(args.family, "event")]).parquet(args.event)
        state = spark.read.schema(READ_SCHEMAS[(args.family, "state")]).parquet(args.state)
        loaded = archive.backfill(spark, {args.family: (event, state)}, args.archive, args.first, args.last,
                                  run_name=args.run_name, days_per_pass=args.days_per_pass, rng=rng)
        if loaded[args.family]:
            archive.load_report(spark, args.archive, args.family, loaded[args.family]).show(truncate=False)


if __name__ == "__main__":
    main()
