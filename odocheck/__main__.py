"""Command line for schedulers: the nightly run, backfills and single reports.

    python -m odocheck nightly  --tables DIR --out DIR --run-date 2025-03-20
    python -m odocheck backfill --tables DIR --out DIR --kind trailing --first 2025-03-01 --last 2025-03-31
    python -m odocheck report   --tables DIR --out DIR --start 2025-03-10 --end 2025-03-16
    python -m odocheck carriers --tables DIR --out DIR --run-date 2025-03-20

Each command writes its CSV output folders under ``--out``, replacing what a
previous run of the same dates wrote, and exits non-zero if the job fails.
"""

from __future__ import annotations

import argparse

from odocheck.plans import backfill, bundle, carriers, reports
from odocheck.session import build_session
from odocheck.sources import csv_files, readers


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m odocheck")
    sub = parser.add_subparsers(dest="command", required=True)

    def common(p):
        p.add_argument("--tables", required=True, help="folder holding the three Parquet tables")
        p.add_argument("--out", required=True, help="output folder")
        p.add_argument("--shuffle-partitions", type=int, default=None)

    nightly = sub.add_parser("nightly", help="extract, snapshots and both reports of one run date")
    common(nightly)
    nightly.add_argument("--run-date", required=True)

    fill = sub.add_parser("backfill", help="the report of every run date of a period")
    common(fill)
    fill.add_argument("--kind", choices=["trailing", "daily"], required=True)
    fill.add_argument("--first", required=True)
    fill.add_argument("--last", required=True)

    one = sub.add_parser("report", help="the report over an inclusive range of days")
    common(one)
    one.add_argument("--start", required=True)
    one.add_argument("--end", required=True)

    split = sub.add_parser("carriers", help="the trailing report split by carrier account")
    common(split)
    split.add_argument("--run-date", required=True)
    return parser


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(shuffle_partitions=args.shuffle_partitions)
    history, users, accounts = readers.read_tables(spark, args.tables)
    if args.command == "nightly":
        bundle.nightly_run(history, users, accounts, args.run_date, args.out)
    elif args.command == "backfill":
        build = (backfill.trailing_report_backfill if args.kind == "trailing"
                 else backfill.daily_report_backfill)
        backfill.write_backfill(build(history, users, accounts, args.first, args.last),
                                f"{args.out.rstrip('/')}/{args.kind}")
    elif args.command == "carriers":
        carriers.write_carrier_reports(carriers.carrier_reports(history, users, accounts, args.run_date),
                                       f"{args.out.rstrip('/')}/carriers/{args.run_date}")
    else:
        report = reports.exception_report(history, users, accounts, args.start, args.end)
        csv_files.write_report_csv(report, f"{args.out.rstrip('/')}/{args.start}_{args.end}")


if __name__ == "__main__":
    main()
