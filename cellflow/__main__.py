"""Command line for the batch jobs, for use with ``spark-submit`` or ``python -m cellflow``.

    generate  write one day of synthetic pings and payments drawn from the reference lists
    process   build the four hourly tables from pings, payments and the register dictionary
    daily     check the reference lists, generate one day, then build the hourly tables
    backfill  generate and process every date in a range, one date partition each

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and the
shared ``spark.checkpoint.dir`` are whatever ``spark-submit`` or the cluster defaults set.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from cellflow.operators import synth
from cellflow.plans import jobs


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cellflow", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    g = sub.add_parser("generate", help="write one day of synthetic pings and payments")
    g.add_argument("--ref-root", required=True, help="folder holding msisdns, towers and registers")
    g.add_argument("--pings-out", required=True)
    g.add_argument("--cashless-out", required=True)
    g.add_argument("--first", type=int, default=0, help="number of the first event of each kind")
    g.add_argument("--date", type=_date, default=synth.DEFAULT_DATE)
    g.add_argument("--n-pings", type=int, default=500_000)
    g.add_argument("--n-cashless", type=int, default=100_000)

    pr = sub.add_parser("process", help="build the four hourly tables")
    pr.add_argument("--pings", required=True)
    pr.add_argument("--cashless", required=True)
    pr.add_argument("--registers", required=True)
    pr.add_argument("--out", required=True)
    pr.add_argument("--date", type=_date, default=None,
                    help="rebuild only this date's partitions, keeping every other date")

    d = sub.add_parser("daily", help="reference check, one generated day, hourly tables")
    d.add_argument("--ref-root", required=True)
    d.add_argument("--out-root", required=True)
    d.add_argument("--date", type=_date, default=synth.DEFAULT_DATE)
    d.add_argument("--n-pings", type=int, default=200_000)
    d.add_argument("--n-cashless", type=int, default=50_000)

    b = sub.add_parser("backfill", help="generate and process a range of dates")
    b.add_argument("--ref-root", required=True)
    b.add_argument("--out-root", required=True)
    b.add_argument("--first", type=_date, required=True)
    b.add_argument("--last", type=_date, required=True)
    b.add_argument("--n-pings", type=int, default=200_000)
    b.add_argument("--n-cashless", type=int, default=50_000)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"cellflow-{args.command}").getOrCreate()
    if args.command == "generate":
        ref = [spark.read.parquet(f"{args.ref_root}/{n}") for n in ("msisdns", "towers", "registers")]
        report = jobs.generate_mock_events(spark, *ref, args.pings_out, args.cashless_out, args.date,
                                           args.n_pings, args.n_cashless, first=args.first)
    elif args.command == "process":
        registers = spark.read.parquet(args.registers)
        if args.date is None:
            report = jobs.hourly_aggregates_job(spark, args.pings, args.cashless, registers, args.out)
        else:
            report = jobs.date_partitioned_processing(
                spark, spark.read.parquet(args.pings), spark.read.parquet(args.cashless), registers,
                args.out, args.date)
    elif args.command == "daily":
        report = jobs.daily_mock_etl(spark, args.ref_root, args.out_root, args.date,
                                     args.n_pings, args.n_cashless, show=True)
    else:
        ref = [spark.read.parquet(f"{args.ref_root}/{n}") for n in ("msisdns", "towers", "registers")]
        report = jobs.multi_day_backfill(spark, *ref, args.out_root, args.first, args.last,
                                         args.n_pings, args.n_cashless)
    report.show(truncate=False)


if __name__ == "__main__":
    main()
