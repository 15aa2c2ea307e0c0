"""Command line: ``python -m corpdesk list`` or ``python -m corpdesk run JOB --tables DIR [options]``.

Parameters are given as ``--param name=value``; values are read as JSON when they
parse (numbers, quoted text), otherwise as plain text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    from corpdesk.jobs import JOBS

    parser = argparse.ArgumentParser(prog="corpdesk")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and their parameters")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here (default: print the first rows)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    run.add_argument("--master", default=None, help="Spark master when no session is configured")
    run.add_argument("--rows", type=int, default=20)
    stream = sub.add_parser("stream", help="run one streaming job over a landing folder")
    stream.add_argument("job", choices=["sale_lines", "sales_by_site_day", "salary_means", "interview_selection"])
    stream.add_argument("--landing", required=True, help="folder where the table's Parquet files arrive")
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True, help="shared folder for progress and state")
    stream.add_argument("--tables", help="stored tables (salary_means reads employee from here)")
    stream.add_argument("--every", help="micro-batch interval such as '1 minute'; default: process what has landed")
    stream.add_argument("--files-per-batch", type=int, default=1)
    stream.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            params = [p for p in inspect.signature(JOBS[name]).parameters.values() if p.name not in ("spark", "root")]
            shown = ", ".join(f"{p.name}={p.default!r}" for p in params)
            print(f"{name}({shown})")
        return 0

    from pyspark.sql import SparkSession

    if args.command == "stream":
        return _stream(args)

    builder = SparkSession.builder.appName(f"corpdesk {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    df = JOBS[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.out:
        writer = df.write.mode("overwrite")
        {"parquet": writer.parquet, "csv": lambda p: writer.option("header", True).csv(p), "json": writer.json}[args.format](args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


def _stream(args) -> int:
    from pyspark.sql import SparkSession

    from corpdesk.sources.tables import Database
    from corpdesk.streaming import jobs

    builder = SparkSession.builder.appName(f"corpdesk stream {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    common = dict(files_per_batch=args.files_per_batch, every=args.every)
    if args.job == "sale_lines":
        query = jobs.ingest_sale_lines(spark, args.landing, args.output, args.checkpoint, **common)
    elif args.job == "sales_by_site_day":
        query = jobs.sales_by_site_day(spark, args.landing, args.output, args.checkpoint, **common)
    elif args.job == "salary_means":
        if not args.tables:
            raise SystemExit("salary_means needs --tables for the employee table")
        employee = Database(spark, args.tables).table("employee")
        query = jobs.salary_means(spark, args.landing, employee, args.output, args.checkpoint, **common)
    else:
        query = jobs.interview_selection(spark, args.landing, args.output, args.checkpoint, **common)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
