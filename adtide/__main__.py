"""Run one job over a landed folder and write its result as Parquet.

Usage::

    python -m adtide <job> <landed folder> <output folder> [--master local[8]]
        [--as-of 2026-11-01] [--database reports --location /data/warehouse]
    python -m adtide --list

The job names are the ``*_job`` functions of :mod:`adtide.plans`, without
the ``_job`` suffix (for example ``ad_group_daily`` or ``mail_reports_load``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from adtide.plans import ads, delivery, dv, mail, reconcile, social, spend, warehouse

MODULES = (delivery, ads, social, mail, dv, reconcile, spend, warehouse)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adtide", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder of landed <table>.parquet files")
    parser.add_argument("out", nargs="?", help="folder to write the result to")
    parser.add_argument("--master", default=None)
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="run day (yyyy-mm-dd)")
    parser.add_argument("--database", help="catalog database that keeps the loaded tables")
    parser.add_argument("--location", help="folder of that database's files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not (args.root and args.out):
        parser.error(f"unknown job {args.job!r} or missing folders; use --list")
    from adtide.session import build_session
    spark = build_session(f"adtide-{args.job}", master=args.master)
    for setting in ("database", "location"):
        if getattr(args, setting):
            spark.conf.set(f"spark.adtide.{setting}", getattr(args, setting))
    job, options = available[args.job], {}
    if args.as_of:
        if "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} does not depend on a run day")
        options["as_of"] = args.as_of
    job(spark, args.root, **options).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
