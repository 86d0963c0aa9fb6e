"""Run one job of ``sessionkit.plans.jobs`` from the command line.

    python -m sessionkit.plans.run session_kpis /data/tables --output /out/session_kpis
    python -m sessionkit.plans.run top_users_per_day /data/tables --show 20
    python -m sessionkit.plans.run --list

The job reads the tables folder and its result is written as Parquet (or
CSV with ``--format csv``) to ``--output``, or printed with ``--show``. Any
failure propagates, so the process exits non-zero.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ..sinks.files import write_csv
from . import jobs


def runnable_jobs() -> dict:
    """Jobs that take only (spark, tables_dir)."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        required = [p for p in params if p.default is inspect.Parameter.empty]
        if [p.name for p in required] == ["spark", "d"]:
            found[name] = fn
    return found


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    """Command-line options of the runner."""
    p = argparse.ArgumentParser(prog="sessionkit.plans.run", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?", help="job name")
    p.add_argument("tables", nargs="?", help="folder holding the tables")
    p.add_argument("--output", help="folder to write the result to")
    p.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    p.add_argument("--show", type=int, default=0, help="print this many rows, untruncated")
    p.add_argument("--list", action="store_true", help="list the jobs")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run the job; exit non-zero on any failure."""
    args = parse_args(argv)
    known = runnable_jobs()
    if args.list:
        for name in sorted(known):
            print(name)
        return 0
    if args.job not in known or not args.tables:
        raise SystemExit(f"usage: job name from --list and a tables folder (got {args.job!r})")
    spark = SparkSession.builder.appName(f"sessionkit-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables)
    if args.output and args.format == "csv":
        write_csv(result, args.output)
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
