"""Batch roll-up job: session table in, window-partitioned Parquet out.

    python -m sessionkit.plans.rollup_job --sessions PATH --output PATH
    python -m sessionkit.plans.rollup_job --jdbc-url URL --jdbc-table T --output PATH

Reads the whole session table (a JDBC table is read as parallel ranges of
``user_id``), builds the 30-minute cross-device roll-up, replaces the output
data set (one directory per ``window_start``) and prints a 20-row preview.
Any failure propagates and the process exits non-zero.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .. import config
from ..sinks.session_table import FileSessionTable
from ..sources import tables
from . import jobs


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    """Command-line options of the job."""
    p = argparse.ArgumentParser(prog="sessionkit.plans.rollup_job", description=__doc__.splitlines()[0])
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--sessions", help="session table as Parquet")
    src.add_argument("--table-root", help="folder of the Parquet session table log (merged on read)")
    src.add_argument("--jdbc-url", help="JDBC URL of the database holding the session table")
    p.add_argument("--jdbc-table", default="sessions", help="session table name in the database")
    p.add_argument("--jdbc-user", default=None)
    p.add_argument("--jdbc-password", default=None)
    p.add_argument("--jdbc-driver", default="org.postgresql.Driver", help="class name of the JDBC driver")
    p.add_argument("--jdbc-partitions", type=int, default=64, help="parallel ranges of the JDBC scan")
    p.add_argument("--output", required=True, help="roll-up data set folder, replaced whole")
    p.add_argument("--preview-rows", type=int, default=20)
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run the job; any failure raises, so the process exits non-zero."""
    args = parse_args(argv)
    spark = SparkSession.builder.appName("session-rollup").getOrCreate()
    config.use_utc(spark)
    if args.sessions:
        sessions = tables.read_session_table(spark, args.sessions)
    elif args.table_root:
        sessions = FileSessionTable(spark, args.table_root).read()
    else:
        given = {"user": args.jdbc_user, "password": args.jdbc_password, "driver": args.jdbc_driver}
        props = {k: v for k, v in given.items() if v}
        sessions = tables.read_session_table_jdbc(
            spark, args.jdbc_url, args.jdbc_table, props, num_partitions=args.jdbc_partitions
        )
    jobs.run_rollup_job(spark, sessions, args.output, args.preview_rows)
    return 0


if __name__ == "__main__":
    sys.exit(main())
