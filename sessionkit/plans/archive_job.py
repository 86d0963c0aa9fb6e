"""Archive job: move sessions older than a day from the session table to a day-partitioned archive.

    python -m sessionkit.plans.archive_job --before 2026-03-03 --table-root PATH --archive PATH
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from .. import config
from ..sinks.archive import archive_sessions
from . import stream_job


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    """Command-line options of the job."""
    p = argparse.ArgumentParser(prog="sessionkit.plans.archive_job", description=__doc__.splitlines()[0])
    stream_job.add_table_arguments(p)
    p.add_argument("--before", required=True, type=dt.date.fromisoformat, help="UTC day; sessions before it are moved")
    p.add_argument("--archive", required=True, help="folder of the archive")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run the job; any failure raises, so the process exits non-zero."""
    args = parse_args(argv)
    spark = config.use_utc(SparkSession.builder.appName("session-archive").getOrCreate())
    archive_sessions(spark, stream_job.session_table(spark, args, "archive"), args.archive, args.before.isoformat())
    return 0


if __name__ == "__main__":
    sys.exit(main())
