"""Late-data correction: bring session table and roll-up in line with the whole topic.

    python -m sessionkit.plans.correction_job --kafka-servers HOST:PORT --topic app_events \\
        --jdbc-url URL --jdbc-table sessions --output DATASET --journal FOLDER
    python -m sessionkit.plans.correction_job --topic-path FOLDER --table-root PATH --output DATASET --journal FOLDER

Recomputes the sessions of all records, merges those that are new or differ
into the session table and replaces only their windows in the roll-up data set.
A run that was stopped is finished by the next one with the same journal.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .. import config
from ..operators.decode import decode_messages
from ..operators.sessions import sessionize
from ..sinks.run_journal import RunJournal
from ..sources import topic
from . import corrections, stream_job


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    """Command-line options of the job."""
    p = argparse.ArgumentParser(prog="sessionkit.plans.correction_job", description=__doc__.splitlines()[0])
    stream_job.add_topic_arguments(p)
    stream_job.add_table_arguments(p)
    p.add_argument("--output", required=True, help="roll-up data set, partitioned by window start")
    p.add_argument("--journal", required=True, help="folder where runs note what they are about to replace")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run the job; any failure raises, so the process exits non-zero."""
    args = parse_args(argv)
    spark = config.use_utc(SparkSession.builder.appName("session-correction").getOrCreate())
    if args.kafka_servers:
        extras = stream_job.kafka_extras(args)
        options = topic.kafka_options(args.kafka_servers, args.topic, "earliest", args.min_partitions, extras)
        messages = topic.read_kafka(spark, options)
    else:
        messages = topic.read_messages(spark, args.topic_path)
    table = stream_job.session_table(spark, args, "correction")
    journal = RunJournal(spark, args.journal, corrections.WINDOWS)
    corrections.correct_late_data(sessionize(decode_messages(messages)), table, args.output, journal)
    return 0


if __name__ == "__main__":
    sys.exit(main())
