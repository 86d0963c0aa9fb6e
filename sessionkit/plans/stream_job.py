"""Streaming session job: topic records in, closed sessions upserted into the session table.

    python -m sessionkit.plans.stream_job --kafka-servers HOST:PORT --topic app_events \\
        --table-root PATH --checkpoint PATH [--starting-offsets latest]
    python -m sessionkit.plans.stream_job --topic-path FOLDER --table-root PATH --checkpoint PATH

Decodes records with the declared event schema (unreadable records are
skipped), puts a 5-second watermark on event time, aggregates 5-minute
sessions per user and device in append mode, and upserts each closed window
on its four-column key. Triggers every 10 seconds by default, each trigger
committing a checkpoint; restarting on the same checkpoint resumes where the
last run stopped, and a replayed batch leaves the table unchanged. A new
query starts at the latest offsets, at given offsets, or (with
``--resume-commits``) where a consumer group's commits left off.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import offsets
from ..sinks.session_table import (
    FileSessionTable,
    JdbcSessionTable,
    driver_statement_runner,
    finished_writes_ddl,
    session_table_ddl,
)
from ..sources import tables, topic
from ..streaming import sessions as streams


def add_topic_arguments(p: argparse.ArgumentParser) -> None:
    """Options that say where topic records come from."""
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka-servers", help="Kafka bootstrap servers")
    src.add_argument("--topic-path", help="folder (or file) of Parquet topic records")
    p.add_argument("--topic", default="app_events", help="Kafka topic")
    p.add_argument("--min-partitions", type=int, default=None, help="Kafka minPartitions")
    p.add_argument("--kafka-option", action="append", default=[], type=_option, metavar="NAME=VALUE",
                   help="any other option of the Kafka source, e.g. kafka.group.id=sessions; may be repeated")


def _option(text: str) -> str:
    if "=" not in text:
        raise argparse.ArgumentTypeError("takes NAME=VALUE")
    return text


def kafka_extras(args: argparse.Namespace) -> dict[str, str]:
    """The further Kafka options by name."""
    return dict(option.split("=", 1) for option in args.kafka_option)


def add_table_arguments(p: argparse.ArgumentParser) -> None:
    """Options that say where the session table is."""
    dst = p.add_mutually_exclusive_group(required=True)
    dst.add_argument("--table-root", help="folder of the Parquet session table")
    dst.add_argument("--jdbc-url", help="JDBC URL of the database holding the session table")
    p.add_argument("--table-base", default=None, help="session table before the first run")
    p.add_argument("--jdbc-table", default="sessions")
    p.add_argument("--jdbc-user", default=None)
    p.add_argument("--jdbc-password", default=None)
    p.add_argument("--jdbc-driver", default="org.postgresql.Driver", help="class name of the JDBC driver")


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    """Command-line options of the job."""
    p = argparse.ArgumentParser(prog="sessionkit.plans.stream_job", description=__doc__.splitlines()[0])
    add_topic_arguments(p)
    add_table_arguments(p)
    p.add_argument("--starting-offsets", default="latest", help="earliest, latest or per-partition JSON")
    p.add_argument("--resume-commits", default=None,
                   help="Parquet offset commits; a new query starts at --resume-group's committed positions")
    p.add_argument("--topic-partitions", type=int, default=None,
                   help="partitions of the topic; --resume-commits needs it")
    p.add_argument("--resume-group", default="sessionizer", help="consumer group to resume")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder of this query")
    p.add_argument("--trigger", default=config.TRIGGER_INTERVAL, help="processing-time trigger interval")
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    p.add_argument("--watermark-seconds", type=int, default=config.WATERMARK_SECONDS)
    p.add_argument("--session-minutes", type=int, default=config.SESSION_MINUTES)
    p.add_argument("--state-partitions", type=int, default=None,
                   help="state partitions of a new query (default: the session's shuffle partitions)")
    args = p.parse_args(argv)
    if args.resume_commits and not args.topic_partitions:
        p.error("--resume-commits needs --topic-partitions")
    return args


def message_stream(spark: SparkSession, args: argparse.Namespace, starting: str) -> DataFrame:
    """The records that the topic options name, as a stream."""
    if args.kafka_servers:
        options = topic.kafka_options(args.kafka_servers, args.topic, starting, args.min_partitions, kafka_extras(args))
        return topic.read_kafka_stream(spark, options)
    return topic.read_message_stream(spark, args.topic_path)


def session_table(spark: SparkSession, args: argparse.Namespace, purpose: str) -> FileSessionTable | JdbcSessionTable:
    """The session table that the table options name; ``purpose`` keeps staging tables of different jobs apart."""
    if not args.jdbc_url:
        return FileSessionTable(spark, args.table_root, base=args.table_base)
    given = {"user": args.jdbc_user, "password": args.jdbc_password, "driver": args.jdbc_driver}
    props = {name: value for name, value in given.items() if value}
    runner = driver_statement_runner(spark, args.jdbc_url, props)
    writes = f"{args.jdbc_table}_writes"
    runner(session_table_ddl(args.jdbc_table))
    runner(finished_writes_ddl(writes))
    staging = f"{args.jdbc_table}_staging_{purpose}"
    return JdbcSessionTable(args.jdbc_url, args.jdbc_table, props, runner, staging=staging, writes=writes)


def starting_offsets(spark: SparkSession, args: argparse.Namespace) -> str:
    """Where a new query starts: the given offsets, or a group's committed positions."""
    if not args.resume_commits:
        return args.starting_offsets
    commits = tables.read_offset_commits(spark, args.resume_commits)
    group = offsets.current_positions(commits.where(F.col("group_id") == args.resume_group))
    return offsets.starting_offsets_json(args.topic, group, args.topic_partitions)


def main(argv: list[str] | None = None) -> int:
    """Run the job; any failure raises, so the process exits non-zero."""
    args = parse_args(argv)
    spark = SparkSession.builder.appName("session-stream").getOrCreate()
    config.use_utc(spark)
    starting = starting_offsets(spark, args) if args.kafka_servers else ""
    messages = message_stream(spark, args, starting)
    table = session_table(spark, args, "stream")
    sessions = streams.session_stream(messages, args.watermark_seconds, args.session_minutes)
    query = streams.start_upsert(
        sessions, table.upsert, args.checkpoint, available_now=args.available_now, trigger_interval=args.trigger,
        state_partitions=args.state_partitions,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
