"""Clean-topic job: valid events once each, keyed by user, and rejects on a dead-letter topic.

    python -m sessionkit.plans.clean_topic_job --kafka-servers HOST:PORT --topic app_events \\
        --clean-to app_events_clean --rejects-to app_events_rejected --checkpoint PATH
    python -m sessionkit.plans.clean_topic_job --topic-path FOLDER --clean-to FOLDER --rejects-to FOLDER --checkpoint PATH

Reads the topic from its first record. With ``--kafka-servers`` the outputs are
topics on the same brokers, else folders of Parquet files. Restarting on the same
checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .. import config
from ..sinks.files import write_kafka
from ..streaming import clean_topic
from . import stream_job


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    """Command-line options of the job."""
    p = argparse.ArgumentParser(prog="sessionkit.plans.clean_topic_job", description=__doc__.splitlines()[0])
    stream_job.add_topic_arguments(p)
    p.add_argument("--clean-to", required=True, help="topic or folder of the clean messages")
    p.add_argument("--rejects-to", required=True, help="topic or folder of the rejected records")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder of this query")
    p.add_argument("--trigger", default=config.TRIGGER_INTERVAL, help="processing-time trigger interval")
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    p.add_argument("--remember-seconds", type=int, default=clean_topic.REMEMBER_SECONDS,
                   help="how much later a resend is still recognised")
    return p.parse_args(argv)


def publisher(args: argparse.Namespace, target: str) -> Callable[[DataFrame, str], None]:
    """A function that publishes one batch to the topic or folder ``target``."""
    if args.kafka_servers:
        connection = {name: value for name, value in stream_job.kafka_extras(args).items() if name.startswith("kafka.")}
        return lambda messages, name: write_kafka(messages, args.kafka_servers, target, connection)
    return lambda messages, name: messages.write.mode("overwrite").parquet(f"{target}/batch={name}")


def main(argv: list[str] | None = None) -> int:
    """Run the job; any failure raises, so the process exits non-zero."""
    args = parse_args(argv)
    spark = config.use_utc(SparkSession.builder.appName("clean-topic").getOrCreate())
    query = clean_topic.start_clean_topic(
        stream_job.message_stream(spark, args, "earliest"),
        publisher(args, args.clean_to),
        publisher(args, args.rejects_to),
        args.checkpoint,
        available_now=args.available_now,
        trigger_interval=args.trigger,
        remember_seconds=args.remember_seconds,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
