"""Reading the event topic as a batch or a stream.

Two physical forms carry the same records: a Kafka topic, and a folder of
Parquet files holding topic records (``msg_partition``, ``msg_offset``,
``msg_timestamp``, ``msg_key``, ``value``), as a topic archive or a test copy.
Both readers return the message schema, so every transform downstream is the
same.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import MESSAGES

MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]


def _split(path: str) -> tuple[str, str | None]:
    """A file path becomes (folder, file-name filter); a folder is read whole."""
    if path.endswith(".parquet") and not os.path.isdir(path):
        return os.path.dirname(path) or ".", os.path.basename(path)
    return path, None


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """Hash-partition records on their position, or leave them where they are read if None.

    Decoding JSON is CPU-bound and a scan gives one task per file split, so an
    archive of a few files that do not split would decode on a few cores. Any
    other archive needs no shuffle here.
    """
    return df.repartition(int(partitions), "msg_partition", "msg_offset") if partitions else df


def read_messages(spark: SparkSession, path: str, spread_to: int | None = None) -> DataFrame:
    """Topic records from Parquet, as a batch; see ``spread`` for ``spread_to``."""
    return spread(spark.read.parquet(path).select(*MESSAGE_COLUMNS), spread_to)


def read_message_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """Topic records from Parquet files, as a stream that picks up new files.

    A path naming one ``.parquet`` file streams its folder filtered to that
    name, since a file source watches folders. ``spread_to`` applies to each
    micro-batch; see ``spread``.
    """
    folder, name = _split(path)
    reader = spark.readStream.schema(MESSAGES)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return spread(reader.parquet(folder).select(*MESSAGE_COLUMNS), spread_to)


def kafka_options(
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source; the default start skips the backlog.

    ``starting_offsets`` may be ``earliest``, ``latest`` or per-partition JSON
    (see ``offsets.starting_offsets_json``). A restarted query ignores it and
    resumes from its checkpoint. ``min_partitions`` splits topic partitions
    into more tasks, so a topic with few partitions still decodes on every
    core without a shuffle. ``extra`` holds any other option of the source, such
    as ``kafka.security.protocol`` or ``kafka.group.id``.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    opts.update(extra or {})
    return opts


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Topic records from Kafka, as a stream in the message schema."""
    return _kafka_records(spark.readStream.format("kafka").options(**options).load())


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Topic records from Kafka, as a batch between the given offsets."""
    return _kafka_records(spark.read.format("kafka").options(**options).load())
