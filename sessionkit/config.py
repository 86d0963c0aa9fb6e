"""Defaults shared by every job, and the few session settings the jobs rely on.

All window sizes, the watermark delay and the flagged actions are parameters of
the transforms; the values here are their defaults.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session (first level) window: tumbling, aligned to the Unix epoch.
SESSION_MINUTES = 5
# Roll-up (second level) window: tumbling, aligned to the Unix epoch.
ROLLUP_MINUTES = 30
# Allowed event-time delay behind the greatest event time seen.
WATERMARK_SECONDS = 5
# Streaming trigger interval; every trigger commits a checkpoint.
TRIGGER_INTERVAL = "10 seconds"

# Event time text as the producer writes it: UTC wall time, milliseconds, no zone.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
# Actions behind the two session flags; matched exactly (case and spaces matter).
LOGIN_ACTION = "login"
PURCHASE_ACTION = "purchase"

# Session setting for topic archives of a few large files that do not split:
# their records are spread over so many partitions before decoding. Unset, a
# scan decodes where it reads.
TOPIC_PARTITIONS = "spark.sessionkit.topicPartitions"

# The keyed session table's primary key.
SESSION_KEY = ("user_id", "device", "session_start", "session_end")


def minutes(n: int) -> str:
    """Duration text Spark's window functions accept."""
    return f"{int(n)} minutes"


def duration_label(n: int) -> str:
    """The session table's duration label for an n-minute window."""
    return f"{int(n)} MINUTE"


def use_utc(spark: SparkSession) -> SparkSession:
    """Run in UTC: session ids, hours and days are UTC wall time.

    Also lets payload objects repeat a field name, which is valid JSON; the
    last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def query_id(spark: SparkSession) -> str | None:
    """The streaming query that runs the current batch, or None outside of one.

    A query keeps its id for as long as it keeps its checkpoint.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def topic_partitions(spark: SparkSession) -> int | None:
    """Partitions that topic records are shuffled into before decoding, if the session asks for it."""
    value = spark.conf.get(TOPIC_PARTITIONS, None)
    return int(value) if value else None


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). When neither is set and Spark runs in local mode, a fresh
    folder is made and registered; on a cluster the setting is required,
    because a machine-local folder would not survive an executor loss.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    found = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        master = sc.master if sc else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        found = tempfile.mkdtemp(prefix="sessionkit-")
    if sc and not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run used."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back.

    Cuts the lineage so that a multi-pass operator reads stable intermediate
    rows, and survives executor loss without recomputing upstream stages.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
