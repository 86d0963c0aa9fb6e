"""Consumer-group positions: regressions, lag, and where to resume reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose offset is below the commit just before them.

    Commits are ordered per (group, partition) by time, ties by offset
    ascending; identical rows count once. Each window partition holds one
    group's commits to one topic partition, which grow with wall time, not
    with topic volume.
    """
    distinct = commits.dropDuplicates()
    order = Window.partitionBy("group_id", "msg_partition").orderBy("commit_time", "committed_offset")
    return (
        distinct.withColumn("previous_offset", F.lag("committed_offset").over(order))
        .where(F.col("committed_offset") < F.col("previous_offset"))
        .select(
            "group_id", "msg_partition", "commit_time", "committed_offset", "previous_offset",
            (F.col("previous_offset") - F.col("committed_offset")).alias("reread"),
        )
    )


def current_positions(commits: DataFrame) -> DataFrame:
    """Each group's current commit per partition: latest time, ties to the greater offset."""
    latest = F.max(F.struct("commit_time", "committed_offset"))
    return (
        commits.groupBy("group_id", "msg_partition")
        .agg(latest.alias("_c"))
        .select(
            "group_id", "msg_partition",
            F.col("_c.committed_offset").alias("committed_offset"),
            F.col("_c.commit_time").alias("commit_time"),
        )
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """Next offset to be written per topic partition."""
    return messages.groupBy("msg_partition").agg((F.max("msg_offset") + 1).alias("end_offset"))


def partition_lag_report(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per group and partition: current commit, topic end, and how far the group trails."""
    return (
        current_positions(commits)
        .join(end_offsets(messages), "msg_partition", "left")
        .select(
            "group_id", "msg_partition", "committed_offset", "commit_time", "end_offset",
            (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        )
    )


def unread_records(messages: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records at or after ``group``'s current position; uncommitted partitions give none.

    The positions table has one row per topic partition, a size fixed by the
    topic's configuration, so it is broadcast to the scan.
    """
    positions = (
        current_positions(commits.where(F.col("group_id") == group))
        .select("msg_partition", F.col("committed_offset").alias("_position"))
    )
    return (
        messages.join(F.broadcast(positions), "msg_partition")
        .where(F.col("msg_offset") >= F.col("_position"))
        .drop("_position")
    )


def starting_offsets_json(topic: str, positions: DataFrame, partitions: int) -> str:
    """Kafka ``startingOffsets`` JSON for one topic from (msg_partition, committed_offset) rows.

    The source wants a start for each of the topic's ``partitions``; those
    without a commit start at their end (-1). The positions table has one row
    per topic partition, so collecting it to the driver moves a bounded handful
    of numbers, not data.
    """
    import json

    rows = positions.select("msg_partition", "committed_offset").collect()
    starts = {str(p): -1 for p in range(int(partitions))} | {str(int(r[0])): int(r[1]) for r in rows}
    return json.dumps({topic: starts})


def kafka_resume_options(servers: str, topic: str, commits: DataFrame, group: str) -> dict[str, str]:
    """Kafka batch options that read exactly the records ``group`` has not consumed.

    Only partitions the group has committed are assigned (the others would
    start at their end and yield nothing), each from its current position to
    the latest offset, so the source reads no record that the offset filter
    of ``unread_records`` would drop.
    """
    import json

    positions = current_positions(commits.where(F.col("group_id") == group)).select(
        "msg_partition", "committed_offset"
    )
    rows = positions.collect()
    parts = sorted(int(r[0]) for r in rows)
    return {
        "kafka.bootstrap.servers": servers,
        "assign": json.dumps({topic: parts}),
        "startingOffsets": json.dumps({topic: {str(int(r[0])): int(r[1]) for r in rows}}),
        "endingOffsets": "latest",
    }
