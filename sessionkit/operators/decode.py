"""Turn topic records into typed events, and set aside the records that fail.

``classify_messages`` is one narrow projection: every record gets either the
decoded event fields or a reason. Valid events and the quarantine are both
filters of it, so together they hold every record exactly once. No shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import payload
from ..schemas import EVENT_COLUMNS, QUARANTINE_COLUMNS


def classify_messages(messages: DataFrame) -> DataFrame:
    """Each record with its decoded fields and ``reason`` (null when valid).

    Valid: the value is a JSON object whose ``user_id`` is a JSON integer or a
    string of ASCII digits within signed 32 bits, whose ``device`` is a string,
    and whose ``event_time_raw`` is exactly ``yyyy-MM-ddTHH:mm:ss.SSS`` naming a
    real UTC time. ``action`` is kept when it is a string, else null. Strings
    keep their exact characters; nothing is trimmed or case-folded.
    """
    value = F.col("value")
    v = F.col("_v")
    staged = messages.select(
        "msg_partition", "msg_offset", "msg_timestamp", "value",
        payload.parsed(value).alias("_v"),
    )
    typed = staged.select(
        "msg_partition", "msg_offset", "msg_timestamp", "value",
        payload.is_object(value, v).alias("_obj"),
        payload.user_id(v).alias("user_id"),
        payload.string_or_null(v, "action").alias("action"),
        payload.string_or_null(v, "event_time_raw").alias("event_time_raw"),
        payload.string_or_null(v, "device").alias("device"),
    ).withColumn("event_time", payload.event_time(F.col("event_time_raw")))
    return typed.withColumn(
        "reason",
        payload.reason(F.col("_obj"), F.col("user_id"), F.col("device"), F.col("event_time")),
    ).drop("_obj")


def rows_where(df: DataFrame, condition, columns: list[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, as ``columns``.

    A plain filter on decoded fields would be pushed below the projection
    that parses the payload, and the optimizer would then inline the parse
    into the filter once per field reference. Emitting the kept rows from a
    generator keeps the filter above the parse, so each payload is parsed
    once per row.
    """
    kept = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(kept))


def valid_events(classified: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The valid records of ``classify_messages`` as events."""
    return rows_where(classified, F.col("reason").isNull(), columns or list(EVENT_COLUMNS))


def decode_messages(messages: DataFrame, *, keep_arrival: bool = False) -> DataFrame:
    """Typed events, one per valid record; repeated payloads give repeated rows.

    With ``keep_arrival`` the broker time ``msg_timestamp`` is kept as well,
    for jobs that look at arrival order or ingest delay.
    """
    cols = list(EVENT_COLUMNS) + (["msg_timestamp"] if keep_arrival else [])
    return valid_events(classify_messages(messages), cols)


def rejected_messages(classified: DataFrame) -> DataFrame:
    """The rejected records of ``classify_messages``, value unchanged, with their reason."""
    return rows_where(classified, F.col("reason").isNotNull(), list(QUARANTINE_COLUMNS))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Every record that is not a valid event, value unchanged, with its reason."""
    return rejected_messages(classify_messages(messages))


def reject_reason_counts(messages: DataFrame) -> DataFrame:
    """Rejected records per topic partition and reason."""
    return (
        quarantine_messages(messages)
        .groupBy("msg_partition", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
