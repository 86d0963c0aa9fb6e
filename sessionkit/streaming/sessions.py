"""Structured Streaming jobs over the event topic.

Every stream decodes records with the batch decoder, puts a watermark of a
few seconds on ``event_time`` and runs the batch transforms unchanged. In
append mode each window is emitted once, after the watermark passes its end,
and its state is then evicted, so state holds only the open windows. The
checkpoint folder records offsets and state every trigger; restarting a
query on the same folder resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import config
from ..operators.activity import action_counts_per_window
from ..operators.decode import classify_messages, decode_messages, rejected_messages, valid_events
from ..operators.sessions import sessionize

#: Open windows are kept on disk, and an executor holds a bounded part of them in memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def watermarked_events(messages: DataFrame, delay_seconds: int = config.WATERMARK_SECONDS) -> DataFrame:
    """Decoded events of a message stream with an event-time watermark."""
    return decode_messages(messages).withWatermark("event_time", f"{int(delay_seconds)} seconds")


def session_stream(
    messages: DataFrame,
    delay_seconds: int = config.WATERMARK_SECONDS,
    minutes: int = config.SESSION_MINUTES,
) -> DataFrame:
    """Session KPIs of a message stream; in append mode each closed window once."""
    return sessionize(watermarked_events(messages, delay_seconds), minutes)


def action_count_stream(
    messages: DataFrame,
    delay_seconds: int = config.WATERMARK_SECONDS,
    minutes: int = config.SESSION_MINUTES,
) -> DataFrame:
    """Events per action and window of a message stream."""
    return action_counts_per_window(watermarked_events(messages, delay_seconds), minutes)


def active_user_stream(
    messages: DataFrame,
    delay_seconds: int = config.WATERMARK_SECONDS,
    minutes: int = config.SESSION_MINUTES,
) -> DataFrame:
    """Distinct users and events per window of a message stream.

    Streams have no distinct aggregate, so this chains two windowed
    aggregations: events per (window, user), then per window. The second
    window is keyed on ``window_time`` of the first, which carries the
    watermark through.
    """
    size = config.minutes(minutes)
    per_user = (
        watermarked_events(messages, delay_seconds)
        .groupBy(F.window("event_time", size).alias("w"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_user.groupBy(F.window(F.window_time("w"), size).alias("w2"))
        .agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("events"))
        .select(F.col("w2.start").alias("window_start"), "users", "events")
    )


def user_rollup_stream(
    messages: DataFrame,
    delay_seconds: int = config.WATERMARK_SECONDS,
    session_minutes: int = config.SESSION_MINUTES,
    rollup_minutes: int = config.ROLLUP_MINUTES,
    flag_rule: str = "any",
) -> DataFrame:
    """The cross-device user roll-up of a message stream, one row per closed window.

    Three chained windowed aggregations: sessions per (user, device, session
    window); per (user, roll-up window, device); per (user, roll-up window).
    Each level groups on a window of the previous level's ``window_time``,
    which keeps the watermark on the grouping key, so every level runs in
    append mode and holds only open windows in state. A session lies inside
    one roll-up window, so this equals the batch roll-up of the sessions.
    """
    from ..operators.rollup import rollup_aggregates, rollup_output

    events = watermarked_events(messages, delay_seconds)
    action = F.col("action")
    sessions = events.groupBy(
        "user_id", "device", F.window("event_time", config.minutes(session_minutes)).alias("w")
    ).agg(
        F.bool_or(F.coalesce(action == config.LOGIN_ACTION, F.lit(False))).alias("did_login"),
        F.bool_or(F.coalesce(action == config.PURCHASE_ACTION, F.lit(False))).alias("did_purchase"),
        F.count(F.lit(1)).alias("total_actions"),
    )
    size = config.minutes(rollup_minutes)
    per_device = sessions.groupBy("user_id", F.window(F.window_time("w"), size).alias("w"), "device").agg(
        F.sum("total_actions").alias("actions"),
        F.count_if(F.col("did_purchase")).alias("purchase_sessions"),
        F.count_if(F.col("did_login")).alias("login_sessions"),
    )
    per_user = per_device.groupBy("user_id", F.window(F.window_time("w"), size).alias("w")).agg(
        *rollup_aggregates()
    )
    windowed = per_user.withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end"))
    return rollup_output(windowed, flag_rule)


def _start(writer, spark, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer``; a new query takes ``state_partitions`` as its state partitioning.

    A streaming query copies the session's settings when it starts and its
    checkpoint then fixes the shuffle partition count and the store of its state
    for good, so the settings are changed only around the start and restored
    after. A state store that the session names itself is kept.
    """
    settings = {key: value for key, value in STATE_STORE.items() if spark.conf.get(key, None) is None}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _writer(df: DataFrame, checkpoint: str, available_now: bool, trigger_interval: str):
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger_interval)


def start_to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    trigger_interval: str = config.TRIGGER_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink commits each batch once."""
    writer = _writer(df, checkpoint, available_now, trigger_interval).format("parquet").option("path", path)
    return _start(writer, df.sparkSession, state_partitions)


def start_upsert(
    sessions: DataFrame,
    upsert: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = False,
    trigger_interval: str = config.TRIGGER_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Hand every batch of closed sessions to ``upsert(rows, batch_id)``."""
    writer = _writer(sessions, checkpoint, available_now, trigger_interval).foreachBatch(upsert)
    return _start(writer, sessions.sparkSession, state_partitions)


def records_to_land(messages: DataFrame) -> DataFrame:
    """``classify_messages`` with the payload of rejected records only; an event no longer needs its own."""
    rejected = F.col("reason").isNotNull()
    return classify_messages(messages).withColumn("value", F.when(rejected, F.col("value")))


def ingest_batch_writer(events_path: str, quarantine_path: str, writer: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function landing valid events and rejected records.

    Each batch is decoded once and written to folders named by the query and
    its batch id, replacing any earlier attempt of the same batch, so a replay
    after a failure leaves exactly one copy of every record. A query on a new
    checkpoint is another writer and leaves what is there alone. ``writer``
    names the query when a batch is replayed outside of it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = records_to_land(batch).persist()
        try:
            name = f"writer={writer or config.query_id(batch.sparkSession) or 'direct'}/batch={batch_id:012d}"
            valid_events(classified).write.mode(
                "overwrite"
            ).parquet(f"{events_path}/{name}")
            rejected_messages(classified).write.mode(
                "overwrite"
            ).parquet(f"{quarantine_path}/{name}")
        finally:
            classified.unpersist()

    return write


def start_ingest(
    messages: DataFrame,
    events_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    trigger_interval: str = config.TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Land a message stream as an events folder and a quarantine folder."""
    return (
        _writer(messages, checkpoint, available_now, trigger_interval)
        .foreachBatch(ingest_batch_writer(events_path, quarantine_path))
        .start()
    )
