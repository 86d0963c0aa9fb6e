"""Which events an event-time watermark would drop, taking records in arrival order.

An event's watermark is the greatest event time among valid events strictly
before it in arrival order (broker time, then partition, then offset), minus
the allowed delay. The event is late when its window end is at or before it.

That is a running maximum over the whole topic, computed as a two-pass
parallel prefix scan so that no task ever holds more than one range of the
topic:

1. Range-partition the events by arrival order and sort each range. One
   Arrow-batched pass per range computes the maximum of the rows before each
   row inside the range.
2. The maxima of whole ranges (one row per range, bounded by the partition
   count) get an exclusive prefix maximum and are broadcast back. The
   watermark is the greater of the two parts.

The intermediate rows are written to the work folder between the passes, so
both passes see the same ranges and a lost executor recomputes nothing
upstream.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config

# The range scan runs in Python workers; ship its code with the task so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Times travel as microseconds: pandas holds only the years 1677 to 2262.
ARRIVAL_ORDER = ("_at", "msg_partition", "msg_offset")
_NONE = np.iinfo(np.int64).min

_SCAN_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("_at", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("device", T.StringType()),
        T.StructField("_et", T.LongType()),
        T.StructField("_range", T.IntegerType()),
        T.StructField("_before_in_range", T.LongType()),
    ]
)


def _scan_range(batches):
    """Running maximum of the rows before each row, within one sorted range."""
    from pyspark import TaskContext

    range_id = TaskContext.get().partitionId()
    running = _NONE
    for pdf in batches:
        if pdf.empty:
            continue
        et = pdf["_et"].to_numpy(dtype=np.int64)
        inclusive = np.maximum.accumulate(np.maximum(et, running))
        before = np.empty_like(inclusive)
        before[0] = running
        before[1:] = inclusive[:-1]
        running = int(inclusive[-1])
        out = pdf.assign(_range=np.int32(range_id), _before_in_range=before)
        yield out


def annotate_lateness(
    events_with_arrival: DataFrame,
    delay_seconds: int = config.WATERMARK_SECONDS,
    minutes: int = config.SESSION_MINUTES,
    ranges: int | None = None,
) -> DataFrame:
    """Decoded events (with ``msg_timestamp``) plus ``watermark``, ``window_end`` and ``late``.

    ``watermark`` is null for the first event in arrival order. ``ranges``
    fixes the number of arrival ranges; by default the shuffle partition
    setting and adaptive execution size them.
    """
    base = events_with_arrival.select(
        "msg_partition", "msg_offset", F.unix_micros("msg_timestamp").alias("_at"), "user_id", "device",
        F.unix_micros("event_time").alias("_et"),
    )
    # Without a given count, adaptive execution sizes the ranges by bytes and
    # merges only neighbouring ones, which keeps them in arrival order.
    ranged = base.repartitionByRange(ranges, *ARRIVAL_ORDER) if ranges else base.repartitionByRange(*ARRIVAL_ORDER)
    ordered = ranged.sortWithinPartitions(*ARRIVAL_ORDER)
    scanned = config.materialize(ordered.mapInPandas(_scan_range, _SCAN_SCHEMA), "lateness-scan")

    range_max = scanned.groupBy("_range").agg(F.max("_et").alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = range_max.select("_range", F.max("_range_max").over(earlier).alias("_before_range"))

    in_range = F.when(F.col("_before_in_range") != F.lit(_NONE), F.col("_before_in_range"))
    prior_max = F.greatest(F.col("_before_range"), in_range)
    size = int(minutes) * 60 * 1_000_000
    window_end = (F.floor(F.col("_et") / size) + 1) * size
    watermark = prior_max - int(delay_seconds) * 1_000_000
    return (
        scanned.join(F.broadcast(prefix), "_range", "left")
        .select(
            "msg_partition", "msg_offset", "user_id", "device",
            F.timestamp_micros("_et").alias("event_time"),
            F.timestamp_micros("_at").alias("msg_timestamp"),
            F.timestamp_micros(watermark).alias("watermark"),
            F.timestamp_micros(window_end).alias("window_end"),
            (watermark.isNotNull() & (window_end <= watermark)).alias("late"),
        )
    )


def late_arrival_report(events_with_arrival: DataFrame, **kwargs) -> DataFrame:
    """One row per event the watermark would treat as too late."""
    return (
        annotate_lateness(events_with_arrival, **kwargs)
        .where(F.col("late"))
        .select(
            "msg_partition", "msg_offset", "user_id", "device", "event_time",
            "msg_timestamp", "watermark", "window_end",
        )
    )


def late_share_per_window(events_with_arrival: DataFrame, minutes: int = config.SESSION_MINUTES, **kwargs) -> DataFrame:
    """Per window: valid events and those of them that arrived after it closed."""
    annotated = annotate_lateness(events_with_arrival, minutes=minutes, **kwargs)
    start = F.timestamp_micros(F.unix_micros("window_end") - int(minutes) * 60 * 1_000_000)
    return annotated.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("late")).alias("late_events")
    )


def dropped_by_stream(
    events_with_arrival: DataFrame,
    emitted_sessions: DataFrame,
    watermark,
    minutes: int = config.SESSION_MINUTES,
) -> DataFrame:
    """Events a running session stream dropped as late, found from what it emitted.

    ``emitted_sessions`` is everything the stream wrote and ``watermark`` its
    final event-time watermark. For every session whose window had closed
    (window end at or before the watermark), the stream dropped its topic
    events minus its emitted ``total_actions``. The watermark only moves
    forward, so a session's dropped events are its last arrivals; they are
    named in arrival order, ranking only the sessions that lost events.
    ``window_dropped`` is the number of dropped events in the whole window,
    from a group-by joined back, so no window is gathered into one task.
    """
    size = config.minutes(minutes)
    key = ["user_id", "device", "window_start"]
    events = events_with_arrival.withColumn("_w", F.window("event_time", size)).select(
        "msg_partition", "msg_offset", "msg_timestamp", "user_id", "device", "event_time",
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
    )
    # Read three times below, so the payloads behind the events are decoded once, here.
    closed = config.materialize(events.where(F.col("window_end") <= F.lit(watermark).cast("timestamp")), "closed-events")
    counted = emitted_sessions.select(
        "user_id", "device", F.col("session_start").alias("window_start"), F.col("total_actions").alias("_emitted")
    )
    losses = (
        closed.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_events"))
        .join(counted, key, "left")
        .select(*key, (F.col("_events") - F.coalesce(F.col("_emitted"), F.lit(0))).alias("_dropped"))
        .where(F.col("_dropped") > 0)
    )
    latest_first = Window.partitionBy(*key).orderBy(
        F.col("msg_timestamp").desc(), F.col("msg_partition").desc(), F.col("msg_offset").desc()
    )
    dropped = (
        closed.join(losses, key)
        .withColumn("_rank", F.row_number().over(latest_first))
        .where(F.col("_rank") <= F.col("_dropped"))
    )
    per_window = losses.groupBy("window_start").agg(F.sum("_dropped").alias("window_dropped"))
    return dropped.join(per_window, "window_start").select(
        "msg_partition", "msg_offset", "user_id", "device", "window_start", "event_time", "msg_timestamp",
        "window_dropped",
    )
