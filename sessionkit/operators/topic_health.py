"""Reports on the raw topic: repeats, schema drift, spellings, throughput, delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import payload
from ..functions.text import fold_device
from ..functions.time import delay_millis, hour_of


def _count():
    return F.count(F.lit(1))


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Non-null payload texts seen in two or more messages, byte for byte.

    One scan and one shuffle; copies are combined before the shuffle, so a text
    sent very often costs no more than any other.
    """
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            _count().alias("copies"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
        .where(F.col("copies") >= 2)
    )


def payload_extra_fields(messages: DataFrame) -> DataFrame:
    """Top-level payload field names outside the declared event schema.

    Counts the messages holding each name (a name repeated inside one object
    counts once) and the first broker time it was seen. Only payloads that
    parse as JSON objects are looked at; nested names do not count.
    """
    parsed = payload.parsed(F.col("value"))
    fields = F.when(payload.is_object(F.col("value"), parsed), F.try_variant_get(parsed, "$", "map<string,variant>"))
    names = messages.select(F.explode(F.map_keys(fields)).alias("field"), "msg_timestamp")
    return (
        names.where(~F.col("field").isin(*payload.DECLARED_FIELDS))
        .groupBy("field")
        .agg(_count().alias("messages"), F.min("msg_timestamp").alias("first_seen"))
    )


def device_name_variants(events: DataFrame) -> DataFrame:
    """Device texts that share a folded form with at least one other text.

    Events are first counted per exact device text on the JVM; only those
    distinct texts go through the folding UDF.
    """
    per_device = events.groupBy("device").agg(_count().alias("events"))
    folded = per_device.withColumn("folded", fold_device("device"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        folded.withColumn("_spellings", spellings)
        .where(F.col("_spellings") >= 2)
        .select("folded", "device", "events")
    )


def partition_throughput(messages: DataFrame) -> DataFrame:
    """Per topic partition and hour of arrival: records, nulls, UTF-8 bytes, offsets."""
    return messages.groupBy("msg_partition", hour_of("msg_timestamp").alias("hour")).agg(
        _count().alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def ingest_delay_quantiles(events_with_arrival: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of broker time minus event time, per partition and hour.

    ``events_with_arrival`` is decoded events that kept ``msg_timestamp``.
    Delays are whole milliseconds and may be negative (fast device clocks).
    """
    delay = delay_millis("msg_timestamp", "event_time")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (
        events_with_arrival.groupBy("msg_partition", hour_of("msg_timestamp").alias("hour"))
        .agg(_count().alias("events"), q.alias("q"))
        .select(
            "msg_partition",
            "hour",
            "events",
            F.col("q")[0].cast("long").alias("p50_ms"),
            F.col("q")[1].cast("long").alias("p95_ms"),
            F.col("q")[2].cast("long").alias("p99_ms"),
        )
    )
