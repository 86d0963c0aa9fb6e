"""Bringing stored sessions in line: late events, device spellings, rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import payload
from ..functions.text import fold_device
from ..functions.time import bucket_start
from ..schemas import SESSION_COLUMNS

#: An event time that only its writing keeps from being accepted: a space for the
#: T, any number of fraction digits up to nine or none, a Z or none.
_REPAIRABLE_TIME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?Z?\z"


def changed_sessions(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """The computed sessions that the table lacks or holds with other values.

    One shuffle join on the session key; a stored null differs from any value.
    """
    key = list(config.SESSION_KEY)
    values = [c for c in SESSION_COLUMNS if c not in key]
    old = stored.select(*key, F.struct(*values).alias("old"))
    return (
        computed.select(*key, F.struct(*values).alias("new"))
        .join(old, key, "left")
        .where(~F.col("new").eqNullSafe(F.col("old")))
        .select(*key, "new.*")
        .select(*SESSION_COLUMNS)
    )


def rollup_windows(sessions: DataFrame, minutes: int = config.ROLLUP_MINUTES) -> DataFrame:
    """The roll-up windows (window_start) that these sessions belong to, each once."""
    return sessions.select(bucket_start("session_start", minutes * 60).alias("window_start")).distinct()


def sessions_in_windows(sessions: DataFrame, windows: DataFrame, minutes: int = config.ROLLUP_MINUTES) -> DataFrame:
    """The sessions of the given roll-up windows.

    The windows' time span is a plain filter as well, so that the scan can skip
    what lies outside; it costs one row sent to Spark's driver.
    """
    span = windows.agg(F.min("window_start").alias("first"), F.max("window_start").alias("last")).first()
    if span["first"] is None:
        return sessions.limit(0)
    start = F.col("session_start")
    near = sessions.where((start >= F.lit(span["first"])) & (start < F.lit(span["last"]) + F.make_dt_interval(mins=F.lit(minutes))))
    return near.withColumn("window_start", bucket_start(start, minutes * 60)).join(windows, "window_start", "left_semi").drop(
        "window_start"
    )


def device_spellings(sessions: DataFrame) -> DataFrame:
    """Device texts to replace, each with the text to use instead.

    Texts with the same folded form name one device. Its text is the one that
    most sessions hold, of several the least in byte order.
    """
    counted = sessions.groupBy("device").agg(F.count(F.lit(1)).alias("sessions"))
    best = Window.partitionBy("folded").orderBy(F.desc("sessions"), "device")
    return (
        counted.withColumn("folded", fold_device("device"))
        .withColumn("common", F.first("device").over(best))
        .where("device != common")
        .select("device", "common")
    )


def unified_sessions(sessions: DataFrame, spellings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What unifying the devices writes: sessions under their device's common text, and the old ones to delete.

    Sessions that then have the same key become one: a flag is true if any is,
    else false if any is; actions add up; of the ids and labels the least stays.
    Sessions of which no part is respelled are in neither result.
    """
    key = list(config.SESSION_KEY)
    renamed = sessions.join(spellings, "device", "left")
    merged = (
        renamed.withColumn("old_device", F.when(F.col("common").isNotNull(), F.col("device")))
        .withColumn("device", F.coalesce("common", "device"))
        .groupBy(*key)
        .agg(
            F.min("session_id").alias("session_id"),
            F.min("session_duration").alias("session_duration"),
            F.max("did_login").alias("did_login"),
            F.max("did_purchase").alias("did_purchase"),
            F.sum("total_actions").alias("total_actions"),
            F.count("old_device").alias("respelled"),
        )
        .where("respelled > 0")
        .select(*SESSION_COLUMNS)
    )
    return merged, renamed.where(F.col("common").isNotNull()).select(*key)


def repaired_events(classified: DataFrame) -> DataFrame:
    """Rejected records whose only fault is how their event time is written, as events.

    Takes ``classify_messages``. The time is read as UTC and cut to whole
    milliseconds; one that names no real time stays rejected.
    """
    raw = F.col("event_time_raw")

    def part(n: int) -> Column:
        return F.regexp_extract(raw, _REPAIRABLE_TIME, n)

    text = F.concat(part(1), F.lit("T"), part(2), F.lit("."), F.rpad(part(3), 3, "0"))
    time = F.when(raw.rlike(_REPAIRABLE_TIME), payload.event_time(text))
    late = classified.where(F.col("reason") == payload.NO_EVENT_TIME)
    repaired = late.select("msg_partition", "msg_offset", "user_id", "action", "device", time.alias("event_time"))
    return repaired.where(F.col("event_time").isNotNull())
