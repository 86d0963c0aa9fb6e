"""Session KPIs: one row per user, device and tumbling event-time window.

A session is a fixed epoch-aligned window, not an inactivity gap. The same
transform serves batch and streaming input; on a stream, put a watermark on
``event_time`` first and the aggregate emits each window once it closes.

Grouping by (user, device, window) keeps every group small even for a user
who sends a third of all events, and Spark's partial aggregation combines
rows map-side before the single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.time import utc_text
from ..schemas import SESSION_COLUMNS


def session_id(user_id, start) -> Column:
    """The user id, ``_`` and the window start as compact UTC wall time."""
    return F.concat(F.col(user_id).cast("string"), F.lit("_"), F.translate(utc_text(start), "- :", ""))


def sessionize(
    events: DataFrame,
    minutes: int = config.SESSION_MINUTES,
    login_action: str = config.LOGIN_ACTION,
    purchase_action: str = config.PURCHASE_ACTION,
) -> DataFrame:
    """Sessions in the session-table schema.

    ``did_login``/``did_purchase``: some action equals the literal exactly (a
    null action matches nothing), never null. ``total_actions`` counts every
    event, null actions and repeats included. ``session_id`` is the user id,
    ``_`` and the UTC window start as ``yyyyMMddHHmmss``; it does not name the
    device, so it repeats across devices.
    """
    action = F.col("action")
    grouped = events.groupBy(
        "user_id", "device", F.window("event_time", config.minutes(minutes)).alias("w")
    ).agg(
        F.bool_or(F.coalesce(action == login_action, F.lit(False))).alias("did_login"),
        F.bool_or(F.coalesce(action == purchase_action, F.lit(False))).alias("did_purchase"),
        F.count(F.lit(1)).alias("total_actions"),
    )
    start = F.col("w.start")
    return grouped.select(
        "user_id",
        session_id("user_id", start).alias("session_id"),
        start.alias("session_start"),
        F.col("w.end").alias("session_end"),
        "device",
        F.lit(config.duration_label(minutes)).alias("session_duration"),
        "did_login",
        "did_purchase",
        "total_actions",
    ).select(*SESSION_COLUMNS)


def session_action_counts(events: DataFrame, minutes: int = config.SESSION_MINUTES) -> DataFrame:
    """Per session, the number of events of each exact action text (null its own group)."""
    return events.groupBy(
        "user_id",
        "device",
        F.window("event_time", config.minutes(minutes)).start.alias("session_start"),
        "action",
    ).agg(F.count(F.lit(1)).alias("events"))
