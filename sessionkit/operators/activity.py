"""Activity reports over decoded events and computed sessions.

Every report is a group-by that Spark can combine map-side, so a hot user or
device costs a bigger partial aggregate, not a bigger task. Distinct counts
are two-phase aggregations (distinct keys first, then counts). Approximate
reports use mergeable sketches (HLL, frequent items, quantile summaries)
whose size does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.time import hour_of, utc_date


def _count():
    return F.count(F.lit(1))


def action_counts_per_window(events: DataFrame, minutes: int = config.SESSION_MINUTES) -> DataFrame:
    """Events per exact action text in each tumbling window (null action its own group).

    Groups by the window struct itself, which keeps a stream's watermark on
    the grouping key so the aggregate can run in append mode.
    """
    return (
        events.groupBy(F.window("event_time", config.minutes(minutes)).alias("w"), "action")
        .agg(_count().alias("events"))
        .select(F.col("w.start").alias("window_start"), "action", "events")
    )


def device_action_mix(events: DataFrame) -> DataFrame:
    """Events and distinct users per exact (device, action) pair."""
    return events.groupBy("device", "action").agg(
        _count().alias("events"), F.count_distinct("user_id").alias("users")
    )


def hourly_active_users(events: DataFrame) -> DataFrame:
    """Exact distinct users and events per UTC hour of event time."""
    return events.groupBy(hour_of("event_time").alias("hour")).agg(
        F.count_distinct("user_id").alias("users"), _count().alias("events")
    )


def approx_hourly_active_users(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Events and an HLL estimate of distinct users per UTC hour.

    The sketch keeps exact coupons for small hours, and its relative error at
    ``lg_config_k=14`` is about 0.8%; one sketch per hour per task is merged in
    the final aggregate, so no user id list is ever shuffled.
    """
    return events.groupBy(hour_of("event_time").alias("hour")).agg(
        _count().alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users_estimate"),
    )


def top_users_per_day(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active users of each UTC day, ties to the smaller user id.

    The rank filter is planned as a window group limit: each task keeps its
    own top ``k`` per day before the shuffle, so only ``k`` rows per day and
    task cross the network, however many users a day has.
    """
    daily = events.groupBy(utc_date("event_time").alias("day"), "user_id").agg(
        _count().alias("events")
    )
    order = Window.partitionBy("day").orderBy(F.col("events").desc(), F.col("user_id").asc())
    return (
        daily.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "user_id", "events")
    )


def approx_heavy_users(
    events: DataFrame,
    share: float = 0.01,
    max_items_tracked: int = 10000,
    merge_groups: int = 64,
) -> DataFrame:
    """Users sending at least ``share`` of all events, with approximate counts.

    One pass: a frequent-items sketch per task, merged in ``merge_groups``
    groups of tasks and then into one. With 10,000 tracked items the sketch's
    error is far below 0.1% of the events. A user is reported when the estimate
    reaches three quarters of the threshold, so every user at ``share`` is kept
    and none below half of it.
    """
    k = int(2.0 / share) + 1
    tracked = int(max_items_tracked)
    top = (
        events.select("user_id", (F.spark_partition_id() % merge_groups).alias("merge_group"))
        .groupBy("merge_group")
        .agg(_count().alias("n"), F.expr(f"approx_top_k_accumulate(user_id, {tracked})").alias("sketch"))
        .agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
        .select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("item"))
    )
    return (
        top.select(
            F.col("item.item").cast("int").alias("user_id"),
            F.col("item.count").cast("long").alias("events_estimate"),
            "n",
        )
        .where(F.col("user_id").isNotNull() & (F.col("events_estimate") >= F.col("n") * (0.75 * share)))
        .select("user_id", "events_estimate")
    )


def device_share_per_window(events: DataFrame, minutes: int = config.ROLLUP_MINUTES) -> DataFrame:
    """Each device text's events and share of all events per window."""
    counts = events.groupBy(
        F.window("event_time", config.minutes(minutes)).start.alias("window_start"), "device"
    ).agg(_count().alias("events"))
    total = F.sum("events").over(Window.partitionBy("window_start"))
    return counts.withColumn("share", F.col("events") / total)


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """Per user: first and last event time, events, distinct devices and active days.

    Pre-aggregates to one row per (user, device, day) first, so the distinct
    counts run on that small table instead of expanding every event.
    """
    per_day = events.groupBy("user_id", "device", utc_date("event_time").alias("day")).agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        _count().alias("events"),
    )
    return per_day.groupBy("user_id").agg(
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("events").alias("events"),
        F.count_distinct("device").alias("devices"),
        F.count_distinct("day").alias("active_days"),
    )


def user_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Per user and UTC day of session start: sessions, flagged sessions, actions."""
    return sessions.groupBy("user_id", utc_date("session_start").alias("day")).agg(
        _count().alias("sessions"),
        F.count_if(F.col("did_login")).alias("login_sessions"),
        F.count_if(F.col("did_purchase")).alias("purchase_sessions"),
        F.sum("total_actions").alias("actions"),
    )


def multi_device_users(sessions: DataFrame, minutes: int = config.ROLLUP_MINUTES) -> DataFrame:
    """Users whose sessions in one window name two or more exact device texts."""
    w = F.window("session_start", config.minutes(minutes)).start.alias("window_start")
    per_device = sessions.groupBy("user_id", w, "device").agg(
        F.sum("total_actions").alias("actions")
    )
    return (
        per_device.groupBy("user_id", "window_start")
        .agg(_count().alias("devices"), F.sum("actions").alias("actions"))
        .where(F.col("devices") >= 2)
    )


def purchase_session_share(sessions: DataFrame, minutes: int = config.ROLLUP_MINUTES) -> DataFrame:
    """Sessions, purchase sessions and their share per window of session start."""
    w = F.window("session_start", config.minutes(minutes)).start.alias("window_start")
    return (
        sessions.groupBy(w)
        .agg(_count().alias("sessions"), F.count_if(F.col("did_purchase")).alias("purchase_sessions"))
        .withColumn("share", F.col("purchase_sessions") / F.col("sessions"))
    )


def session_size_quantiles(sessions: DataFrame) -> DataFrame:
    """Per device text: sessions and the exact p50, p90 and p99 of actions per session.

    A percentile is the least size that this share of the device's sessions does
    not exceed. Sessions are counted per size first, so a busy device brings one
    row for each size that occurs, not one for each session.
    """
    sizes = sessions.groupBy("device", "total_actions").agg(_count().alias("n"))
    device = Window.partitionBy("device")
    ranked = sizes.withColumns({
        "up_to": F.sum("n").over(device.orderBy("total_actions")),
        "sessions": F.sum("n").over(device),
    })

    def percentile(percent: int):
        return F.min(F.when(F.col("up_to") * 100 >= F.col("sessions") * percent, F.col("total_actions")))

    return ranked.groupBy("device").agg(
        F.first("sessions").alias("sessions"),
        percentile(50).alias("p50"),
        percentile(90).alias("p90"),
        percentile(99).alias("p99"),
    )
