"""What users do over a visit or a day: visits, next actions, ad clicks, funnels, retention.

All of these look at one user's events in order. So that a user with a third
of all events doesn't land in one task, events are first taken per user and
short slice of time; what crosses slices is settled on one small row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.time import utc_date

VIEW_ACTION = "view_product"
CART_ACTION = "add_to_cart"
CLICK_ACTION = "ad_click"
#: Minutes without activity that end a visit.
VISIT_GAP_MINUTES = 30
LOOKBACK_HOURS = 24

MICROS = 1_000_000


def _micros() -> Column:
    return F.unix_micros("event_time")


def _slice(micros: Column, seconds: int) -> Column:
    """Start of the slice of time, in microseconds; exact for any year."""
    return micros - F.pmod(micros, F.lit(seconds * MICROS))


def inactivity_sessions(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """One row per visit: a user's events without a pause of ``gap_minutes`` or more.

    Events in one slice as long as the gap always share a visit, so they are
    counted together per device before anything is put in order.
    """
    gap = gap_minutes * 60 * MICROS
    flag = {"did_login": config.LOGIN_ACTION, "did_purchase": config.PURCHASE_ACTION}
    sliced = (
        events.select("user_id", "device", "action", _micros().alias("at"))
        .groupBy("user_id", _slice(F.col("at"), gap_minutes * 60).alias("slice"), "device")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.count(F.lit(1)).alias("events"),
            *[F.bool_or(F.coalesce(F.col("action") == a, F.lit(False))).alias(n) for n, a in flag.items()],
        )
    )
    in_slice = Window.partitionBy("user_id", "slice")
    by_slice = Window.partitionBy("user_id").orderBy("slice")
    before = F.max("last").over(by_slice.rangeBetween(Window.unboundedPreceding, -1))
    starts = before.isNull() | (F.col("slice_first") - before >= gap)
    visit = F.max(F.when(F.col("starts"), F.col("slice_first"))).over(
        by_slice.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.withColumn("slice_first", F.min("first").over(in_slice))
        .withColumn("starts", starts)
        .withColumn("visit", visit)
        .groupBy("user_id", "visit")
        .agg(
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
            F.count_distinct("device").alias("devices"),
            *[F.bool_or(n).alias(n) for n in flag],
        )
        .select(
            "user_id",
            F.timestamp_micros("visit").alias("visit_start"),
            F.timestamp_micros("last").alias("visit_end"),
            "events",
            "devices",
            *flag,
        )
    )


def action_transitions(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES, slice_seconds: int = 60) -> DataFrame:
    """How often each action is followed by each other within a visit, and its share.

    Events at one time stand in topic order. Next events are found within each
    user's slices; a slice's last event is followed by the first of the user's
    next slice.
    """
    gap = gap_minutes * 60 * MICROS
    read = events.select("user_id", "action", "msg_partition", "msg_offset", _micros().alias("at"))
    place = ["at", "msg_partition", "msg_offset"]
    inside = Window.partitionBy("user_id", "slice").orderBy(*place)
    event = F.struct("at", "action")
    # The first and last event of a slice carry themselves on to the next step.
    stepped = read.withColumn("slice", _slice(F.col("at"), slice_seconds)).select(
        "user_id",
        "slice",
        "action",
        F.lead(event).over(inside).alias("next"),
        F.when(F.lag("at").over(inside).isNull(), event).alias("first"),
        F.when(F.lead("at").over(inside).isNull(), event).alias("last"),
    )
    # One row per slice and pair of actions, the slice's ends on one of them.
    pairs = stepped.groupBy("user_id", "slice", "action", F.col("next.action").alias("next_action")).agg(
        F.count("next").alias("n"), F.max("first").alias("first"), F.max("last").alias("last")
    )
    slices = pairs.groupBy("user_id", "slice").agg(
        F.max("first").alias("first"),
        F.max("last").alias("last"),
        F.collect_list(F.when(F.col("n") > 0, F.struct("action", "next_action", "n"))).alias("pairs"),
    )
    following = F.lead("first").over(Window.partitionBy("user_id").orderBy("slice"))
    joined = F.when(
        following["at"] - F.col("last.at") < gap,
        F.array(
            F.struct(
                F.col("last.action").alias("action"),
                following["action"].alias("next_action"),
                F.lit(1).cast("long").alias("n"),
            )
        ),
    )
    counts = (
        slices.withColumn("joined", joined)
        .select(F.inline(F.concat("pairs", F.coalesce("joined", F.array().cast(_PAIRS)))))
        .groupBy("action", "next_action")
        .agg(F.sum("n").alias("transitions"))
    )
    total = F.sum("transitions").over(Window.partitionBy("action"))
    return counts.withColumn("share", F.col("transitions") / total)


_PAIRS = "array<struct<action:string,next_action:string,n:bigint>>"


def ad_click_attribution(
    events: DataFrame, lookback_hours: int = LOOKBACK_HOURS, slice_seconds: int = 600
) -> DataFrame:
    """Each purchase with the user's latest ad click in the ``lookback_hours`` before it, if any.

    The latest click is a running maximum within each user's slices; what
    earlier slices held comes from one row per slice.
    """
    at = _micros()
    is_click = F.col("action") == CLICK_ACTION
    click = F.struct("at", "msg_partition", "msg_offset", "device")
    used = (
        events.where(F.col("action").isin(CLICK_ACTION, config.PURCHASE_ACTION))
        .select("user_id", "device", "msg_partition", "msg_offset", "event_time", "action", at.alias("at"))
        .withColumns({"slice": _slice(F.col("at"), slice_seconds), "click": F.when(is_click, click)})
    )
    slices = used.groupBy("user_id", "slice").agg(F.max("click").alias("click"))
    earlier = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(
        F.col("user_id").alias("slice_user"), F.col("slice").alias("from"), F.max("click").over(earlier).alias("carried")
    )
    # A range frame takes in clicks at the very time of the purchase.
    inside = Window.partitionBy("user_id", "slice").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest = F.coalesce("latest", "carried")
    found = F.when(F.col("at") - latest["at"] <= lookback_hours * 3600 * MICROS, latest)
    return (
        used.withColumn("latest", F.max("click").over(inside))
        .where(~is_click)
        .join(carried, (F.col("user_id") == F.col("slice_user")) & (F.col("slice") == F.col("from")))
        .withColumn("found", found)
        .select(
            "msg_partition",
            "msg_offset",
            "user_id",
            F.col("event_time").alias("purchase_time"),
            F.timestamp_micros("found.at").alias("click_time"),
            F.col("found.device").alias("click_device"),
        )
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per UTC day, users who viewed a product, then filled a cart, then bought.

    A user got to the end if some cart event lies between the day's first view
    and last purchase. Event times are kept per user and second, of which a day
    has a fixed number, each with at most a thousand distinct milliseconds.
    """

    def at(action: str) -> Column:
        return F.when(F.col("action") == action, F.col("at"))

    seconds = (
        events.select("user_id", "action", _micros().alias("at"), utc_date("event_time").alias("day"))
        .groupBy("day", "user_id", _slice(F.col("at"), 1).alias("second"))
        .agg(
            F.min(at(VIEW_ACTION)).alias("view"),
            F.max(at(config.PURCHASE_ACTION)).alias("purchase"),
            F.collect_set(at(CART_ACTION)).alias("carts"),
        )
    )
    user_day = Window.partitionBy("day", "user_id")
    users = (
        seconds.withColumns({"view": F.min("view").over(user_day), "purchase": F.max("purchase").over(user_day)})
        .groupBy("day", "user_id")
        .agg(
            F.max(F.col("view").isNotNull()).alias("viewed"),
            F.max(F.exists("carts", lambda c: c >= F.col("view"))).alias("carted"),
            F.max(F.exists("carts", lambda c: (c >= F.col("view")) & (c <= F.col("purchase")))).alias("bought"),
        )
    )
    return (
        users.groupBy("day")
        .agg(
            F.count_if("viewed").alias("viewers"),
            F.count_if("carted").alias("carters"),
            F.count_if("bought").alias("buyers"),
        )
        .withColumn("conversion", F.try_divide(F.col("buyers").cast("double"), F.col("viewers")))
    )


def user_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many have an event so many days later."""
    days = events.select("user_id", utc_date("event_time").alias("day")).distinct()
    counts = (
        days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    # Everyone in a cohort is there on its first day.
    everyone = F.max("users").over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_users", everyone).withColumn("share", F.col("users") / F.col("cohort_users"))
