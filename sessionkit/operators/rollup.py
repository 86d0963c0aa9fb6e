"""Cross-device roll-up of sessions into coarser tumbling windows.

Two aggregation levels: per (user, window, device), then per (user, window).
A session belongs wholly to the window holding its start, so the roll-up
window must be a whole multiple of the session window. The second level
collects one (device, actions) pair per device, which is bounded by the
number of device texts a user has in one window, never by event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..schemas import ROLLUP_COLUMNS

# Flag rules: "any" says Yes when at least one session was flagged;
# "exactly_one" says Yes only when the most-flagged device has exactly one
# flagged session, the rule of the stored roll-up data set, kept so new
# windows stay comparable with stored ones.
FLAG_RULES = ("any", "exactly_one")


def device_rollup(sessions: DataFrame, window: str = config.minutes(config.ROLLUP_MINUTES)) -> DataFrame:
    """Per user, roll-up window and exact device text: summed actions and flagged sessions.

    ``actions`` sums non-null ``total_actions`` (null when all are null);
    ``purchase_sessions``/``login_sessions`` count sessions whose flag is true.
    """
    w = F.window("session_start", window)
    return sessions.groupBy("user_id", w.alias("w"), "device").agg(
        F.sum("total_actions").alias("actions"),
        F.count_if(F.col("did_purchase")).alias("purchase_sessions"),
        F.count_if(F.col("did_login")).alias("login_sessions"),
    ).select(
        "user_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "device",
        "actions",
        "purchase_sessions",
        "login_sessions",
    )


def _label(count, rule: str):
    test = count == 1 if rule == "exactly_one" else count >= 1
    return F.when(test, F.lit("Yes")).otherwise(F.lit("No"))


def rollup_aggregates() -> list:
    """Second-level aggregates over device rows, shared by the batch and streaming roll-ups.

    The JSON keys are device texts in UTF-8 byte order, written without white
    space, non-ASCII as itself; a null count is written ``null``.
    """
    pairs = F.array_sort(F.collect_list(F.struct("device", "actions")))
    return [
        F.sum("actions").alias("actions"),
        F.max("purchase_sessions").alias("_purchase"),
        F.max("login_sessions").alias("_login"),
        F.to_json(F.map_from_entries(pairs)).alias("action_made_from_each_device"),
    ]


def rollup_output(agg: DataFrame, flag_rule: str) -> DataFrame:
    """Roll-up rows in table order from the aggregates of ``rollup_aggregates``."""
    if flag_rule not in FLAG_RULES:
        raise ValueError(f"flag_rule must be one of {FLAG_RULES}")
    return agg.select(
        "user_id",
        "window_start",
        "window_end",
        "action_made_from_each_device",
        "actions",
        _label(F.col("_purchase"), flag_rule).alias("any_purchase"),
        _label(F.col("_login"), flag_rule).alias("any_login"),
    ).select(*ROLLUP_COLUMNS)


def user_rollup_from_devices(per_device: DataFrame, flag_rule: str = "any") -> DataFrame:
    """Second level: one row per user and window with a device-to-actions JSON object."""
    agg = per_device.groupBy("user_id", "window_start", "window_end").agg(*rollup_aggregates())
    return rollup_output(agg, flag_rule)


def user_rollup(
    sessions: DataFrame,
    flag_rule: str = "any",
    window: str = config.minutes(config.ROLLUP_MINUTES),
) -> DataFrame:
    """The user roll-up of sessions, in the roll-up schema."""
    return user_rollup_from_devices(device_rollup(sessions, window), flag_rule)
