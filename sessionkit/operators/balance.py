"""End-to-end count check: events, sessions and roll-up agree per roll-up window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from .rollup import user_rollup


def rollup_balance_check(
    events: DataFrame,
    sessions: DataFrame,
    minutes: int = config.ROLLUP_MINUTES,
) -> DataFrame:
    """Per roll-up window with a valid event: events, session actions, roll-up actions.

    Sessions nest in roll-up windows, so all three counts must be equal;
    ``balanced`` says whether they are. The three sides are small per-window
    aggregates joined on the window start.
    """
    size = config.minutes(minutes)
    by_events = events.groupBy(F.window("event_time", size).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events")
    )
    by_sessions = sessions.groupBy(F.window("session_start", size).start.alias("window_start")).agg(
        F.sum("total_actions").alias("session_actions")
    )
    by_rollup = (
        user_rollup(sessions, "any", size)
        .groupBy("window_start")
        .agg(F.sum("actions").alias("rollup_actions"))
    )
    joined = by_events.join(by_sessions, "window_start", "left").join(by_rollup, "window_start", "left")
    balanced = F.col("events").eqNullSafe(F.col("session_actions")) & F.col("events").eqNullSafe(
        F.col("rollup_actions")
    )
    return joined.select(
        "window_start", "events", "session_actions", "rollup_actions", balanced.alias("balanced")
    )
