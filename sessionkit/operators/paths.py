"""The orders of actions that many visits share."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .visits import MICROS, VISIT_GAP_MINUTES, _slice

# The code runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERCENT, LONGEST = 5, 5


def needed_actions(actions: Sequence[str], longest: int) -> list[str]:
    """The actions without those that no path of up to ``longest`` actions needs.

    Looking for a path, one takes the first event that matches, then the first
    match after it, and so on. An event counts if it can be reached like that in ``longest``
    steps. What is left holds the same paths, and is short however long a user clicks on.
    """
    kept = []
    # For each action, the fewest steps to any event from its last occurrence on.
    since: dict[str, int] = {}
    for action in actions:
        steps = since.get(action, 0) + 1
        if steps <= longest:
            kept.append(action)
        since = {other: min(least, steps) for other, least in since.items()}
        since[action] = steps
    return kept


def visit_actions(
    events: DataFrame, longest: int = LONGEST, gap_minutes: int = VISIT_GAP_MINUTES, slice_seconds: int = 60
) -> DataFrame:
    """One row per visit with the ``actions`` that tell which paths it holds, in order; null actions left out.

    Events are put in order within slices of time and shortened there, so that a
    user's visit is never gathered event by event.
    """
    shorten = F.pandas_udf(lambda lists: lists.map(lambda actions: needed_actions(actions, longest)), "array<string>")
    at = F.unix_micros("event_time")
    order = F.struct(at.alias("at"), "msg_partition", "msg_offset", "action")
    slices = (
        events.groupBy("user_id", _slice(at, slice_seconds).alias("slice"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.sort_array(F.collect_list(order)).alias("events"))
        .withColumn("actions", shorten(F.filter(F.col("events.action"), lambda action: action.isNotNull())))
    )
    by_user = Window.partitionBy("user_id").orderBy("slice")
    before = F.lag("last").over(by_user)
    starts = before.isNull() | (F.col("first") - before >= gap_minutes * 60 * MICROS)
    return (
        slices.select("user_id", "slice", "actions", F.when(starts, F.col("slice")).alias("start"))
        .withColumn("visit", F.max("start").over(by_user))
        .groupBy("user_id", "visit")
        .agg(F.flatten(F.sort_array(F.collect_list(F.struct("slice", "actions")))["actions"]).alias("actions"))
    )


def frequent_action_paths(events: DataFrame, percent: float = PERCENT, longest: int = LONGEST) -> DataFrame:
    """Paths of two to ``longest`` actions that at least ``percent`` of all visits hold, with their ``visits``.

    A visit holds a path if it has these actions in this order, with any others in between.
    """
    visits = visit_actions(events, longest).select(
        F.transform("actions", lambda action: F.array(action)).alias("sequence")
    ).persist()
    try:
        everyone = visits.count()
        if not everyone:
            return events.sparkSession.createDataFrame([], "path array<string>, visits long")
        # Rounding may not cost a path that is exactly frequent enough; the exact test follows.
        span = PrefixSpan(minSupport=max(percent / 100 - 1e-9, 0.0), maxPatternLength=longest)
        found = span.findFrequentSequentialPatterns(visits)
        frequent = found.where((F.size("sequence") > 1) & (F.col("freq") * 100 >= percent * everyone))
        return frequent.select(F.flatten("sequence").alias("path"), F.col("freq").alias("visits"))
    finally:
        visits.unpersist()
