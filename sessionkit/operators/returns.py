"""Each user's chance of coming back on a day, learned from the days before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.time import utc_date

#: Days whose outcome is learned from, counted back from the day that is scored.
LEARNED_DAYS = 3
FEATURES = ["active_share", "yesterday", "two_days_ago", "pause", "events", "seen_for"]


def daily_activity(events: DataFrame) -> DataFrame:
    """Events per user, UTC day and UTC day of arrival; ``events`` keep their msg_timestamp."""
    return events.groupBy("user_id", utc_date("event_time").alias("day"), utc_date("msg_timestamp").alias("arrived")).agg(
        F.count(F.lit(1)).alias("n")
    )


def known_before(activity: DataFrame, days: list[dt.date]) -> DataFrame:
    """What was known about each user at the start of each of ``days``: one row per user and such day, ``of``."""
    days_known = F.filter(
        F.array(*[F.lit(day) for day in days]), lambda of: (F.col("day") < of) & (F.col("arrived") < of)
    )
    per_day = activity.select("user_id", "day", "n", F.explode(days_known).alias("of")).groupBy("user_id", "of", "day").agg(
        F.sum("n").alias("n")
    )
    ago = F.date_diff("of", "day")
    return per_day.groupBy("user_id", "of").agg(
        (F.count("day") / F.least(F.max(ago), F.lit(14))).cast("double").alias("active_share"),
        F.max((ago == 1).cast("double")).alias("yesterday"),
        F.max((ago == 2).cast("double")).alias("two_days_ago"),
        F.log1p(F.min(ago)).alias("pause"),
        F.log1p(F.sum("n")).alias("events"),
        F.log1p(F.max(ago)).alias("seen_for"),
    )


def return_scores(events: DataFrame, day: dt.date) -> DataFrame:
    """The estimated chance (score) that each user has an event on ``day``, for users known before it.

    ``events`` are decoded events with their arrival time. Only events that
    happened and arrived before ``day`` count, in learning as in scoring. A
    logistic regression learns from who came back on the LEARNED_DAYS before it,
    each seen from its own start. Without any such outcome everyone gets 0.5.
    """
    activity = config.materialize(daily_activity(events).where((F.col("day") < day) & (F.col("arrived") < day)), "activity")
    past = [day - dt.timedelta(days=n) for n in range(1, LEARNED_DAYS + 1)]
    came = activity.select("user_id", F.col("day").alias("of"), F.lit(1.0).alias("label")).distinct()
    seen = known_before(activity, [day, *past]).join(came, ["user_id", "of"], "left").na.fill(0.0, ["label"])
    rows = config.materialize(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(seen), "known-users")
    learned, scored = rows.where(F.col("of") != day), rows.where(F.col("of") == day)
    if learned.select("label").distinct().count() < 2:
        return scored.select("user_id", F.lit(0.5).alias("score"))
    model = LogisticRegression(regParam=1e-3, maxIter=100, tol=1e-9).fit(learned)
    return model.transform(scored).select("user_id", vector_to_array("probability")[1].alias("score"))


def score_quality(scores: DataFrame, events: DataFrame, day: dt.date) -> dict[str, float | None]:
    """How good scores were, once the day is over: their mean and the share who came back, which should
    agree, and of all pairs of a user who did and one who didn't the share where the first scored higher."""
    came = events.where(utc_date("event_time") == day).select("user_id", F.lit(1).alias("came")).distinct()
    # Users with one score are counted together, so that ranking needs no order of all users.
    counts = (
        scores.join(came, "user_id", "left")
        .groupBy(F.round("score", 4).alias("score"))
        .agg(F.count("came").alias("back"), F.count(F.lit(1)).alias("users"))
        .orderBy("score")
        .collect()
    )
    users, back = sum(r["users"] for r in counts), sum(r["back"] for r in counts)
    below, right = 0, 0.0
    for row in counts:
        away = row["users"] - row["back"]
        right += row["back"] * (below + away / 2)
        below += away
    pairs = back * (users - back)
    return {
        "mean_score": sum(r["score"] * r["users"] for r in counts) / users if users else None,
        "share_back": back / users if users else None,
        "pairs_in_order": right / pairs if pairs else None,
    }
