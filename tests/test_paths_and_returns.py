"""Frequent action paths against trying every path; return scores on the test tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from sessionkit.operators import decode, paths, returns
from sessionkit.plans import jobs

from .conftest import data_dir
from .helpers import event_json, messages_df

GAP = dt.timedelta(minutes=30)


def held(actions, longest):
    """Every path of up to ``longest`` actions in these, by trying all choices."""
    return {p for n in range(2, longest + 1) for p in combinations(actions, n)}


def test_needed_actions_hold_the_same_paths():
    rng = random.Random(3)
    for _ in range(300):
        actions = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 14))]
        for longest in (2, 3, 4):
            assert held(paths.needed_actions(actions, longest), longest) == held(actions, longest)
    assert len(paths.needed_actions("ab" * 10_000, 5)) <= 10


def test_paths_equal_trying_every_path(spark):
    rng = random.Random(4)
    clock, values, visits = dt.datetime(2026, 3, 2), [], []
    for user in range(12):
        last = None
        for _ in range(40):
            clock += dt.timedelta(seconds=rng.choice([0, 1, 20, 100, 1799, 1800, 4000]))
            action = rng.choice(["search", "login", "purchase", None])
            values.append(event_json(user, action, f"{clock:%Y-%m-%dT%H:%M:%S}.000", rng.choice(["phone", "tablet"])))
            if last is None or clock - last >= GAP:
                visits.append([])
            visits[-1].append(action)
            last = clock
    counts = Counter(p for v in visits for p in held([a for a in v if a], 3))
    events = decode.decode_messages(messages_df(spark, values))
    found = {tuple(r["path"]): r["visits"] for r in paths.frequent_action_paths(events, 10, 3).collect()}
    assert found == {p: n for p, n in counts.items() if 100 * n >= 10 * len(visits)} and found
    assert paths.frequent_action_paths(events.limit(0)).count() == 0


def test_scores_on_the_tables(spark):
    d, day = data_dir("sf0.01"), dt.date(2026, 3, 8)
    events = decode.decode_messages(jobs._messages(spark, d), keep_arrival=True)
    start = F.lit("2026-03-08").cast("timestamp")
    known = events.where((F.col("event_time") < start) & (F.col("msg_timestamp") < start))
    scores = {r["user_id"]: r["score"] for r in jobs.user_return_scores(spark, d).collect()}
    assert set(scores) == {r["user_id"] for r in known.select("user_id").distinct().collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    quality = returns.score_quality(spark.createDataFrame(list(scores.items()), "user_id int, score double"), events, day)
    assert abs(quality["mean_score"] - quality["share_back"]) < 0.05 and quality["pairs_in_order"] > 0.55
    again = {r["user_id"]: r["score"] for r in returns.return_scores(known.repartition(5), day).collect()}
    assert again.keys() == scores.keys() and all(abs(again[u] - s) < 0.001 for u, s in scores.items())


def test_scores_without_anything_to_learn_from(spark):
    values = [event_json(u, "search", "2026-03-07T10:00:00.000", "phone") for u in (1, 2)]
    events = decode.decode_messages(messages_df(spark, values), keep_arrival=True)
    assert {tuple(r) for r in returns.return_scores(events, dt.date(2026, 3, 8)).collect()} == {(1, 0.5), (2, 0.5)}
    assert returns.return_scores(events, dt.date(2026, 3, 7)).count() == 0
    assert returns.score_quality(spark.createDataFrame([], "user_id int, score double"), events, dt.date(2026, 3, 7)) == {
        "mean_score": None, "share_back": None, "pairs_in_order": None,
    }
