"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from sessionkit.plans import jobs

from .conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _rank_ok(sorted_values, q, value):
    """``value`` sits at a rank within q*n +- max(1, 0.01*n) of the sorted values."""
    n = len(sorted_values)
    tol = max(1.0, 0.01 * n)
    lo = sorted_values.index(value) + 1
    hi = n - sorted_values[::-1].index(value)
    return lo <= q * n + tol and hi >= q * n - tol


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_user_estimates(spark, scale):
    d = data_dir(scale)
    exact = {r["hour"]: (r["users"], r["events"]) for r in jobs.hourly_active_users(spark, d).collect()}
    approx = {r["hour"]: (r["users_estimate"], r["events"]) for r in jobs.approx_hourly_active_users(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for hour, (users, events) in exact.items():
        est, n = approx[hour]
        assert n == events
        if users < 20:
            assert est == users
        assert abs(est - users) <= 0.05 * users


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_users(spark, scale):
    d = data_dir(scale)
    events = jobs.decode_messages(spark, d).select("user_id").collect()
    counts = Counter(r["user_id"] for r in events)
    n = sum(counts.values())
    got = {r["user_id"]: r["events_estimate"] for r in jobs.approx_heavy_users(spark, d).collect()}
    for user, c in counts.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.005 * n:
            assert user not in got
    for user, est in got.items():
        assert abs(est - counts[user]) <= 0.001 * n
    assert 4242 in got


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_delay_quantiles(spark, scale):
    d = data_dir(scale)
    rows = jobs._events(spark, d, keep_arrival=True).select("msg_partition", "msg_timestamp", "event_time").collect()
    groups = defaultdict(list)
    for r in rows:
        hour = r["msg_timestamp"].replace(minute=0, second=0, microsecond=0)
        ms = round((r["msg_timestamp"] - r["event_time"]).total_seconds() * 1000)
        groups[(r["msg_partition"], hour)].append(ms)
    out = jobs.ingest_delay_quantiles(spark, d).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r["msg_partition"], r["hour"])])
        assert r["events"] == len(values)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert _rank_ok(values, q, r[col]), (q, r)


@pytest.mark.parametrize("scale", SCALES)
def test_session_size_quantiles(spark, scale):
    d = data_dir(scale)
    groups = defaultdict(list)
    for r in jobs.session_kpis(spark, d).select("device", "total_actions").collect():
        groups[r["device"]].append(r["total_actions"])
    out = jobs.session_size_quantiles(spark, d).collect()
    assert {r["device"] for r in out} == set(groups)
    for r in out:
        values = sorted(groups[r["device"]])
        assert r["sessions"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, r[col]), (q, r)


def test_rollup_preview_rows_belong_to_the_rollup(spark):
    d = data_dir("sf0.01")
    full = {tuple(r) for r in jobs.user_rollup_exactly_one(spark, d).collect()}
    preview = [tuple(r) for r in jobs.rollup_preview(spark, d).collect()]
    assert len(preview) == min(20, len(full)) == len(set(preview))
    assert set(preview) <= full
    assert not any(isinstance(v, float) and math.isnan(v) for row in preview for v in row)


def test_heavy_users_with_one_user_sending_a_third(spark):
    from sessionkit.operators import activity
    from sessionkit.schemas import EVENTS

    # Made-up events: user 1 sends a third, users 2-20 about 3% each, 3000 others once.
    rows = [(0, i, 1, "search", None, None, "phone") for i in range(3000)]
    rows += [(0, 3000 + i, 2 + i % 19, "search", None, None, "phone") for i in range(3000)]
    rows += [(0, 6000 + i, 100 + i, "search", None, None, "phone") for i in range(3000)]
    events = spark.createDataFrame(rows, EVENTS).repartition(7)
    got = {r["user_id"]: r["events_estimate"] for r in activity.approx_heavy_users(events).collect()}
    n = len(rows)
    assert set(got) == {1, *range(2, 21)}
    assert abs(got[1] - 3000) <= 0.001 * n
