"""Properties over random made-up events: nothing lost, nothing counted twice, order-free."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sessionkit.operators import decode, rollup, sessions
from sessionkit.schemas import MESSAGES

from .helpers import event_json

BASE = dt.datetime(2026, 3, 2, 11, 50)

# Random events, made up for the test: a few users, device spellings that
# differ only in case or spaces, any action including null, within 90 minutes.
EVENTS = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 4242]),
        st.sampled_from(["phone", "Phone", "phone ", "Lumière Tab"]),
        st.sampled_from(["login", "purchase", "LOGIN", " search", "", None]),
        st.integers(min_value=0, max_value=90 * 60 * 1000 - 1),
    ),
    min_size=1,
    max_size=60,
)


def _messages(spark, events, partitions):
    rows = []
    for i, (user, device, action, ms) in enumerate(events):
        t = BASE + dt.timedelta(milliseconds=ms)
        raw = t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}"
        rows.append((i % 3, i, t, None, event_json(user, action, raw, device)))
    return spark.createDataFrame(rows, MESSAGES).repartition(partitions)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=EVENTS)
def test_counts_are_kept_through_sessions_and_rollup(spark, events):
    evs = decode.decode_messages(_messages(spark, events, 3))
    sess = sessions.sessionize(evs)
    roll = rollup.user_rollup(sess, "exactly_one").collect()
    assert sum(r["total_actions"] for r in sess.collect()) == len(events)
    assert sum(r["actions"] for r in roll) == len(events)
    for r in roll:
        assert sum(json.loads(r["action_made_from_each_device"]).values()) == r["actions"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=EVENTS)
def test_results_do_not_depend_on_order_or_partitioning(spark, events):
    one = sessions.sessionize(decode.decode_messages(_messages(spark, events, 1)))
    many = sessions.sessionize(decode.decode_messages(_messages(spark, list(reversed(events)), 5)))
    key = lambda r: (r["user_id"], r["device"], r["session_start"], r["did_login"], r["did_purchase"], r["total_actions"])
    assert Counter(map(key, one.collect())) == Counter(map(key, many.collect()))
