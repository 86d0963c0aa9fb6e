"""Visits and journeys on a few events, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionkit.operators import visits

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "user_id int, device string, action string, event_time timestamp, msg_partition int, msg_offset bigint"


def at(hour, minute=0, second=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute, seconds=second)


@pytest.fixture(scope="module")
def events(spark):
    # Made up for the test.
    rows = [
        (1, "a", "login", at(9)),
        (1, "b", "view_product", at(9, 29, 59)),
        (1, "a", "ad_click", at(9, 29, 59)),
        (1, "a", "purchase", at(9, 59, 59)),  # exactly half an hour later: a new visit
        (1, "a", "add_to_cart", at(23, 50)),
        (1, "a", None, at(24, 10)),  # the same visit, past midnight
        (1, "a", "purchase", at(34)),  # more than a day after the click
        (2, "c", "view_product", at(8)),
        (2, "c", "add_to_cart", at(8)),
        (2, "c", "purchase", at(8)),
    ]
    return spark.createDataFrame([(*r, 0, n) for n, r in enumerate(rows)], SCHEMA)


def seconds(time):
    return None if time is None else int((time.replace(tzinfo=dt.timezone.utc) - DAY).total_seconds())


def test_half_an_hour_ends_a_visit_and_midnight_does_not(events):
    rows = visits.inactivity_sessions(events).collect()
    got = {(r.user_id, seconds(r.visit_start), seconds(r.visit_end), *r[3:]) for r in rows}
    assert len(rows) == 5
    assert got == {
        (1, 32400, 34199, 3, 2, True, False),
        (1, 35999, 35999, 1, 1, False, True),
        (1, 85800, 87000, 2, 1, False, False),
        (1, 122400, 122400, 1, 1, False, True),
        (2, 28800, 28800, 3, 1, False, True),
    }


def test_transitions_stay_within_visits_and_follow_the_topic_at_equal_times(events):
    got = {tuple(r) for r in visits.action_transitions(events).collect()}
    assert got == {
        ("login", "view_product", 1, 1.0),
        ("view_product", "ad_click", 1, 0.5),
        ("view_product", "add_to_cart", 1, 0.5),
        ("add_to_cart", None, 1, 0.5),
        ("add_to_cart", "purchase", 1, 0.5),
    }


def test_a_click_counts_for_a_day(events):
    rows = visits.ad_click_attribution(events).collect()
    assert {(r.msg_offset, seconds(r.click_time), r.click_device) for r in rows} == {
        (3, 34199, "a"), (6, None, None), (9, None, None)
    }


def test_the_funnel_needs_its_steps_in_order(events):
    rows = {str(r.day): tuple(r)[1:] for r in visits.purchase_funnel(events).collect()}
    # User 1 fills the cart after the last purchase of the day.
    assert rows == {"2026-03-02": (2, 2, 1, 0.5), "2026-03-03": (0, 0, 0, None)}


def test_returning_users(events):
    got = {(str(r.cohort_day), *tuple(r)[1:]) for r in visits.user_retention(events).collect()}
    assert got == {("2026-03-02", 0, 2, 2, 1.0), ("2026-03-02", 1, 1, 2, 0.5)}


def test_no_events_give_no_rows(events):
    for report in (visits.inactivity_sessions, visits.action_transitions, visits.ad_click_attribution,
                   visits.purchase_funnel, visits.user_retention):
        assert report(events.limit(0)).count() == 0
