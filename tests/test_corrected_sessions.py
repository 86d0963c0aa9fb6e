"""Sessions that late events correct, read in steps with a restart between them."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionkit import config
from sessionkit.plans import jobs, oracles
from sessionkit.schemas import MESSAGES
from sessionkit.sinks.session_table import FileSessionTable
from sessionkit.sources import topic

from .compare import assert_same_rows
from .conftest import data_dir
from .helpers import event_json, ts


class Run:
    """A topic, its session table, and a stream that stops after each step."""

    def __init__(self, spark):
        self.spark, self.offset = spark, 0
        self.source, self.history, self.checkpoint = (config.fresh_path(spark, n) for n in ("topic", "history", "checkpoint"))
        self.table = FileSessionTable(spark, config.fresh_path(spark, "table"))

    def step(self, *events, frame=None):
        """Adds (user, event time, arrival) on one made-up day, runs the stream and returns the latest revisions."""
        if frame is None:
            rows = []
            for user, clock, arrival in events:
                value = event_json(user, "search", f"2025-07-24T{clock}.000", "phone")
                rows.append((0, self.offset, ts(f"2025-07-24 {arrival}"), None, value))
                self.offset += 1
            frame = self.spark.createDataFrame(rows, MESSAGES)
        frame.coalesce(1).write.mode("append").parquet(self.source)
        stream = topic.read_message_stream(self.spark, self.source)
        return jobs.stream_corrected_sessions_into(self.spark, stream, self.table, self.history, self.checkpoint)


def found(revisions):
    return {(r["user_id"], f"{r['session_start']:%H:%M}"): (r["total_actions"], r["revision"]) for r in revisions.collect()}


def test_late_events_correct_a_session_until_its_keep_is_over(spark):
    run = Run(spark)
    assert found(run.step((1, "10:01:00", "10:01:01"), (2, "10:05:04", "10:05:05"))) == {}
    assert found(run.step((2, "10:05:05", "10:05:06"))) == {(1, "10:00"): (1, 1)}
    assert found(run.step((1, "10:02:00", "11:04:59")))[1, "10:00"] == (2, 2)
    after = found(run.step((1, "10:03:00", "11:05:00"), (3, "11:30:00", "11:30:01")))
    assert after[1, "10:00"] == (2, 2) and after[2, "10:05"] == (2, 1)
    later = found(run.step((3, "15:00:00", "15:00:01"), (1, "10:04:00", "15:00:02")))
    assert later[1, "10:00"] == (2, 2) and later[3, "11:30"] == (1, 1)
    stored = {(r["user_id"], f"{r['session_start']:%H:%M}"): r["total_actions"] for r in run.table.read().collect()}
    assert stored == {key: total for key, (total, _) in later.items()}


def test_a_fast_device_clock_closes_nobodys_session(spark):
    run = Run(spark)
    assert found(run.step((9, "11:10:00", "10:01:00"), (1, "10:01:30", "10:01:31"))) == {}
    assert found(run.step((1, "10:02:00", "10:02:01"), (1, "10:06:00", "10:06:01"))) == {(1, "10:00"): (2, 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batches_by_arrival_change_only_the_revision(spark, scale):
    d = data_dir(scale)
    run = Run(spark)
    messages = topic.read_messages(spark, jobs.table_path(d, "app_messages"))
    cuts = ["2026-03-02 00:00", "2026-03-03 06:30", "2026-03-03 07:10", "2026-03-06 12:00", "2027-01-01 00:00"]
    for start, end in zip(["2000-01-01 00:00", *cuts], cuts, strict=False):
        last = run.step(frame=messages.where(f"msg_timestamp >= '{start}' AND msg_timestamp < '{end}'"))
    assert_same_rows(last.drop("revision"), d, oracles.CORRECTED_SESSIONS_SQL)
    assert {r["revision"] for r in last.collect()} > {1}
    assert_same_rows(jobs.stream_sessions_corrected(spark, d).drop("revision"), d, oracles.CORRECTED_SESSIONS_SQL)


def test_an_hour_ahead_is_no_arrival(spark):
    """The clock takes the arrival of an event from the future, and the event time of a late one."""
    run = Run(spark)
    run.step((1, "10:01:00", "10:01:00"), (2, "23:00:00", "10:05:05"))
    assert found(run.step((3, "09:00:00", "10:05:06"))) == {(1, "10:00"): (1, 1)}
    assert dt.datetime(2025, 7, 24, 23) not in {r["session_start"] for r in run.table.read().collect()}
