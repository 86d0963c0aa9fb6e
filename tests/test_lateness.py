"""Arrival-order lateness equals a brute-force running maximum."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sessionkit.operators import decode, lateness
from sessionkit.schemas import MESSAGES

from .conftest import data_dir
from .helpers import event_json


def _brute_force(rows, delay_s=5, window_s=300):
    """rows: (partition, offset, arrival, event_time); returns {(p, o): (watermark, window_end)} of late ones."""
    late = {}
    best = None
    for p, o, arrival, et in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        end = dt.datetime.fromtimestamp((int(et.timestamp()) // window_s + 1) * window_s, dt.timezone.utc).replace(tzinfo=None)
        if best is not None:
            wm = best - dt.timedelta(seconds=delay_s)
            if end <= wm:
                late[(p, o)] = (wm, end)
        best = et if best is None or et > best else best
    return late


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_made_up_arrivals(spark, ranges):
    # Random arrivals and device clock skews, made up for the test.
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows, records = [], []
    for i in range(400):
        arrival = base + dt.timedelta(milliseconds=rnd.randrange(0, 3_600_000))
        skew = rnd.choice([0, 0, 0, -6, -30, -400, -1200, 60])
        et = (arrival + dt.timedelta(seconds=skew + rnd.random())).replace(microsecond=0)
        p, o = i % 3, i
        rows.append((p, o, arrival, et))
        value = event_json(i % 11, "search", et.strftime("%Y-%m-%dT%H:%M:%S.000"), "phone")
        records.append((p, o, arrival, None, value))
    events = decode.decode_messages(spark.createDataFrame(records, MESSAGES), keep_arrival=True)
    got = {
        (r["msg_partition"], r["msg_offset"]): (r["watermark"], r["window_end"])
        for r in lateness.late_arrival_report(events, ranges=ranges).collect()
    }
    expected = _brute_force(rows)
    assert expected and got == expected


def test_late_share_counts_every_event(spark):
    d = data_dir("sf0.01")
    from sessionkit.plans import jobs

    share = jobs.late_share_per_window(spark, d).collect()
    report = jobs.late_arrival_report(spark, d).count()
    assert sum(r["late_events"] for r in share) == report
    assert sum(r["events"] for r in share) == jobs.decode_messages(spark, d).count()


def test_dropped_events_are_found_in_one_reading(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    noon = dt.datetime(2026, 3, 2, 12)
    rows = [(0, i, noon + dt.timedelta(minutes=i), 7, "phone", noon) for i in range(3)]
    schema = "msg_partition int, msg_offset long, msg_timestamp timestamp, user_id int, device string, event_time timestamp"
    events = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    emitted = spark.createDataFrame(
        [(7, "phone", noon, 1)], "user_id int, device string, session_start timestamp, total_actions long"
    )
    dropped = lateness.dropped_by_stream(events, emitted, "2026-03-02 12:30:00").collect()
    assert {(r["msg_offset"], r["window_dropped"]) for r in dropped} == {(1, 2), (2, 2)}
    assert read.value == 3
