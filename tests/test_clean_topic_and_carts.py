"""Streams that keep their own memory: the clean topic and abandoned carts, over restarts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from sessionkit import config
from sessionkit.operators.publish import event_message
from sessionkit.plans import clean_topic_job, jobs, oracles
from sessionkit.schemas import MESSAGES
from sessionkit.sources import topic
from sessionkit.streaming import clean_topic

from .compare import duck_rows, normalized
from .conftest import data_dir
from .helpers import event_json, ts

NOON = ts("2025-07-24 12:00:00")


class Topic:
    """A topic that gets records in steps, each read by a query that then stops."""

    def __init__(self, spark):
        self.spark, self.path, self.offset = spark, config.fresh_path(spark, "topic"), 0

    def add(self, values, minute, partition=0):
        """Records that arrive ``minute`` minutes after noon."""
        rows = [(partition, self.offset + i, NOON + dt.timedelta(minutes=minute), None, v) for i, v in enumerate(values)]
        self.offset += len(values)
        self.spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(self.path)

    def stream(self):
        return topic.read_message_stream(self.spark, self.path)


def at(user, action, clock, device="phone"):
    return event_json(user, action, f"2025-07-24T{clock}", device)


def test_resends_are_removed_across_restarts(spark):
    source, checkpoint = Topic(spark), config.fresh_path(spark, "checkpoint")
    clean, rejects = {}, {}

    def keep(outputs):
        return lambda messages, name: outputs.update({name: [tuple(r) for r in messages.collect()]})

    def run():
        clean_topic.start_clean_topic(source.stream(), keep(clean), keep(rejects), checkpoint).awaitTermination()
        return Counter(row for rows in clean.values() for row in rows)

    one, two = at(7, "search", "11:59:59.000"), at(7, "search", "11:59:59.000", "tablet")
    source.add([one, two, one, "junk", "junk", None], 0)
    assert run() == {("7", one): 1, ("7", two): 1}
    # An hour later: a resend, the same event in another writing, and a valid event from long ago.
    other_writing = event_json(7, "search", "2025-07-24T11:59:59.000", "phone", spaced=False)
    old = at(8, "login", "00:00:00.000").replace("2025", "2001")
    source.add([one, other_writing, old, "junk"], 60)
    assert run() == {("7", one): 2, ("7", two): 1, ("8", old): 1}
    # A slower partition still brings its resends and events of noon.
    late = at(9, "login", "12:00:01.000")
    source.add([two, late], 1, partition=1)
    assert run()["9", late] == 1 and run()["7", two] == 1
    found = Counter((value, reason) for rows in rejects.values() for _, _, value, reason in rows)
    assert found == {("junk", "malformed"): 3, (None, "malformed"): 1}


class Memory:
    """Stands in for the state of one bucket."""

    def __init__(self):
        self.get, self.exists = None, False

    def update(self, value):
        self.get, self.exists = value, True


def test_texts_are_forgotten_by_arrival():
    step, state = clean_topic.forget_resends(3600), Memory()

    def passes(minute, *texts):
        frame = pd.DataFrame({"digest": [t.encode().ljust(32) for t in texts], "arrival": minute * 60_000, "value": texts})
        frame = frame.assign(reason=None, msg_partition=0, msg_offset=0, msg_key="1")
        return [v for out in step((0,), [frame], state) for v in out["value"]]

    assert passes(0, "a", "b", "a") == ["a", "b"]
    assert passes(59, "a", "c") == ["c"]
    assert passes(61, "d") == ["d"]  # forgets b, last seen 61 minutes ago
    assert len(state.get[0]) == 3 * 32
    assert passes(118, "a", "b") == ["b"]
    assert passes(10, "a", "e", "e") == ["e"]  # a record that arrived long before the others


def test_a_message_renders_its_event_time_once(spark):
    assert str(event_message()).count("unix_seconds") == 1
    row = spark.range(1).selectExpr("7 user_id", "'a' action", "'b' device", "CAST(NULL AS timestamp) event_time")
    assert row.select(event_message()).first()[0] == '{"user_id": 7, "action": "a", "event_time_raw": null, "device": "b"}'


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_messages_are_the_events_without_resends(spark, scale):
    d = data_dir(scale)
    cleaned = jobs.stream_clean_topic(spark, d).selectExpr(
        "0 AS msg_partition", "0L AS msg_offset", "now() AS msg_timestamp", "msg_key", "value"
    )
    assert cleaned.where("msg_key IS DISTINCT FROM get_json_object(value, '$.user_id')").isEmpty()
    columns = ["user_id", "action", "event_time_raw", "event_time", "device"]
    events = jobs.decode.decode_messages(cleaned).select(*columns).collect()
    expected = duck_rows(d, f"SELECT {', '.join(columns)} FROM ({oracles.CLEAN_MESSAGE_EVENTS_SQL})")[1]
    assert normalized(events) == normalized(expected) and len(events) == cleaned.count()


def test_clean_topic_job_from_the_command_line(spark):
    source = Topic(spark)
    source.add([at(7, "search", "11:59:59.000"), "junk"], 0)
    clean, rejects, checkpoint = (config.fresh_path(spark, name) for name in ("clean", "rejects", "checkpoint"))
    given = ["--topic-path", source.path, "--clean-to", clean, "--rejects-to", rejects, "--checkpoint", checkpoint]
    for _ in range(2):
        assert clean_topic_job.main([*given, "--available-now"]) == 0
        assert [r["msg_key"] for r in spark.read.parquet(clean).collect()] == ["7"]
        assert [(r["value"], r["reason"]) for r in spark.read.parquet(rejects).collect()] == [("junk", "malformed")]


def test_rejects_travel_to_a_topic_with_their_reason(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    sent = []
    # Stands in for the Kafka connector; no broker runs in the tests.
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: sent.append(self._df))
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, source: self)
    args = clean_topic_job.parse_args(
        ["--kafka-servers", "b:9092", "--clean-to", "clean", "--rejects-to", "rejects", "--checkpoint", "c"]
    )
    publish = clean_topic_job.publisher(args, args.rejects_to)
    publish(spark.createDataFrame([(0, 1, "junk", "malformed")], "msg_partition int, msg_offset long, value string, reason string"), "b")
    row = sent[0].first()
    assert (row["key"], row["value"], row["headers"]) == (None, "junk", [("reason", b"malformed")])
