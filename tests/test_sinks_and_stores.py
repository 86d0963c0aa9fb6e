"""Sinks and stores: exact message format, CSV round trip, keyed merge, partition replacement."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import types as T

from sessionkit import config
from sessionkit.operators import decode, rollup, stores
from sessionkit.operators.publish import encode_events
from sessionkit.plans import jobs
from sessionkit.sinks import files
from sessionkit.sinks.session_table import FileSessionTable, merge_statement, postgres_upsert_statement
from sessionkit.sources import tables

from .conftest import data_dir
from .helpers import event_json, messages_df, sessions_df, ts

# Made-up device and action texts with quotes, backslashes, control
# characters, non-ASCII and a character above U+FFFF.
ODD_TEXTS = ['Slate "Air"', "back\\slash", "tab\there\nnewline", "Lumière Tab", "emoji \U0001F600", "\u0007bell", " a, b "]


def test_published_messages_use_the_producer_format(spark):
    values = [event_json(i, t, f"2026-03-02T00:00:0{i}.120", t) for i, t in enumerate(ODD_TEXTS)]
    values.append(event_json(9, None, "2026-03-02T00:00:09.000", "phone"))
    events = decode.decode_messages(messages_df(spark, values))
    published = encode_events(events.orderBy("msg_offset")).collect()
    expected = [
        json.dumps({"user_id": i, "action": t, "event_time_raw": f"2026-03-02T00:00:0{i}.120", "device": t})
        for i, t in enumerate(ODD_TEXTS)
    ] + [json.dumps({"user_id": 9, "action": None, "event_time_raw": "2026-03-02T00:00:09.000", "device": "phone"})]
    assert [r["value"] for r in published] == expected
    assert all(r["msg_key"] is None for r in published)


def test_published_messages_decode_to_the_same_events(spark):
    d = data_dir("odd")
    events = jobs.decode_messages(spark, d).drop("msg_partition", "msg_offset")
    again = decode.decode_messages(
        jobs.publish_events(spark, d)
        .selectExpr("0 AS msg_partition", "monotonically_increasing_id() AS msg_offset",
                    "CAST(NULL AS TIMESTAMP) AS msg_timestamp", "msg_key", "value")
    ).drop("msg_partition", "msg_offset")
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, events.collect()))


def test_csv_round_trip_keeps_texts_and_nulls(spark):
    rows = [(1, None), (2, ""), (3, '"'), (4, "x,y"), (5, "  padded  ")] + [(10 + i, t) for i, t in enumerate(ODD_TEXTS)]
    schema = T.StructType([T.StructField("user_id", T.IntegerType()), T.StructField("action", T.StringType())])
    out = config.fresh_path(spark, "csv-test")
    files.write_csv(spark.createDataFrame(rows, schema), out)
    header = next(f for f in sorted(os.listdir(_local(out))) if f.endswith(".csv"))
    with open(os.path.join(_local(out), header), encoding="utf-8") as fh:
        assert fh.readline() == "user_id,action\n"
    back = files.read_csv(spark, out, schema).collect()
    assert sorted(map(tuple, back), key=lambda r: r[0]) == sorted(rows)


def test_csv_export_matches_events(spark):
    d = data_dir("odd")
    exported = Counter(map(tuple, jobs.export_actions_csv(spark, d).collect()))
    events = Counter(map(tuple, jobs.decode_messages(spark, d).select("user_id", "action").collect()))
    assert exported == events


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _session(user, start, device, n, login=False):
    s = ts(start)
    return (user, f"{user}_{s:%Y%m%d%H%M%S}", s, s.replace(minute=s.minute + 5), device, "5 MINUTE", login, False, n)


def test_merge_replaces_by_key_and_is_idempotent(spark):
    stored = sessions_df(spark, [_session(2, "2025-07-24 12:10:00", "phone", 2), _session(2, "2025-07-24 12:10:00", "Tablet", 1),
                                 _session(123, "2025-07-24 12:00:00", "iPhone", 5)])
    updates = sessions_df(spark, [_session(123, "2025-07-24 12:00:00", "iPhone", 6), _session(7, "2025-07-24 12:00:00", "phone", 1)])
    once = stores.merge_sessions(stored, updates)
    twice = stores.merge_sessions(once, updates)
    got = sorted((r["user_id"], r["device"], r["total_actions"]) for r in once.collect())
    assert got == [(2, "Tablet", 1), (2, "phone", 2), (7, "phone", 1), (123, "iPhone", 6)]
    assert Counter(map(tuple, twice.collect())) == Counter(map(tuple, once.collect()))


def test_file_session_table_replays_a_batch_harmlessly(spark):
    root = config.fresh_path(spark, "table-test")
    table = FileSessionTable(spark, root)
    first = sessions_df(spark, [_session(1, "2025-07-24 12:00:00", "phone", 1)])
    second = sessions_df(spark, [_session(1, "2025-07-24 12:00:00", "phone", 3), _session(2, "2025-07-24 12:05:00", "phone", 2)])
    table.upsert(first, 0)
    table.upsert(second, 1)
    after = sorted(map(tuple, table.read().collect()))
    table.upsert(second, 1)
    assert sorted(map(tuple, table.read().collect())) == after
    assert sorted((r[0], r[8]) for r in after) == [(1, 3), (2, 2)]
    folded = table.compact(config.fresh_path(spark, "table-base"), config.fresh_path(spark, "table-log"))
    assert sorted(map(tuple, folded.read().collect())) == after


def test_merge_statements_name_the_key():
    for sql in (merge_statement("sessions", "sessions_staging"), postgres_upsert_statement("sessions", "sessions_staging")):
        for k in config.SESSION_KEY:
            assert f'"{k}"' in sql
    assert "ON CONFLICT" in postgres_upsert_statement("t", "s")


def _golden_rollup(spark):
    rows = [_session(1, "2025-07-24 12:00:00", "phone", 2), _session(3, "2025-07-24 12:25:00", "phone", 1, True),
            _session(3, "2025-07-24 12:30:00", "phone", 1, True)]
    return rollup.user_rollup(sessions_df(spark, rows), "exactly_one")


def test_dynamic_overwrite_replaces_only_present_windows(spark):
    path = config.fresh_path(spark, "rollup-test")
    files.write_rollup_dataset(_golden_rollup(spark), path)
    assert tables.read_rollup_dataset(spark, path).count() == 3
    late = _golden_rollup(spark).where("window_start >= '2025-07-24 12:30:00'")
    files.write_rollup_dataset(late, path, replace="windows")
    assert tables.read_rollup_dataset(spark, path).count() == 3
    files.write_rollup_dataset(late, path, replace="all")
    assert tables.read_rollup_dataset(spark, path).count() == 1
    assert len([p for p in os.listdir(_local(path)) if p.startswith("window_start=")]) == 1


def test_range_read_prunes_partitions(spark):
    path = config.fresh_path(spark, "rollup-test")
    files.write_rollup_dataset(_golden_rollup(spark), path)
    df = tables.read_rollup_dataset(spark, path, "2025-07-24 12:30:00", "2025-07-24 13:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(window_start" in plan
    assert [r["user_id"] for r in df.collect()] == [3]
    assert df.columns == [f for f in df.columns] and df.columns[1] == "window_start"


def _python_rollup_rules(row):
    """Plain-Python statement of the stored roll-up rules, for comparison."""
    found = []
    start, end = row["window_start"], row["window_end"]
    if (end - start).total_seconds() != 1800 or start.timestamp() % 1800 != 0:
        found.append("bad_window")
    counts = None
    text = row["action_made_from_each_device"]
    try:
        pairs = json.loads(text, object_pairs_hook=list) if text is not None else None
    except ValueError:
        pairs = None
    if isinstance(pairs, list) and all(type(v) is int and v >= 0 for _, v in pairs):
        counts = pairs
    if counts is None:
        found.append("bad_json")
    else:
        if row["actions"] is None or row["actions"] != sum(v for _, v in counts):
            found.append("bad_total")
        keys = [k for k, _ in counts]
        if keys != sorted(keys, key=lambda k: k.encode("utf-8")):
            found.append("unsorted_keys")
    if row["any_purchase"] not in ("Yes", "No") or row["any_login"] not in ("Yes", "No"):
        found.append("bad_flag")
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rollup_store_validation_matches_plain_rules(spark, scale):
    d = data_dir(scale)
    rows = jobs._rollup_store(spark, d).collect()
    expected = Counter()
    seen = Counter()
    for r in rows:
        for rule in _python_rollup_rules(r):
            expected[(r["user_id"], r["window_start"], rule)] += 1
        key = tuple(r)
        if seen[key]:
            expected[(r["user_id"], r["window_start"], "repeated")] += 1
        seen[key] += 1
    got = Counter({(r["user_id"], r["window_start"], r["rule"]): r["rows"] for r in jobs.rollup_store_validation(spark, d).collect()})
    assert got == expected
    assert any(rule == "unsorted_keys" for _, _, rule in got)


def test_golden_sink_steps(spark):
    from pyspark.sql import functions as F

    from .test_decode_and_sessions import _golden_sessions

    sessions = _golden_sessions(spark)
    table = FileSessionTable(spark, config.fresh_path(spark, "golden-table"))
    table.upsert(sessions, 0)
    table.upsert(sessions, 1)
    rows = table.read().collect()
    assert len(rows) == 11 and sum(r["user_id"] == 2 for r in rows) == 2
    table.upsert(sessions.where("user_id = 123").withColumn("total_actions", F.lit(6).cast("long")), 2)
    rows = table.read().collect()
    assert len(rows) == 11 and [r["total_actions"] for r in rows if r["user_id"] == 123] == [6]

    path = config.fresh_path(spark, "golden-rollup")
    roll = rollup.user_rollup(sessions, "exactly_one")
    files.write_rollup_dataset(roll, path)
    assert tables.read_rollup_dataset(spark, path).count() == 7
    late = roll.where("window_start = '2025-07-24 12:30:00'")
    files.write_rollup_dataset(late, path, replace="windows")
    back = tables.read_rollup_dataset(spark, path)
    assert back.count() == 7 and back.select("window_start").distinct().count() == 2
    files.write_rollup_dataset(late, path, replace="all")
    back = tables.read_rollup_dataset(spark, path)
    assert back.count() == 1 and back.select("window_start").distinct().count() == 1


def test_jdbc_upsert_stages_then_merges_once(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from sessionkit.sinks.session_table import JdbcSessionTable

    staged, statements = [], []

    def fake_jdbc(self, url, table, mode=None, properties=None):
        # stands in for the database write; no database runs in the tests
        staged.append((url, table, mode, dict(properties or {})))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    sink = JdbcSessionTable("jdbc:postgresql://db/app", "sessions", {"user": "app"}, statements.append)
    rows = sessions_df(spark, [_session(1, "2025-07-24 12:00:00", "phone", 2)])
    sink.upsert(rows, 0)
    sink.upsert(rows.limit(0), 1)
    assert [(t, m) for _, t, m, _ in staged] == [("sessions_staging", "overwrite")]
    assert "VARCHAR" in staged[0][3]["createTableColumnTypes"]
    assert statements == [postgres_upsert_statement("sessions", "sessions_staging")]


def test_database_records_streaming_batches_with_their_merge(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from sessionkit.sinks.session_table import JdbcSessionTable

    staged, statements = [], []
    # Stands in for the database write; no database runs in the tests.
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, *args, **kwargs: staged.append(self._df.collect()))
    sink = JdbcSessionTable("jdbc:postgresql://db/app", "sessions", {}, statements.append, writes="sessions_writes")
    rows = sessions_df(spark, [_session(1, "2025-07-24 12:00:00", "phone", 2)])
    sink.upsert(rows, 5, writer="query")
    sink.upsert(rows, deleted=sessions_df(spark, [_session(2, "2025-07-24 12:00:00", "phone", 2)]))
    once, deleting = statements
    assert "INSERT INTO sessions_writes (writer, batch) VALUES ('query', 5) ON CONFLICT DO NOTHING" in once
    assert "FROM sessions_staging WHERE EXISTS (SELECT 1 FROM turn) ON CONFLICT" in once and "DELETE" not in once
    assert "DELETE FROM sessions t USING sessions_staging s WHERE" in deleting and "WHERE NOT deleted ON CONFLICT" in deleting
    assert "turn" not in deleting and sorted(r["deleted"] for r in staged[1]) == [False, True]


def test_jdbc_scan_splits_user_id_into_ranges(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    from sessionkit.sources.tables import read_session_table_jdbc

    calls = []
    stored = sessions_df(spark, [_session(5, "2025-07-24 12:00:00", "phone", 1), _session(900, "2025-07-24 12:00:00", "phone", 1)])

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
                  predicates=None, properties=None):
        # stands in for the database read; no database runs in the tests
        calls.append((table, column, lowerBound, upperBound, numPartitions))
        if "MIN(user_id)" in table:
            return spark.createDataFrame([(5, 900)], "lo int, hi int")
        return stored

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    df = read_session_table_jdbc(spark, "jdbc:postgresql://db/app", "sessions", {}, num_partitions=16)
    assert calls[-1] == ("sessions", "user_id", 5, 901, 16)
    assert df.count() == 2


def test_events_are_published_to_a_topic(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    sent = []

    def fake_save(self, *args, **kwargs):
        # stands in for the Kafka connector; no broker runs in the tests
        sent.append(self._df)

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, source: self)
    d = data_dir("sf0.001")
    jobs.publish_to_topic(spark, d, "broker:9092", "app_events", {"kafka.security.protocol": "SSL"})
    assert sent[0].columns == ["key", "value"]
    assert sent[0].count() == jobs.decode_messages(spark, d).count()
