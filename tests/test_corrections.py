"""Corrections of stored data, each stopped halfway and repeated."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionkit import config
from sessionkit.operators import decode, rollup
from sessionkit.plans import correction_job, corrections, jobs, oracles
from sessionkit.sinks import files
from sessionkit.sinks.run_journal import RunJournal
from sessionkit.sinks.session_table import FileSessionTable
from sessionkit.sources import tables

from .compare import duck_rows, normalized
from .conftest import data_dir
from .helpers import event_json, messages_df, sessions_df, ts
from .test_session_table import actions, session


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_late_data_stopped_between_the_two_writes(spark, monkeypatch):
    ten, noon = ts("2025-07-24 10:00:00"), ts("2025-07-24 12:00:00")
    table = FileSessionTable(spark, config.fresh_path(spark, "table"))
    before = sessions_df(spark, [session(1, 2, start=ten), session(1, 3, start=noon), session(2, 4, start=noon)])
    table.upsert(before)
    dataset = config.fresh_path(spark, "rollup")
    # The data set disagrees with the table at ten, which no late event touches.
    stale = rollup.user_rollup(before, "exactly_one").withColumn(
        "actions", F.when(F.col("window_start") == F.lit(ten), 99).otherwise(F.col("actions"))
    )
    files.write_rollup_dataset(stale, dataset)
    journal = RunJournal(spark, config.fresh_path(spark, "journal"), corrections.WINDOWS)
    late = sessions_df(spark, [session(1, 2, start=ten), session(1, 3, start=noon), session(2, 5, start=noon), session(3, 1, start=noon)])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(corrections, "write_rollup_dataset", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        corrections.correct_late_data(late, table, dataset, journal)
    merged = table.read()
    assert rows_of(merged) == rows_of(late)
    assert {r["actions"] for r in tables.read_rollup_dataset(spark, dataset).collect()} == {99, 3, 4}
    monkeypatch.undo()
    for _ in range(2):
        corrections.correct_late_data(late, table, dataset, journal)
        found = {(r["user_id"], r["window_start"]): r["actions"] for r in tables.read_rollup_dataset(spark, dataset).collect()}
        assert found == {(1, ten): 99, (1, noon): 3, (2, noon): 5, (3, noon): 1}
    assert len(journal.names()) == 1 and len(table.log.writes()) == 2


def test_only_changed_sessions_are_written(spark):
    d = data_dir("odd")
    table = jobs._session_table(spark, d, "table")
    journal = RunJournal(spark, config.fresh_path(spark, "journal"), corrections.WINDOWS)
    dataset = config.fresh_path(spark, "rollup")
    files.write_rollup_dataset(jobs._rollup_store(spark, d), dataset)
    corrections.correct_late_data(jobs.session_kpis(spark, d), table, dataset, journal)
    changed = rows_of(spark.read.parquet(f"{table.root}/rows").select(*config.SESSION_KEY))
    expected = duck_rows(d, f"SELECT user_id, device, session_start, session_end FROM ({oracles.BACKFILL_CHANGES_SQL})")[1]
    assert normalized(changed.elements()) == normalized(expected)


def test_erased_users_leave_no_rollup_file(spark):
    noon, two = ts("2025-07-24 12:00:00"), ts("2025-07-24 14:00:00")
    sessions = [session(1, 1, start=noon), session(2, 2, start=noon), session(1, 3, start=two), session(3, 1, start=ts("2025-07-24 16:00:00"))]
    roll = rollup.user_rollup(sessions_df(spark, sessions), "exactly_one")
    dataset = config.fresh_path(spark, "rollup")
    files.write_rollup_dataset(roll.unionByName(roll.where("user_id = 2")), dataset)  # with a repeated row

    def parts():
        found = spark.read.parquet(dataset).select("user_id", F.input_file_name().alias("file")).collect()
        return {r["file"]: r["user_id"] for r in found}

    untouched = {file for file, user in parts().items() if user == 3}
    assert files.erase_rollup_users(spark, dataset, [1, 77]) == 2
    left = tables.read_rollup_dataset(spark, dataset)
    assert rows_of(left.select("user_id", "window_start")) == {(2, noon): 2, (3, ts("2025-07-24 16:00:00")): 1}
    assert untouched <= set(parts())
    every_file = spark.read.option("recursiveFileLookup", "true").schema("user_id int").parquet(dataset)
    assert {r["user_id"] for r in every_file.collect()} == {2, 3}
    assert files.erase_rollup_users(spark, dataset, [1, 77]) == 0 and left.count() == 3


def test_devices_are_unified_once(spark):
    table = FileSessionTable(spark, config.fresh_path(spark, "table"))
    apart = [session(1, 2, "Slate Air"), session(1, 3, " slate  air"), session(2, 4, "Slate Air"), session(3, 5, "SLATE AIR"), session(3, 1, "phone")]
    table.upsert(sessions_df(spark, apart))
    table.upsert(sessions_df(spark, [(4, None, *apart[0][2:4], "slate air", None, None, True, None)]))
    expected = {(1, "Slate Air"): 5, (2, "Slate Air"): 4, (3, "Slate Air"): 5, (3, "phone"): 1, (4, "Slate Air"): None}
    for _ in range(2):
        corrections.unify_devices(table)
        assert actions(table) == expected
    assert len(table.log.writes()) == 3  # the second run had nothing to write
    row = next(r for r in table.read().collect() if r["user_id"] == 4)
    assert (row["session_id"], row["did_login"], row["did_purchase"]) == (None, None, True)


TIMES = {
    "2026-03-02 10:00:00": "2026-03-02T10:00:00.000",
    "2026-03-02T10:00:00Z": "2026-03-02T10:00:00.000",
    "2026-03-02T10:00:00.98765": "2026-03-02T10:00:00.987",
    "2026-03-02 10:00:00.5Z": "2026-03-02T10:00:00.500",
    "2026-02-30T10:00:00.000": None,
    "2026-03-02T10:00:00.": None,
    "2026-03-02T10:00:00.1234567891": None,
    "2026-03-02  10:00:00": None,
    "2026-03-02T10:00:00+01:00": None,
    "٢٠٢٦-03-02T10:00:00": None,
    "2026-03-02T10:00:00.000": None,  # nothing to repair
}


def test_repairs_are_published_once(spark, monkeypatch):
    values = [event_json(7, "search", raw, 'Slate "Air"') for raw in TIMES] + [event_json(None, "search", "2026-03-02 10:00:00", "phone")]
    messages = messages_df(spark, values)
    journal = RunJournal(spark, config.fresh_path(spark, "repairs"), corrections.REPAIRED)
    out = config.fresh_path(spark, "repaired")

    def publish(rows, name):
        files.write_text_messages(rows, f"{out}/run={name}")

    def published():
        return Counter(r["value"] for r in spark.read.text(out).select("value").collect())

    expected = Counter(event_json(7, "search", time, 'Slate "Air"') for time in TIMES.values() if time)
    monkeypatch.setattr(RunJournal, "finish", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        corrections.repair_rejected(messages, journal, publish)
    assert published() == expected
    monkeypatch.undo()
    for _ in range(2):
        rows = corrections.repair_rejected(messages, journal, publish)
        assert published() == expected and rows.count() == 4
    more = messages_df(spark, [*values, event_json(8, "login", "2026-03-02 11:00:00", "phone")])
    corrections.repair_rejected(more, journal, publish)
    assert published() - expected == {event_json(8, "login", "2026-03-02T11:00:00.000", "phone"): 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repaired_messages_are_the_repairable_records(spark, scale):
    d = data_dir(scale)
    repaired = jobs.repair_rejected_events(spark, d)
    again = repaired.select("msg_partition", "msg_offset", "event_time", F.col("event_time").alias("msg_timestamp"), "value")
    events = decode.decode_messages(again).select("msg_partition", "msg_offset", "user_id", "action", "event_time", "device")
    assert normalized(events.collect()) == normalized(duck_rows(d, oracles.REPAIRED_EVENTS_SQL)[1])
    assert repaired.join(events, ["msg_partition", "msg_offset", "event_time"]).count() == repaired.count() > 0


def test_correction_job_from_the_command_line(spark):
    d = data_dir("sf0.001")
    dataset, root, journal = (config.fresh_path(spark, name) for name in ("rollup", "table", "journal"))
    files.write_rollup_dataset(jobs._rollup_store(spark, d), dataset)
    code = correction_job.main([
        "--topic-path", jobs.table_path(d, "app_messages"), "--table-root", root,
        "--table-base", jobs.table_path(d, "session_store"), "--output", dataset, "--journal", journal,
    ])
    assert code == 0
    found = tables.read_rollup_dataset(spark, dataset).collect()
    assert normalized(found) == normalized(duck_rows(d, oracles.LATE_DATA_CORRECTION_SQL)[1])
    args = correction_job.parse_args(
        ["--kafka-servers", "b", "--jdbc-url", "jdbc:x", "--jdbc-driver", "a.Driver", "--output", "o", "--journal", "j"]
    )
    assert (args.topic, args.jdbc_driver) == ("app_events", "a.Driver")
