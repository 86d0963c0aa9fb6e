"""The session archive and the stored summaries of active users."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionkit import config
from sessionkit.operators import rollup
from sessionkit.plans import archive_job, jobs, oracles
from sessionkit.sinks import archive
from sessionkit.sinks.session_table import FileSessionTable
from sessionkit.sinks.user_sketches import UserSketches

from .compare import duck_rows
from .conftest import data_dir
from .helpers import event_json, messages_df, sessions_df, ts
from .test_session_table import actions, session

FIRST, SECOND = ts("2026-03-01 23:55:00"), ts("2026-03-02 00:00:00")


def archived(spark, path):
    return {(r["user_id"], str(r["day"])): r["total_actions"] for r in archive.read_archive(spark, path).collect()}


def test_a_day_of_the_archive_is_not_read_by_one_task(spark):
    rows = sessions_df(spark, [session(1, 1, start=FIRST), session(2, 2, start=SECOND)])
    stored = config.materialize(rows.withColumn("day", F.to_date("session_start")), "days")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as for tables too large to be broadcast unasked
    try:
        found = archive.same_days(stored, stored.where("user_id = 2"))
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert [r["user_id"] for r in found.collect()] == [2]
    finally:
        spark.conf.set(key, before)


def test_a_stopped_move_can_be_repeated(spark, monkeypatch):
    table, path = FileSessionTable(spark, config.fresh_path(spark, "table")), config.fresh_path(spark, "archive")
    table.upsert(sessions_df(spark, [session(1, 1, start=FIRST), session(2, 2, start=SECOND)]))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(FileSessionTable, "upsert", stop)
        archive.archive_sessions(spark, table, path, "2026-03-02")
    assert archived(spark, path) == {(1, "2026-03-01"): 1} and len(actions(table)) == 2
    both = rollup.user_rollup(archive.all_sessions(spark, table, path))
    assert sorted((r["user_id"], r["actions"]) for r in both.collect()) == [(1, 1), (2, 2)]
    for _ in range(2):
        assert archive_job.main(["--before", "2026-03-02", "--table-root", table.root, "--archive", path]) == 0
        assert archived(spark, path) == {(1, "2026-03-01"): 1} and actions(table) == {(2, "phone"): 2}
    # A backfill brings the day back with another value and a new session.
    table.upsert(sessions_df(spark, [session(1, 7, start=FIRST), session(3, 3, start=FIRST)]))
    archive.archive_sessions(spark, table, path, "2026-03-03")
    assert archived(spark, path) == {(1, "2026-03-01"): 7, (3, "2026-03-01"): 3, (2, "2026-03-02"): 2}
    files = {r["f"] for r in spark.read.parquet(path).where("day = '2026-03-01'").select(F.input_file_name().alias("f")).collect()}
    table.upsert(sessions_df(spark, [session(4, 4, start=SECOND)]))
    archive.archive_sessions(spark, table, path, "2026-03-03")
    assert files <= {r["f"] for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).collect()}
    assert actions(table) == {}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_lie_within_two_percent(spark, scale):
    d = data_dir(scale)
    found = {(r["range_start"], r["range_end"]): r for r in jobs.active_users_any_range(spark, d).collect()}
    expected = duck_rows(d, oracles.ACTIVE_USERS_PER_RANGE_SQL)[1]
    assert len(found) == len(expected) == 28
    for start, end, events, users in expected:
        row = found[start, end]
        assert row["events"] == events and abs(row["users_estimate"] - users) <= 0.02 * users


def test_records_count_once_however_often_they_are_loaded(spark):
    def events(*users, hour=10):
        return [event_json(u, "search", f"2026-03-02T{hour}:10:00.000", "phone") for u in users]

    sketches = UserSketches(spark, config.fresh_path(spark, "sketches"))
    hours = [dt.datetime(2026, 3, 2, h, tzinfo=dt.timezone.utc) for h in (9, 10, 11, 12)]
    ranges = [(hours[0], hours[1]), (hours[1], hours[2]), (hours[1], hours[3]), (hours[1], hours[3])]

    def counts():
        rows = sketches.active_users(ranges).orderBy("range_start", "range_end").collect()
        return [(r["events"], r["users_estimate"]) for r in rows]

    assert counts() == [(0, 0)] * 3
    first = [*events(1, 2, 2), "junk"]
    for _ in range(2):
        sketches.load(messages_df(spark, first))
        assert counts() == [(0, 0), (3, 2), (3, 2)]
    sketches.load(messages_df(spark, [*first, *events(2, 3, hour=11)]))
    assert counts() == [(0, 0), (3, 2), (5, 3)]
    sketches.load(messages_df(spark, events(4), partition=1))
    assert counts() == [(0, 0), (4, 3), (6, 4)]
    assert sketches.active_users([]).count() == 0
