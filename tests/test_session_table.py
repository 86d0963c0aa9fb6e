"""The file session table: one order for all writers, whole writes, deletions and erasure."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionkit import config
from sessionkit.schemas import SESSIONS
from sessionkit.sinks import session_table
from sessionkit.sinks.commit_log import CommitLog, new_name
from sessionkit.sinks.session_table import FileSessionTable

from .helpers import sessions_df, ts

NOON = ts("2025-07-24 12:00:00")


def session(user, actions, device="phone", start=NOON):
    end = start + dt.timedelta(minutes=5)
    return (user, f"{user}_{start:%Y%m%d%H%M%S}", start, end, device, "5 MINUTE", False, False, actions)


def actions(table):
    """(user, device) to action count, as the table reads now."""
    rows = table.read().collect()
    found = {(r["user_id"], r["device"]): r["total_actions"] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture
def table(spark):
    return FileSessionTable(spark, config.fresh_path(spark, "session-table"))


def based(spark, rows):
    """A table over a base of ``rows``."""
    base = config.fresh_path(spark, "session-base")
    sessions_df(spark, rows).write.parquet(base)
    return FileSessionTable(spark, config.fresh_path(spark, "session-table"), base=base)


def test_one_large_write_is_read_by_many_tasks(spark, table):
    table.upsert(sessions_df(spark, [session(user, 1) for user in range(400)]))
    read = table.read()
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(write" not in plan
    sizes = [len(part) for part in read.rdd.glom().collect()]
    assert sum(sizes) == 400 and max(sizes) < 100


def test_a_larger_table_is_read_in_more_parts(spark, table, monkeypatch):
    monkeypatch.setattr(session_table, "PART_ROWS", 20)
    table.upsert(sessions_df(spark, [session(user, 1) for user in range(400)]))
    sizes = [len(part) for part in table.read().rdd.glom().collect()]
    assert sum(sizes) == 400
    assert max(sizes) < 400 / int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_the_last_write_wins_whoever_made_it(spark, table):
    table.upsert(sessions_df(spark, [session(1, 1), session(2, 1)]), 0, writer="stream")
    table.upsert(sessions_df(spark, [session(1, 3)]))  # a backfill with a session that isn't over
    table.upsert(sessions_df(spark, [session(1, 50)]), 1, writer="stream")
    assert actions(table) == {(1, "phone"): 50, (2, "phone"): 1}


def test_backfills_do_not_erase_each_other(spark, table):
    table.upsert(sessions_df(spark, [session(1, 1)]), 0)
    table.upsert(sessions_df(spark, [session(2, 2)]), 0)
    assert actions(table) == {(1, "phone"): 1, (2, "phone"): 2}


def test_a_repeated_batch_keeps_its_place(spark, table):
    batch = sessions_df(spark, [session(1, 5), session(2, 5)])
    table.upsert(batch, 7, writer="stream")
    table.upsert(sessions_df(spark, [session(1, 9)]))
    table.upsert(batch, 7, writer="stream")
    assert actions(table) == {(1, "phone"): 9, (2, "phone"): 5}
    table.upsert(batch, 7, writer="stream on a new checkpoint")
    assert actions(table) == {(1, "phone"): 5, (2, "phone"): 5}


def test_deleted_sessions_stay_away_until_written_again(spark):
    table = based(spark, [session(1, 1), session(2, 1), session(3, 1)])
    table.upsert(sessions_df(spark, [session(4, 4)]), deleted=sessions_df(spark, [session(1, 0), session(2, 0)]))
    assert actions(table) == {(3, "phone"): 1, (4, "phone"): 4}
    table.upsert(sessions_df(spark, [session(2, 8)]))
    assert actions(table) == {(2, "phone"): 8, (3, "phone"): 1, (4, "phone"): 4}
    folded = table.compact(config.fresh_path(spark, "base"), config.fresh_path(spark, "session-table"))
    assert actions(folded) == actions(table)


def test_readers_see_no_unfinished_write(spark, table, monkeypatch):
    table.upsert(sessions_df(spark, [session(1, 1)]))
    monkeypatch.setattr(CommitLog, "add", lambda *args, **kwargs: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        table.upsert(sessions_df(spark, [session(1, 2), session(2, 2)]), 3, writer="stream")
    assert actions(table) == {(1, "phone"): 1}
    monkeypatch.undo()
    table.upsert(sessions_df(spark, [session(1, 2), session(2, 2)]), 3, writer="stream")
    assert actions(table) == {(1, "phone"): 2, (2, "phone"): 2}


def test_empty_writes_and_tables(spark, table):
    assert table.read().collect() == [] and table.read().schema == SESSIONS
    table.upsert(sessions_df(spark, []), 0, writer="stream")
    assert table.log.writes() == [] and table.erase_users([1]) == 0


def test_writes_at_the_same_moment_have_one_order(spark):
    log = CommitLog(spark, config.fresh_path(spark, "log"))
    late, early = sorted([new_name(), new_name()], reverse=True)
    log.add(late)
    # As if both writers had looked at the log before either was finished.
    spark.createDataFrame([(1, None, None, {})], "number long, writer string, batch long, replaced map<string,string>").write.json(
        f"{log.path}/name={early}"
    )
    log.add("w-last")
    assert [w.name for w in log.writes()] == [early, late, "w-last"]


def stored_users(spark, table):
    """Users in any file under the table's folder, read or not."""
    rows = spark.read.option("recursiveFileLookup", "true").schema("user_id int").parquet(f"{table.root}/rows")
    return {r["user_id"] for r in rows.collect()} - {None}


def test_erased_users_leave_no_row_in_any_file(spark):
    table = based(spark, [session(1, 1), session(2, 1), session(3, 1)])
    table.upsert(sessions_df(spark, [session(1, 5), session(4, 4)]), 0, writer="stream")
    table.upsert(sessions_df(spark, [session(4, 6)]), 1, writer="stream")
    table.upsert(sessions_df(spark, [session(1, 7, "tablet")]))
    table.upsert(sessions_df(spark, []), deleted=sessions_df(spark, [session(3, 0)]))
    with pytest.raises(ValueError, match="own_base"):
        table.erase_users([1])
    table.own_base()
    untouched = [w.name for w in table.log.writes() if w.batch == 1]
    before = actions(table)
    assert before == {(1, "phone"): 5, (1, "tablet"): 7, (2, "phone"): 1, (4, "phone"): 6}
    assert table.erase_users([1, 3, 99]) == 2
    assert stored_users(spark, table) == {2, 4}
    assert actions(table) == {(2, "phone"): 1, (4, "phone"): 6}
    assert set(untouched) <= set(table._current()[0])
    assert table.erase_users([1, 3, 99]) == 0 and actions(table) == {(2, "phone"): 1, (4, "phone"): 6}
    table.upsert(sessions_df(spark, [session(4, 0)]), 0, writer="stream")  # a repeated batch stays finished
    assert actions(table)[4, "phone"] == 6


def test_a_stopped_erasure_can_be_repeated(spark, table, monkeypatch):
    table.upsert(sessions_df(spark, [session(1, 1), session(2, 1)]))
    table.upsert(sessions_df(spark, [session(2, 2)]))
    add = CommitLog.add

    def stop_after(self, *args, **kwargs):
        add(self, *args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(CommitLog, "add", stop_after)
    with pytest.raises(RuntimeError, match="stopped"):
        table.erase_users([1])
    assert actions(table) == {(2, "phone"): 2} and 1 in stored_users(spark, table)
    monkeypatch.undo()
    assert table.erase_users([1]) == 0
    assert actions(table) == {(2, "phone"): 2} and stored_users(spark, table) == {2}
