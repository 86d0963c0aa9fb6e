"""Jobs that correct what is stored: late events, erased users, device spellings, rejected records.

Each can be stopped at any point and run again with the same end result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import config
from ..operators import corrections, rollup
from ..operators.decode import classify_messages
from ..operators.publish import event_message
from ..schemas import ROLLUP
from ..sinks.files import erase_rollup_users, write_rollup_dataset
from ..sinks.run_journal import RunJournal
from ..sinks.session_table import FileSessionTable, JdbcSessionTable

#: What a correction plans: the roll-up windows it will rewrite.
WINDOWS = T.StructType([ROLLUP["window_start"]])
#: What a repair plans: the messages it will publish, and the records they come from.
REPAIRED = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def correct_late_data(
    computed: DataFrame, table: FileSessionTable | JdbcSessionTable, dataset: str, journal: RunJournal
) -> None:
    """Bring the session table and the roll-up data set in line with the sessions ``computed`` from all events.

    Only sessions that are new or differ are written to the table, and only
    their windows are replaced in the data set. The windows are written down
    first: once the sessions are merged, nothing else tells which windows are out
    of date, so a run that was stopped in between leaves them to the next.
    """
    changed = config.materialize(corrections.changed_sessions(table.read(), computed), "changed-sessions")
    run = journal.plan(corrections.rollup_windows(changed))
    if run:
        table.upsert(changed, 0, writer=run)
    unfinished = journal.unfinished()
    if unfinished:
        windows = journal.rows(unfinished).distinct()
        affected = corrections.sessions_in_windows(table.read(), windows)
        write_rollup_dataset(rollup.user_rollup(affected, "exactly_one"), dataset, replace="windows")
        for name in unfinished:
            journal.finish(name)


def erase_users(spark: SparkSession, table: FileSessionTable, dataset: str, users: Iterable[int]) -> dict[str, int]:
    """Remove users from the session table and the roll-up data set; returns the rows removed from each."""
    users = set(users)
    return {"sessions": table.erase_users(users), "rollup": erase_rollup_users(spark, dataset, users)}


def unify_devices(table: FileSessionTable) -> None:
    """Rewrite sessions so that each device has one text, merging those that were apart by spelling alone.

    The new sessions and the removal of the old ones are one write, so no
    reader sees a session twice or not at all.
    """
    sessions = table.read()
    spellings = config.materialize(corrections.device_spellings(sessions), "device-spellings")
    merged, replaced = corrections.unified_sessions(sessions, spellings)
    table.upsert(merged, deleted=replaced)


def repair_rejected(messages: DataFrame, journal: RunJournal, publish: Callable[[DataFrame, str], None]) -> DataFrame:
    """Publish rejected records again whose only fault is how their event time is written.

    ``publish(messages, name)`` gets each run's messages, and the same name again
    if the run was stopped before it was recorded as done; files are then
    replaced, while a topic may get the same texts twice. A record is published by one run only.
    Returns everything published so far.
    """
    record = ["msg_partition", "msg_offset"]
    events = corrections.repaired_events(classify_messages(messages))
    repaired = events.select(*record, "event_time", event_message().alias("value"))
    journal.plan(repaired.join(journal.rows(journal.names()), record, "left_anti"))
    for name in journal.unfinished():
        publish(journal.rows([name]), name)
        journal.finish(name)
    return journal.rows(journal.names())
