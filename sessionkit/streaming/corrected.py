"""Sessions that late events can still correct, closed by a clock that devices can't push ahead.

A watermarked aggregate gives each session out once and drops what comes later,
and its watermark follows the greatest event time, so one device whose clock is
an hour ahead closes everybody's sessions. Here the clock follows the lesser of
event time and arrival, and a session stays open for corrections after its first
output.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import config
from ..functions.time import bucket_start
from ..operators.decode import decode_messages
from ..operators.sessions import session_id
from ..schemas import SESSION_COLUMNS
from .sessions import _start, _writer

# The code runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How long after its end a session still takes events, by their arrival.
KEEP_SECONDS = 3600
#: How far apart the topic's partitions may be read without losing corrections.
SPREAD_SECONDS = 600

#: Into how many parts the open sessions are split. A new query fixes it for good.
BUCKETS = 256

KEY = ["user_id", "device", "start"]
PARTIAL = (
    "bucket int, user_id int, device string, start long, login boolean, purchase boolean, clock timestamp, events long"
)
#: Per bucket, its open sessions with their totals and last revision, as an Arrow table.
STATE = "open binary"
REVISED = "user_id int, device string, start long, login boolean, purchase boolean, events long, revision int"
OPEN = ["user_id", "device", "start", "login", "purchase", "events", "revision"]


def _partial_sessions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combines each batch's events per session, so that a session of any size is cheap to shuffle.

    A row without a bucket carries the batch's clock, which all events move, also those too late to count.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        events = pa.Table.from_batches([batch])
        grouped = events.filter(pc.field("counts")).group_by(["bucket", *KEY]).aggregate(
            [("login", "any"), ("purchase", "any"), ("clock", "max"), ("counts", "count")]
        )
        clock = pa.table({"clock_max": pa.array([pc.max(events["clock"])], events["clock"].type)})
        names = ["bucket", *KEY, "login_any", "purchase_any", "clock_max", "counts_count"]
        both = pa.concat_tables([grouped.select(names), clock], promote_options="default")
        named = both.rename_columns(["bucket", *KEY, "login", "purchase", "clock", "events"])
        yield from named.combine_chunks().to_batches()


def revise(
    session_seconds: int, delay_seconds: int, hold_seconds: int
) -> Callable[[tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The stateful step: totals of a bucket's sessions, given out when they close and after each correction.

    Spark's watermark trails the clock by ``hold_seconds``, which keeps a session
    until no event can count any more; it closes ``delay_seconds`` after its end.
    """

    def step(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None or pd.isna(key[0]):
            return
        parts = [pa.ipc.open_stream(state.get[0]).read_pandas().assign(changed=False)] if state.exists else []
        if not state.hasTimedOut:
            parts += [frame[OPEN[:-1]].assign(revision=0, changed=True) for frame in frames]
        sessions = pd.concat(parts).groupby(KEY, as_index=False).agg(
            {"login": "max", "purchase": "max", "events": "sum", "revision": "max", "changed": "max"}
        )
        watermark = max(state.getCurrentWatermarkMs(), 0)
        ends = sessions["start"] + session_seconds * 1000
        closes = ends + (delay_seconds - hold_seconds) * 1000
        due = (watermark > 0) & (closes <= watermark) & (sessions["changed"] | (sessions["revision"] == 0))
        sessions["revision"] += due
        yield sessions.loc[due, OPEN]
        still_open = ends >= watermark
        if not still_open.any():
            state.remove()
            return
        table = pa.Table.from_pandas(sessions.loc[still_open, OPEN], preserve_index=False)
        stored = pa.BufferOutputStream()
        with pa.ipc.new_stream(stored, table.schema) as writer:
            writer.write_table(table)
        state.update((stored.getvalue().to_pybytes(),))
        # A timeout fires when the watermark is greater: to give a session out, then to forget it.
        turns = ends.where(sessions["revision"] > 0, closes - 1)[still_open]
        state.setTimeoutTimestamp(max(int(turns.min()), watermark, 1))

    return step


def corrected_sessions(
    messages: DataFrame,
    keep_seconds: int = KEEP_SECONDS,
    delay_seconds: int = config.WATERMARK_SECONDS,
    minutes: int = config.SESSION_MINUTES,
    spread_seconds: int = SPREAD_SECONDS,
) -> DataFrame:
    """Sessions in the table's columns with their ``revision``, from 1; each replaces the one before it.

    An event counts if it arrives less than ``keep_seconds`` after its session's
    end. A session is first given out once the clock is ``delay_seconds`` past its
    end, and again with each batch that holds more of its events. Records
    should be read roughly in order of arrival: a correction can be lost where a
    partition is read more than ``spread_seconds`` behind the others.
    """
    size = minutes * 60
    start = F.unix_millis(bucket_start("event_time", size))
    action = F.col("action")
    events = decode_messages(messages, keep_arrival=True).select(
        F.pmod(F.xxhash64("user_id", "device", start), F.lit(BUCKETS)).cast("int").alias("bucket"),
        "user_id",
        "device",
        start.alias("start"),
        action.eqNullSafe(config.LOGIN_ACTION).alias("login"),
        action.eqNullSafe(config.PURCHASE_ACTION).alias("purchase"),
        F.least("event_time", "msg_timestamp").alias("clock"),
        (F.unix_millis("msg_timestamp") < start + (size + keep_seconds) * 1000).alias("counts"),
    )
    hold = keep_seconds + size + spread_seconds
    revised = (
        events.mapInArrow(_partial_sessions, PARTIAL)
        .withWatermark("clock", f"{hold} seconds")
        .groupBy("bucket")
        .applyInPandasWithState(
            revise(size, delay_seconds, hold), REVISED, STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    begin = F.timestamp_millis("start")
    return (
        revised.withColumns({"session_start": begin, "session_end": F.timestamp_millis(F.col("start") + size * 1000)})
        .withColumnsRenamed({"login": "did_login", "purchase": "did_purchase", "events": "total_actions"})
        .withColumn("session_id", session_id("user_id", "session_start"))
        .withColumn("session_duration", F.lit(config.duration_label(minutes)))
        .select(*SESSION_COLUMNS, "revision")
    )


def start_corrected_sessions(
    sessions: DataFrame,
    upsert: Callable[[DataFrame, int], None],
    history: str,
    checkpoint: str,
    available_now: bool = True,
    trigger_interval: str = config.TRIGGER_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert each revision into the session table and keep all of them in the folder ``history``.

    A repeated batch holds the same revisions and replaces its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{history}/writer={config.query_id(batch.sparkSession)}/batch={batch_id:012d}"
        batch.write.mode("overwrite").parquet(path)
        upsert(batch.sparkSession.read.schema(batch.schema).parquet(path).drop("revision"), batch_id)

    writer = _writer(sessions, checkpoint, available_now, trigger_interval).foreachBatch(write)
    return _start(writer, sessions.sparkSession, state_partitions)


def latest_revisions(history: DataFrame) -> DataFrame:
    """The last revision of every session given out."""
    key = list(config.SESSION_KEY)
    values = [c for c in [*SESSION_COLUMNS, "revision"] if c not in key]
    last = history.groupBy(*key).agg(F.max_by(F.struct(*values), "revision").alias("last"))
    return last.select(*key, "last.*").select(*SESSION_COLUMNS, "revision")
