"""A clean topic for other consumers: valid events once each, rejects apart.

Producers send some payloads again, and events carry no id, so a resend is
known by its text alone. Nothing is dropped for being late: what expires is the
memory of texts, and it expires by arrival, not by event time.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import config
from ..operators.decode import classify_messages
from ..operators.publish import event_message
from .sessions import _start, _writer

# The code runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How much later, by arrival, a resend is still recognised. Resends come within
#: an hour; the rest allows for partitions that are read at different speeds.
REMEMBER_SECONDS = 2 * 3600
#: Into how many parts the memory of texts is split. A new query fixes it for good.
BUCKETS = 1024

RECORDS = "bucket int, digest binary, arrival long, msg_partition int, msg_offset long, msg_key string, value string, reason string"
OUTPUT = "msg_partition int, msg_offset long, msg_key string, value string, reason string"
#: Per bucket: the texts' SHA-256 digests, when each was last seen, and the latest arrival.
MEMORY = "digests binary, seen binary, latest long"


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops repeated texts within a batch, so that a text sent without end isn't shuffled to one task whole."""
    for batch in batches:
        places = pa.table({"digest": batch.column("digest"), "place": np.arange(batch.num_rows)})
        valid = places.filter(pc.is_null(batch.column("reason")))
        first = valid.group_by("digest").aggregate([("place", "min")])["place_min"].to_numpy()
        rejected = np.flatnonzero(pc.is_valid(batch.column("reason")).to_numpy(zero_copy_only=False))
        yield batch.take(pa.array(np.sort(np.concatenate([first, rejected]).astype(np.int64))))


def forget_resends(remember_seconds: int) -> Callable[[tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The stateful step: passes on rejects, and valid messages whose text isn't remembered."""

    def step(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen: dict[bytes, int] = {}  # a lookup costs the same however many texts are remembered
        latest = 0
        if state.exists:
            digests, times, latest = state.get
            seen = dict(zip(np.frombuffer(digests, "V32").tolist(), np.frombuffer(times, np.int64).tolist(), strict=True))
        for frame in frames:
            latest = max(latest, int(frame["arrival"].max()))
            valid = frame["reason"].isna().to_numpy()
            new = np.zeros(len(frame), bool)
            texts = frame["digest"].to_numpy()
            for at in np.flatnonzero(valid):
                new[at] = texts[at] not in seen
                # A text seen again is remembered from now on; a resend may be sent again.
                seen[texts[at]] = latest
            yield frame.loc[new | ~valid, ["msg_partition", "msg_offset", "msg_key", "value", "reason"]]
        kept = {digest: time for digest, time in seen.items() if time >= latest - remember_seconds * 1000}
        state.update((b"".join(kept), np.array(list(kept.values()), np.int64).tobytes(), latest))

    return step


def clean_messages(messages: DataFrame, remember_seconds: int = REMEMBER_SECONDS, buckets: int = BUCKETS) -> DataFrame:
    """The messages to publish (msg_key, value), and rejects with their reason and value unchanged.

    Every rejected record passes. Of the valid messages with the same payload
    text, the first to arrive passes, as the event in the producer's format under
    its user's key; different texts are never taken for one. Texts are
    remembered by digest in ``buckets`` groups of keyed state, so a batch updates
    its buckets, not one state row per message.
    """
    classified = classify_messages(messages)
    valid = F.col("reason").isNull()
    digest = F.unhex(F.sha2("value", 256))
    records = classified.select(
        F.pmod(F.xxhash64("value"), F.lit(int(buckets))).cast("int").alias("bucket"),
        digest.alias("digest"),
        F.unix_millis("msg_timestamp").alias("arrival"),
        "msg_partition",
        "msg_offset",
        F.when(valid, F.col("user_id").cast("string")).alias("msg_key"),
        F.when(valid, event_message()).otherwise(F.col("value")).alias("value"),
        "reason",
    )
    return (
        records.mapInArrow(_first_of_each, RECORDS)
        .groupBy("bucket")
        .applyInPandasWithState(
            forget_resends(remember_seconds), OUTPUT, MEMORY, "append", GroupStateTimeout.NoTimeout
        )
    )


def start_clean_topic(
    messages: DataFrame,
    publish: Callable[[DataFrame, str], None],
    publish_rejects: Callable[[DataFrame, str], None],
    checkpoint: str,
    available_now: bool = True,
    trigger_interval: str = config.TRIGGER_INTERVAL,
    remember_seconds: int = REMEMBER_SECONDS,
) -> StreamingQuery:
    """Clean a message stream into two outputs.

    ``publish`` gets each batch's (msg_key, value), ``publish_rejects`` its
    (msg_partition, msg_offset, value, reason), both with a name that a repeated
    batch has again, so that files can be replaced. A topic may get a batch
    twice after a failure; its messages are then the same texts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            name = f"{config.query_id(batch.sparkSession)}-{batch_id:012d}"
            publish(batch.where("reason IS NULL").select("msg_key", "value"), name)
            publish_rejects(
                batch.where("reason IS NOT NULL").select("msg_partition", "msg_offset", "value", "reason"), name
            )
        finally:
            batch.unpersist()

    cleaned = clean_messages(messages, remember_seconds)
    writer = _writer(cleaned, checkpoint, available_now, trigger_interval).foreachBatch(write)
    return _start(writer, messages.sparkSession)
