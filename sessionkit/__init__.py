"""sessionkit: user-session analytics on app events with Spark.

Decode JSON app events from a topic (batch or stream), cope with malformed
and late records, compute per-user, per-device session KPIs over tumbling
event-time windows, upsert them into a keyed session table, and roll them up
into cross-device summaries stored as window-partitioned Parquet.

Transforms live in ``sessionkit.operators`` (DataFrame in, DataFrame out),
readers in ``sessionkit.sources``, writers in ``sessionkit.sinks``, streams in
``sessionkit.streaming`` and runnable jobs in ``sessionkit.plans``.
"""

from .operators.decode import classify_messages, decode_messages, quarantine_messages
from .operators.rollup import device_rollup, user_rollup
from .operators.sessions import sessionize

__all__ = [
    "classify_messages",
    "decode_messages",
    "device_rollup",
    "quarantine_messages",
    "sessionize",
    "user_rollup",
]
