"""Schemas of the topic, the decoded events and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw topic records: one row per message.
MESSAGES = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_timestamp", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Decoded app events, with the position of the record they came from.
EVENTS = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("event_time_raw", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("device", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENTS.fields]

# Records that cannot become events, with the first reason that applies.
QUARANTINE = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE.fields]

# The keyed session table, in its column order.
SESSIONS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("device", T.StringType()),
        T.StructField("session_duration", T.StringType()),
        T.StructField("did_login", T.BooleanType()),
        T.StructField("did_purchase", T.BooleanType()),
        T.StructField("total_actions", T.LongType()),
    ]
)
SESSION_COLUMNS = [f.name for f in SESSIONS.fields]

# The user roll-up, in its column order; window_start is the partition column.
ROLLUP = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("action_made_from_each_device", T.StringType()),
        T.StructField("actions", T.LongType()),
        T.StructField("any_purchase", T.StringType()),
        T.StructField("any_login", T.StringType()),
    ]
)
ROLLUP_COLUMNS = [f.name for f in ROLLUP.fields]

# Consumer-group commits of topic positions.
OFFSET_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("client_host", T.StringType()),
    ]
)
