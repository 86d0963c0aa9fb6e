"""Runnable jobs over a folder of tables, one function per report or job.

Each function takes a SparkSession and the folder holding the tables
(``app_messages.parquet``, ``session_store.parquet``, ``rollup_store.parquet``,
``offset_commits.parquet``) and returns the result as a DataFrame. Jobs that
write (sinks, streams, merges) write under the session's work folder and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..operators import (
    activity,
    balance,
    decode,
    lateness,
    offsets,
    paths,
    returns,
    rollup,
    sessions,
    stores,
    topic_health,
    visits,
)
from ..operators.publish import encode_events
from ..schemas import EVENT_COLUMNS, EVENTS, QUARANTINE
from ..sinks import archive, files
from ..sinks.run_journal import RunJournal
from ..sinks.session_table import FileSessionTable
from ..sinks.user_sketches import UserSketches
from ..sources import tables, topic
from ..streaming import carts, clean_topic, corrected
from ..streaming import sessions as streams
from . import corrections

# Default range of the range-limited jobs, in UTC.
BACKFILL_FROM = "2026-03-02 00:00:00"
BACKFILL_TO = "2026-03-03 00:00:00"
RANGE_READ_FROM = "2026-03-01 00:00:00"
RANGE_READ_TO = "2026-03-02 00:00:00"
# Users that a privacy request names, unless the caller does.
USERS_TO_ERASE = (4242,)
# Every range of whole days of a week, in UTC.
WEEK = [dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in range(2, 10)]
DAY_RANGES = list(combinations(WEEK, 2))


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table (``<name>.parquet``) in the tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _messages(spark: SparkSession, d: str) -> DataFrame:
    config.use_utc(spark)
    return topic.read_messages(spark, table_path(d, "app_messages"), config.topic_partitions(spark))


def _events(spark: SparkSession, d: str, keep_arrival: bool = False) -> DataFrame:
    return decode.decode_messages(_messages(spark, d), keep_arrival=keep_arrival)


def _computed_sessions(spark: SparkSession, d: str) -> DataFrame:
    return sessions.sessionize(_events(spark, d))


def _store(spark: SparkSession, d: str) -> DataFrame:
    config.use_utc(spark)
    return tables.read_session_table(spark, table_path(d, "session_store"))


def _rollup_store(spark: SparkSession, d: str) -> DataFrame:
    config.use_utc(spark)
    return tables.read_rollup_rows(spark, table_path(d, "rollup_store"))


def _commits(spark: SparkSession, d: str) -> DataFrame:
    config.use_utc(spark)
    return tables.read_offset_commits(spark, table_path(d, "offset_commits"))


def _stream(spark: SparkSession, d: str) -> DataFrame:
    config.use_utc(spark)
    return topic.read_message_stream(
        spark, table_path(d, "app_messages"), spread_to=config.topic_partitions(spark)
    )


def _run_stream_to_files(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = config.fresh_path(spark, name)
    query = streams.start_to_files(df, out, config.fresh_path(spark, f"{name}-checkpoint"))
    query.awaitTermination()
    return spark.read.schema(df.schema).parquet(out)


# Decoding and topic health


def decode_messages(spark: SparkSession, d: str) -> DataFrame:
    """Typed events from every record with a usable user, device and event time."""
    return _events(spark, d)


def quarantine_messages(spark: SparkSession, d: str) -> DataFrame:
    """Rejected records with their reason, written to a quarantine folder and read back."""
    out = config.fresh_path(spark, "quarantine")
    decode.quarantine_messages(_messages(spark, d)).write.parquet(out)
    return spark.read.schema(QUARANTINE).parquet(out)


def reject_reason_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rejected records per topic partition and reason, to watch producer health."""
    return decode.reject_reason_counts(_messages(spark, d))


def duplicate_payloads(spark: SparkSession, d: str) -> DataFrame:
    """Payload texts sent more than once, with copies and first and last broker time."""
    return topic_health.duplicate_payloads(_messages(spark, d))


def payload_extra_fields(spark: SparkSession, d: str) -> DataFrame:
    """Top-level payload fields outside the event schema, to catch producer drift early."""
    return topic_health.payload_extra_fields(_messages(spark, d))


def device_name_variants(spark: SparkSession, d: str) -> DataFrame:
    """Device texts that differ only in case, spacing or Unicode form."""
    return topic_health.device_name_variants(_events(spark, d))


def partition_throughput(spark: SparkSession, d: str) -> DataFrame:
    """Records, null values, payload bytes and offsets per partition and arrival hour."""
    return topic_health.partition_throughput(_messages(spark, d))


def ingest_delay_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate percentiles of broker time minus event time per partition and hour."""
    return topic_health.ingest_delay_quantiles(_events(spark, d, keep_arrival=True))


def late_arrival_report(spark: SparkSession, d: str) -> DataFrame:
    """Events a 5-second watermark would drop, taking records in arrival order."""
    return lateness.late_arrival_report(_events(spark, d, keep_arrival=True))


def late_share_per_window(spark: SparkSession, d: str) -> DataFrame:
    """Per 5-minute window, events and how many of them arrived after it closed."""
    return lateness.late_share_per_window(_events(spark, d, keep_arrival=True))


# Activity reports


def action_counts_per_window(spark: SparkSession, d: str) -> DataFrame:
    """Events per exact action text and 5-minute window."""
    return activity.action_counts_per_window(_events(spark, d))


def device_action_mix(spark: SparkSession, d: str) -> DataFrame:
    """Events and distinct users per exact (device, action) pair."""
    return activity.device_action_mix(_events(spark, d))


def hourly_active_users(spark: SparkSession, d: str) -> DataFrame:
    """Exact distinct users and events per UTC hour."""
    return activity.hourly_active_users(_events(spark, d))


def approx_hourly_active_users(spark: SparkSession, d: str) -> DataFrame:
    """Events and a sketch estimate of distinct users per UTC hour."""
    return activity.approx_hourly_active_users(_events(spark, d))


def top_users_per_day(spark: SparkSession, d: str) -> DataFrame:
    """The ten most active users of each UTC day."""
    return activity.top_users_per_day(_events(spark, d))


def approx_heavy_users(spark: SparkSession, d: str) -> DataFrame:
    """Users sending at least 1% of all events, with approximate counts, in one pass."""
    return activity.approx_heavy_users(_events(spark, d))


def active_users_any_range(
    spark: SparkSession, d: str, ranges: Sequence[tuple[dt.datetime, dt.datetime]] = DAY_RANGES
) -> DataFrame:
    """Events and distinct users of any time ranges, answered from stored half-hour summaries."""
    sketches = UserSketches(spark, config.fresh_path(spark, "user-sketches"))
    sketches.load(_messages(spark, d))
    return sketches.active_users(ranges)


def device_share_per_window(spark: SparkSession, d: str) -> DataFrame:
    """Each device text's share of all events per 30-minute window."""
    return activity.device_share_per_window(_events(spark, d))


def user_first_last_seen(spark: SparkSession, d: str) -> DataFrame:
    """Per user: first and last event, events, devices and active days."""
    return activity.user_first_last_seen(_events(spark, d))


# Visits and what users do in them


def inactivity_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Visits per user over all devices, ended by half an hour without activity."""
    return visits.inactivity_sessions(_events(spark, d))


def action_transitions(spark: SparkSession, d: str) -> DataFrame:
    """What users do next after each action within a visit, as counts and shares."""
    return visits.action_transitions(_events(spark, d))


def ad_click_attribution(spark: SparkSession, d: str) -> DataFrame:
    """Each purchase with the user's latest ad click in the 24 hours before it."""
    needed = _events(spark, d).where(F.col("action").isin(visits.CLICK_ACTION, config.PURCHASE_ACTION))
    return visits.ad_click_attribution(config.materialize(needed, "clicks-and-purchases"))


def purchase_funnel(spark: SparkSession, d: str) -> DataFrame:
    """Per UTC day, users who viewed a product, then filled a cart, then bought."""
    return visits.purchase_funnel(_events(spark, d))


def user_retention(spark: SparkSession, d: str) -> DataFrame:
    """Of the users first seen on a day, how many come back on each later day."""
    return visits.user_retention(_events(spark, d))


def frequent_action_paths(spark: SparkSession, d: str) -> DataFrame:
    """Orders of two to five actions that at least one visit in twenty holds."""
    return paths.frequent_action_paths(_events(spark, d))


def user_return_scores(spark: SparkSession, d: str, day: str = "2026-03-08") -> DataFrame:
    """Each user's chance of coming back on ``day``; prints how good the scores were if the topic has that day."""
    of, events = dt.date.fromisoformat(day), _events(spark, d, keep_arrival=True)
    scores = config.materialize(returns.return_scores(events, of), "return-scores")
    quality = returns.score_quality(scores, events, of)
    if quality["share_back"]:
        print(", ".join(f"{name} {value:.3f}" for name, value in quality.items() if value is not None))
    return scores


# Sessions computed from the topic


def session_kpis(spark: SparkSession, d: str) -> DataFrame:
    """Session KPIs per user, device and 5-minute window over all events."""
    return _computed_sessions(spark, d)


def session_action_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per session, events of each exact action text."""
    return sessions.session_action_counts(_events(spark, d))


def user_daily_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Per user and UTC day: sessions, login and purchase sessions, actions."""
    return activity.user_daily_sessions(_computed_sessions(spark, d))


def multi_device_users(spark: SparkSession, d: str) -> DataFrame:
    """Users with sessions on two or more device texts in one 30-minute window."""
    return activity.multi_device_users(_computed_sessions(spark, d))


def purchase_session_share(spark: SparkSession, d: str) -> DataFrame:
    """Share of sessions with a purchase per 30-minute window."""
    return activity.purchase_session_share(_computed_sessions(spark, d))


def session_size_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Percentiles of actions per session for each device."""
    return activity.session_size_quantiles(_computed_sessions(spark, d))


def rollup_balance_check(spark: SparkSession, d: str) -> DataFrame:
    """Events, session actions and roll-up actions agree per 30-minute window."""
    needed = _events(spark, d).select("user_id", "device", "event_time", "action")
    events = config.materialize(needed, "balance-events")  # decoded once for all three counts
    return balance.rollup_balance_check(events, sessions.sessionize(events))


def resume_from_commits(spark: SparkSession, d: str, group: str = "sessionizer") -> DataFrame:
    """Sessions over the records a consumer group has not yet committed."""
    unread = offsets.unread_records(_messages(spark, d), _commits(spark, d), group)
    return sessions.sessionize(decode.decode_messages(unread))


def resume_from_kafka(spark: SparkSession, servers: str, topic_name: str, commits_path: str,
                      group: str = "sessionizer") -> DataFrame:
    """Sessions over the Kafka records ``group`` has not consumed, read from its positions on.

    The source itself starts at the committed offsets, so no consumed record
    is read at all.
    """
    config.use_utc(spark)
    commits = tables.read_offset_commits(spark, commits_path)
    records = topic.read_kafka(spark, offsets.kafka_resume_options(servers, topic_name, commits, group))
    return sessions.sessionize(decode.decode_messages(records))


# Offsets


def commit_regressions(spark: SparkSession, d: str) -> DataFrame:
    """Commits that moved a consumer group's position backwards."""
    return offsets.commit_regressions(_commits(spark, d))


def partition_lag_report(spark: SparkSession, d: str) -> DataFrame:
    """Per group and partition: current commit, topic end and lag."""
    return offsets.partition_lag_report(_commits(spark, d), _messages(spark, d))


# The stored session table


def session_store_scan(spark: SparkSession, d: str) -> DataFrame:
    """The whole session table, unchanged, in table column order."""
    return _store(spark, d)


def session_store_validation(spark: SparkSession, d: str) -> DataFrame:
    """Stored session rows and each of the table's rules they break."""
    return stores.session_store_validation(_store(spark, d))


def session_id_collisions(spark: SparkSession, d: str) -> DataFrame:
    """Stored session ids that name more than one session."""
    return stores.session_id_collisions(_store(spark, d))


def store_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Stored sessions whose values differ from sessions recomputed from the topic."""
    return stores.store_reconciliation(_store(spark, d), _computed_sessions(spark, d))


def session_store_daily_summary(spark: SparkSession, d: str) -> DataFrame:
    """Daily totals per device from the session table."""
    return stores.session_store_daily_summary(_store(spark, d))


def _session_table(spark: SparkSession, d: str, name: str) -> FileSessionTable:
    """A session table of its own over the stored one."""
    config.use_utc(spark)
    return FileSessionTable(spark, config.fresh_path(spark, name), base=table_path(d, "session_store"))


def _merged_store(spark: SparkSession, d: str, updates: DataFrame, name: str) -> DataFrame:
    """Merge ``updates`` into the stored table, write the result as the new table, read it back."""
    table = _session_table(spark, d, name)
    table.upsert(updates)
    return table.read()


def backfill_sessions_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Recompute every session from the topic and merge them into the session table."""
    return _merged_store(spark, d, _computed_sessions(spark, d), "backfill-upsert")


def backfill_changes(spark: SparkSession, d: str) -> DataFrame:
    """Sessions a full backfill from the topic would insert or change, with old and new values."""
    return stores.merge_changes(_store(spark, d), _computed_sessions(spark, d))


def backfill_sessions_range(
    spark: SparkSession, d: str, start: str = BACKFILL_FROM, end: str = BACKFILL_TO
) -> DataFrame:
    """Recompute the sessions starting in ``[start, end)`` and merge them into the table.

    With window-aligned bounds, filtering events by event time before the
    aggregation selects exactly the sessions of the range.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    events = _events(spark, d)
    in_range = events.where((F.col("event_time") >= lo) & (F.col("event_time") < hi))
    return _merged_store(spark, d, sessions.sessionize(in_range), "backfill-range")


# Corrections of both stores


def late_data_correction(spark: SparkSession, d: str, dataset: str) -> DataFrame:
    """Bring the session table and the roll-up in ``dataset`` in line with the whole topic, rewriting only what changed."""
    journal = RunJournal(spark, config.fresh_path(spark, "corrections"), corrections.WINDOWS)
    table = _session_table(spark, d, "corrected-table")
    corrections.correct_late_data(_computed_sessions(spark, d), table, dataset, journal)
    return tables.read_rollup_dataset(spark, dataset)


def erase_users(spark: SparkSession, d: str, dataset: str, users: Iterable[int] = USERS_TO_ERASE) -> DataFrame:
    """Erase users from the session table and the roll-up in ``dataset``; print the rows removed, return the roll-up."""
    table = _session_table(spark, d, "erased-table")
    table.own_base()
    for store, rows in corrections.erase_users(spark, table, dataset, users).items():
        print(f"{store}: {rows} rows removed")
    return tables.read_rollup_dataset(spark, dataset)


def unify_devices(spark: SparkSession, d: str) -> DataFrame:
    """The backfilled session table with one text per device, sessions merged accordingly."""
    table = _session_table(spark, d, "unified-table")
    table.upsert(_computed_sessions(spark, d))
    corrections.unify_devices(table)
    return table.read()


def archive_sessions(spark: SparkSession, d: str, first: str = "2026-03-03", second: str = "2026-03-04") -> DataFrame:
    """The archive after two runs, with a backfill between them that brought archived days back."""
    table, path = _session_table(spark, d, "session-table"), config.fresh_path(spark, "session-archive")
    archive.archive_sessions(spark, table, path, first)
    table.upsert(_computed_sessions(spark, d))
    archive.archive_sessions(spark, table, path, second)
    return archive.read_archive(spark, path)


def repair_rejected_events(spark: SparkSession, d: str) -> DataFrame:
    """Publish rejected records with a repairable event time as text files; return them with their positions."""
    out = config.fresh_path(spark, "repaired")
    journal = RunJournal(spark, config.fresh_path(spark, "repairs"), corrections.REPAIRED)
    return corrections.repair_rejected(
        _messages(spark, d), journal, lambda messages, name: files.write_text_messages(messages, f"{out}/run={name}")
    )


# The roll-up


def device_rollup(spark: SparkSession, d: str) -> DataFrame:
    """Per user, 30-minute window and device: actions and flagged sessions."""
    return rollup.device_rollup(_store(spark, d))


def user_rollup_exactly_one(spark: SparkSession, d: str) -> DataFrame:
    """The cross-device roll-up with the stored data set's exactly-one flag rule."""
    return rollup.user_rollup(_store(spark, d), "exactly_one")


def user_rollup(spark: SparkSession, d: str) -> DataFrame:
    """The cross-device roll-up; a flag says Yes when any session was flagged."""
    return rollup.user_rollup(_store(spark, d), "any")


def user_rollup_hourly(spark: SparkSession, d: str) -> DataFrame:
    """The cross-device roll-up over whole UTC hours (any-session flag rule)."""
    return rollup.user_rollup(_store(spark, d), "any", "60 minutes")


def user_rollup_daily(spark: SparkSession, d: str) -> DataFrame:
    """The cross-device roll-up over whole UTC days (any-session flag rule)."""
    return rollup.user_rollup(_store(spark, d), "any", "1 day")


def rollup_preview(spark: SparkSession, d: str, rows: int = 20) -> DataFrame:
    """Print the first roll-up rows untruncated; return the same rows."""
    first = config.materialize(rollup.user_rollup(_store(spark, d), "exactly_one").limit(rows), "preview")
    first.show(rows, truncate=False)
    return first


def run_rollup_job(spark: SparkSession, sessions_df: DataFrame, output: str, preview_rows: int = 20) -> DataFrame:
    """Roll the whole session table up and replace the partitioned output.

    The write comes first and the preview is read from the written data set,
    so the roll-up is computed once.
    """
    files.write_rollup_dataset(rollup.user_rollup(sessions_df, "exactly_one"), output, replace="all")
    written = tables.read_rollup_dataset(spark, output)
    written.show(preview_rows, truncate=False)
    return written


def session_rollup_job(spark: SparkSession, d: str) -> DataFrame:
    """The batch roll-up job: session table to a replaced, window-partitioned data set."""
    return run_rollup_job(spark, _store(spark, d), config.fresh_path(spark, "rollup"))


def rollup_store_compaction(spark: SparkSession, d: str) -> DataFrame:
    """Drop repeated roll-up rows and rewrite the data set partitioned by window start."""
    out = config.fresh_path(spark, "rollup-compacted")
    files.write_rollup_dataset(stores.distinct_rollup_rows(_rollup_store(spark, d)), out)
    return tables.read_rollup_dataset(spark, out)


def rollup_store_validation(spark: SparkSession, d: str) -> DataFrame:
    """Stored roll-up rows breaking the roll-up's rules, per user, window and rule."""
    return stores.rollup_store_validation(_rollup_store(spark, d))


def overwrite_rollup_windows(spark: SparkSession, dataset: str, new_rows: DataFrame) -> DataFrame:
    """Replace the windows ``new_rows`` hold in a partitioned roll-up data set; keep the rest."""
    files.write_rollup_dataset(new_rows, dataset, replace="windows")
    return tables.read_rollup_dataset(spark, dataset)


def rollup_overwrite_dynamic(spark: SparkSession, d: str, dataset: str) -> DataFrame:
    """Write the roll-up of the whole session table into ``dataset``, window by window."""
    return overwrite_rollup_windows(spark, dataset, rollup.user_rollup(_store(spark, d), "exactly_one"))


def rollup_incremental_range(
    spark: SparkSession, d: str, dataset: str, start: str = BACKFILL_FROM, end: str = BACKFILL_TO
) -> DataFrame:
    """Re-roll the sessions starting in ``[start, end)`` and replace those windows only.

    The range filter on ``session_start`` is pushed into the session scan.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    in_range = _store(spark, d).where((F.col("session_start") >= lo) & (F.col("session_start") < hi))
    return overwrite_rollup_windows(spark, dataset, rollup.user_rollup(in_range, "exactly_one"))


def rollup_range_read(
    spark: SparkSession, dataset: str, start: str = RANGE_READ_FROM, end: str = RANGE_READ_TO
) -> DataFrame:
    """Stored roll-up rows with ``window_start`` in ``[start, end)``, by partition pruning."""
    config.use_utc(spark)
    return tables.read_rollup_dataset(spark, dataset, start, end)


# Sinks


def publish_events(spark: SparkSession, d: str) -> DataFrame:
    """Encode every event as a producer message and write them as text files."""
    out = config.fresh_path(spark, "published")
    files.write_text_messages(encode_events(_events(spark, d)), out)
    return spark.read.text(out).select(F.lit(None).cast("string").alias("msg_key"), "value")


def publish_to_topic(
    spark: SparkSession, d: str, servers: str, topic_name: str, options: dict[str, str] | None = None
) -> None:
    """Encode every event as a producer message and publish them to a Kafka topic."""
    files.write_kafka(encode_events(_events(spark, d)), servers, topic_name, options)


def export_actions_csv(spark: SparkSession, d: str) -> DataFrame:
    """Export (user_id, action) of every event as CSV with a header; read it back."""
    out = config.fresh_path(spark, "actions-csv")
    files.write_csv(_events(spark, d).select("user_id", "action"), out)
    schema = T.StructType([T.StructField("user_id", T.IntegerType()), T.StructField("action", T.StringType())])
    return files.read_csv(spark, out, schema)


# Streams


def stream_session_kpis(spark: SparkSession, d: str) -> DataFrame:
    """Session KPIs as an append-only stream; each window once, after it closes."""
    return _run_stream_to_files(spark, streams.session_stream(_stream(spark, d)), "stream-sessions")


def stream_action_counts(spark: SparkSession, d: str) -> DataFrame:
    """Events per action and 5-minute window as an append-only stream."""
    return _run_stream_to_files(spark, streams.action_count_stream(_stream(spark, d)), "stream-actions")


def stream_active_users(spark: SparkSession, d: str) -> DataFrame:
    """Distinct users and events per 5-minute window as an append-only stream."""
    return _run_stream_to_files(spark, streams.active_user_stream(_stream(spark, d)), "stream-users")


def stream_user_rollup(spark: SparkSession, d: str) -> DataFrame:
    """The cross-device roll-up (any-session flag rule) as an append-only stream."""
    return _run_stream_to_files(spark, streams.user_rollup_stream(_stream(spark, d)), "stream-rollup")


def stream_ingest_events(spark: SparkSession, d: str) -> DataFrame:
    """Land the topic as events and quarantine folders; return the events folder."""
    events_out = config.fresh_path(spark, "ingest-events")
    quarantine_out = config.fresh_path(spark, "ingest-quarantine")
    query = streams.start_ingest(
        _stream(spark, d), events_out, quarantine_out, config.fresh_path(spark, "ingest-checkpoint")
    )
    query.awaitTermination()
    return spark.read.schema(EVENTS).parquet(events_out).select(*EVENT_COLUMNS)


def stream_clean_topic(spark: SparkSession, d: str) -> DataFrame:
    """Stream the topic into clean messages, each event once under its user's key, and a folder of rejects."""
    clean, rejects = config.fresh_path(spark, "clean-topic"), config.fresh_path(spark, "dead-letters")
    query = clean_topic.start_clean_topic(
        _stream(spark, d),
        lambda messages, name: messages.write.mode("overwrite").parquet(f"{clean}/batch={name}"),
        lambda messages, name: messages.write.mode("overwrite").parquet(f"{rejects}/batch={name}"),
        config.fresh_path(spark, "clean-checkpoint"),
    )
    query.awaitTermination()
    return spark.read.schema("msg_key string, value string").parquet(clean)


def stream_corrected_sessions_into(
    spark: SparkSession, messages: DataFrame, table: FileSessionTable, history: str, checkpoint: str
) -> DataFrame:
    """Run the correctable session stream over what is available; return each session's latest revision."""
    sessions_given = corrected.corrected_sessions(messages)
    corrected.start_corrected_sessions(sessions_given, table.upsert, history, checkpoint).awaitTermination()
    return corrected.latest_revisions(spark.read.schema(sessions_given.schema).parquet(history))


def stream_sessions_corrected(spark: SparkSession, d: str) -> DataFrame:
    """Stream sessions that late events correct for an hour into the session table; return their latest revisions."""
    table = _session_table(spark, d, "session-table")
    history, checkpoint = config.fresh_path(spark, "revisions"), config.fresh_path(spark, "corrected-checkpoint")
    return stream_corrected_sessions_into(spark, _stream(spark, d), table, history, checkpoint)


def stream_abandoned_carts(spark: SparkSession, d: str) -> DataFrame:
    """Alerts on users who filled a cart and bought nothing within the hour, as an append-only stream."""
    return _run_stream_to_files(spark, carts.abandoned_carts(_stream(spark, d)), "abandoned-carts")


def stream_sessions_into(spark: SparkSession, messages: DataFrame, table: FileSessionTable, checkpoint: str) -> None:
    """Run the streaming session job over what is available, upserting into ``table``."""
    query = streams.start_upsert(
        streams.session_stream(messages), table.upsert, checkpoint, available_now=True
    )
    query.awaitTermination()


def stream_sessions_to_store(spark: SparkSession, d: str) -> DataFrame:
    """Stream closed sessions from the topic into the session table; return the table."""
    table = _session_table(spark, d, "session-table")
    stream_sessions_into(spark, _stream(spark, d), table, config.fresh_path(spark, "sessions-checkpoint"))
    return table.read()


def messages_to_rollup(spark: SparkSession, d: str) -> DataFrame:
    """Stream sessions into the table, then roll the whole table up into Parquet."""
    table = _session_table(spark, d, "session-table")
    stream_sessions_into(spark, _stream(spark, d), table, config.fresh_path(spark, "sessions-checkpoint"))
    return run_rollup_job(spark, table.read(), config.fresh_path(spark, "rollup"))

