"""Streaming sessions: watermark, late data and restart from a checkpoint."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionkit import config
from sessionkit.schemas import MESSAGES
from sessionkit.sinks.session_table import FileSessionTable
from sessionkit.sources import topic
from sessionkit.streaming import sessions as streams

from .helpers import event_json, messages_df

# Step, event time on 2025-07-24, for one made-up user and device.
STEPS = ["10:01:00", "10:05:04", "10:02:00", "10:05:05", "10:03:00", "10:04:00", "10:20:00"]


def _emitted(spark, out):
    try:
        rows = spark.read.parquet(out).collect()
    except Exception:
        return {}
    return {r["session_start"].strftime("%H:%M"): r["total_actions"] for r in rows}


def test_each_step_as_a_restart(spark):
    source = config.fresh_path(spark, "stream-source")
    out = config.fresh_path(spark, "stream-out")
    checkpoint = config.fresh_path(spark, "stream-checkpoint")
    seen = []
    for i, clock in enumerate(STEPS):
        arrival = dt.datetime(2025, 7, 24, 10, 30) + dt.timedelta(seconds=i)
        value = event_json(7, "search", f"2025-07-24T{clock}.000", "phone")
        spark.createDataFrame([(0, i, arrival, None, value)], MESSAGES).coalesce(1).write.mode("append").parquet(source)
        query = streams.start_to_files(
            streams.session_stream(topic.read_message_stream(spark, source)), out, checkpoint
        )
        query.awaitTermination()
        seen.append(_emitted(spark, out))
    assert seen[2] == {}
    assert seen[3] == {"10:00": 2}
    assert seen[5] == {"10:00": 2}
    assert seen[6] == {"10:00": 2, "10:05": 2}


def test_upserted_stream_resumes_without_double_counting(spark):
    source = config.fresh_path(spark, "stream-source")
    checkpoint = config.fresh_path(spark, "stream-checkpoint")
    table = FileSessionTable(spark, config.fresh_path(spark, "stream-table"))
    batches = [["10:01:00", "10:02:00"], ["10:03:00", "10:06:00"], ["10:30:00"]]
    offset = 0
    for step in batches:
        rows = []
        for clock in step:
            rows.append((0, offset, dt.datetime(2025, 7, 24, 11, 0), None,
                         event_json(7, "login", f"2025-07-24T{clock}.000", "phone")))
            offset += 1
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(source)
        sessions = streams.session_stream(topic.read_message_stream(spark, source))
        streams.start_upsert(sessions, table.upsert, checkpoint, available_now=True).awaitTermination()
    got = {r["session_start"].strftime("%H:%M"): r["total_actions"] for r in table.read().collect()}
    assert got == {"10:00": 3, "10:05": 1}


def test_a_new_checkpoint_keeps_what_earlier_queries_stored(spark):
    table = FileSessionTable(spark, config.fresh_path(spark, "stream-table"))
    for user, device in ((7, "phone"), (8, "phone")):
        source = config.fresh_path(spark, "stream-source")
        rows = [
            (0, n, dt.datetime(2025, 7, 24, 11, 0), None, event_json(u, "login", f"2025-07-24T{clock}.000", device))
            for n, (u, clock) in enumerate([(user, "10:01:00"), (1, "10:01:00"), (user, "10:30:00")] + [(1, "10:02:00")] * (user - 7))
        ]
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(source)
        sessions = streams.session_stream(topic.read_message_stream(spark, source))
        checkpoint = config.fresh_path(spark, "stream-checkpoint")
        streams.start_upsert(sessions, table.upsert, checkpoint, available_now=True).awaitTermination()
    assert {r["user_id"]: r["total_actions"] for r in table.read().collect()} == {7: 1, 8: 1, 1: 2}


def test_open_windows_are_not_held_in_the_heap(spark):
    source = config.fresh_path(spark, "stream-source")
    record = (0, 1, dt.datetime(2025, 7, 24, 11, 0), None, event_json(1, "login", "2025-07-24T10:01:00.000", "phone"))
    spark.createDataFrame([record], MESSAGES).write.parquet(source)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    sessions = streams.session_stream(topic.read_message_stream(spark, source))
    table = FileSessionTable(spark, config.fresh_path(spark, "stream-table"))
    query = streams.start_upsert(sessions, table.upsert, config.fresh_path(spark, "stream-checkpoint"), available_now=True)
    query.awaitTermination()
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert states and all("rocksdbCommitFlushLatency" in state["customMetrics"] for state in states)
    assert spark.conf.get(provider) == before and spark.conf.get(provider, None) is None


def test_command_line_jobs_run_end_to_end(spark):
    from sessionkit.plans import rollup_job, stream_job
    from sessionkit.sources import tables

    from .conftest import data_dir

    d = data_dir("sf0.001")
    root = config.fresh_path(spark, "cli-table")
    code = stream_job.main([
        "--topic-path", f"{d}/app_messages.parquet", "--table-root", root,
        "--table-base", f"{d}/session_store.parquet", "--checkpoint", config.fresh_path(spark, "cli-ck"),
        "--available-now", "--state-partitions", "3",
    ])
    assert code == 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    table = FileSessionTable(spark, root).read()
    assert table.count() > spark.read.parquet(f"{d}/session_store.parquet").count()
    out = config.fresh_path(spark, "cli-rollup")
    assert rollup_job.main(["--table-root", root, "--output", out]) == 0
    written = tables.read_rollup_dataset(spark, out)
    assert written.count() > 0 and written.columns[1] == "window_start"


def test_ingest_keeps_only_rejected_payloads(spark):
    good = event_json(1, "login", "2026-03-02T00:00:00.000", "phone")
    kept = streams.records_to_land(messages_df(spark, [good, "no event", None]))
    assert [r["value"] for r in kept.orderBy("msg_offset").collect()] == [None, "no event", None]
    assert kept._jdf.queryExecution().executedPlan().toString().count("parseJson(") == 1


def test_ingest_restart_lands_every_record_once(spark):
    from collections import Counter

    from sessionkit.operators import decode

    from .conftest import data_dir

    d = data_dir("odd")
    messages = spark.read.parquet(f"{d}/app_messages.parquet")
    source = config.fresh_path(spark, "ingest-source")
    events_out = config.fresh_path(spark, "ingest-events")
    quarantine_out = config.fresh_path(spark, "ingest-quarantine")
    checkpoint = config.fresh_path(spark, "ingest-ck")
    for part in (messages.where("msg_partition = 0"), messages.where("msg_partition <> 0")):
        part.coalesce(1).write.mode("append").parquet(source)
        query = streams.start_ingest(topic.read_message_stream(spark, source), events_out, quarantine_out, checkpoint)
        query.awaitTermination()
    # a replay of an already written batch replaces its own folder
    streams.ingest_batch_writer(events_out, quarantine_out, query.id)(messages.where("msg_partition = 0"), 0)
    landed = Counter(map(tuple, spark.read.parquet(events_out).drop("batch", "writer").collect()))
    assert landed == Counter(map(tuple, decode.decode_messages(messages).collect()))
    rejected = Counter(map(tuple, spark.read.parquet(quarantine_out).drop("batch", "writer").collect()))
    assert rejected == Counter(map(tuple, decode.quarantine_messages(messages).collect()))


def test_kafka_start_positions_from_commits(spark):
    import json

    from sessionkit.operators import offsets

    from .conftest import data_dir

    commits = spark.read.parquet(f"{data_dir('sf0.01')}/offset_commits.parquet")
    positions = offsets.current_positions(commits.where("group_id = 'sessionizer'"))
    known = {str(r["msg_partition"]): r["committed_offset"] for r in positions.collect()}
    total = max(map(int, known)) + 3  # two partitions more than the group knows
    doc = json.loads(offsets.starting_offsets_json("app_events", positions, total))
    assert doc == {"app_events": {str(p): known.get(str(p), -1) for p in range(total)}}


def test_kafka_resume_options_assign_committed_partitions(spark):
    import json

    from sessionkit.operators import offsets

    from .conftest import data_dir

    commits = spark.read.parquet(f"{data_dir('sf0.01')}/offset_commits.parquet")
    opts = offsets.kafka_resume_options("broker:9092", "app_events", commits, "sessionizer")
    current = {r["msg_partition"]: r["committed_offset"]
               for r in offsets.current_positions(commits.where("group_id = 'sessionizer'")).collect()}
    assert json.loads(opts["assign"]) == {"app_events": sorted(current)}
    assert json.loads(opts["startingOffsets"]) == {"app_events": {str(k): v for k, v in current.items()}}
    assert opts["endingOffsets"] == "latest"


def test_stream_job_resumes_from_committed_positions(spark):
    import json

    from sessionkit.plans import stream_job

    from .conftest import data_dir

    commits = f"{data_dir('sf0.01')}/offset_commits.parquet"
    args = stream_job.parse_args([
        "--kafka-servers", "broker:9092", "--table-root", "t", "--checkpoint", "c",
        "--resume-commits", commits, "--resume-group", "sessionizer", "--topic-partitions", "40",
    ])
    doc = json.loads(stream_job.starting_offsets(spark, args))
    assert set(doc) == {"app_events"} and len(doc["app_events"]) == 40
    plain = stream_job.parse_args(["--kafka-servers", "b", "--table-root", "t", "--checkpoint", "c"])
    assert stream_job.starting_offsets(spark, plain) == "latest"


def test_stream_job_passes_source_options_on():
    from sessionkit.plans import stream_job

    given = ["--kafka-servers", "b", "--table-root", "t", "--checkpoint", "c"]
    args = stream_job.parse_args([*given, "--kafka-option", "kafka.group.id=sessions"])
    extra = dict(option.split("=", 1) for option in args.kafka_option)
    assert topic.kafka_options("b", "app_events", extra=extra)["kafka.group.id"] == "sessions"
    for wrong in (["--kafka-option", "novalue"], ["--resume-commits", "commits"]):
        with pytest.raises(SystemExit):
            stream_job.parse_args([*given, *wrong])


def test_kafka_records_map_to_the_message_schema(spark):
    from sessionkit.operators import decode
    from sessionkit.schemas import MESSAGES

    # Rows shaped like Spark's Kafka source output, made up for the test.
    value = event_json(7, "login", "2026-03-02T00:00:01.000", "phone").encode("utf-8")
    kafka_rows = spark.createDataFrame(
        [(None, bytearray(value), "app_events", 2, 41, dt.datetime(2026, 3, 2, 0, 0, 2), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    records = topic._kafka_records(kafka_rows)
    assert records.schema.simpleString() == MESSAGES.simpleString()
    events = decode.decode_messages(records).collect()
    assert [(e["msg_partition"], e["msg_offset"], e["user_id"], e["device"]) for e in events] == [(2, 41, 7, "phone")]


def test_runner_runs_a_job_by_name(spark, capsys):
    from sessionkit.plans import run

    from .conftest import data_dir

    assert {"session_kpis", "user_rollup", "stream_session_kpis"} <= set(run.runnable_jobs())
    assert "rollup_range_read" not in run.runnable_jobs()
    out = config.fresh_path(spark, "run-out")
    assert run.main(["device_rollup", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == run.runnable_jobs()["device_rollup"](spark, data_dir("sf0.001")).count()
    assert run.main(["--list"]) == 0 and "session_kpis" in capsys.readouterr().out
