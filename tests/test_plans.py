"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from sessionkit import config
from sessionkit.operators import activity, decode, lateness
from sessionkit.plans import jobs

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_is_parsed_once_per_record(spark):
    d = data_dir("sf0.01")
    messages = spark.read.parquet(jobs.table_path(d, "app_messages"))
    assert _plan(jobs.decode_messages(spark, d)).count("parseJson(") == 1
    assert _plan(decode.quarantine_messages(messages)).count("parseJson(") == 1


def test_top_users_limit_runs_before_the_shuffle(spark):
    plan = _plan(jobs.top_users_per_day(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rollup_reads_only_the_columns_it_needs(spark):
    plan = _plan(jobs.user_rollup_exactly_one(spark, data_dir("sf0.01")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "session_id" not in scan and "session_duration" not in scan
    assert plan.count("partial_sum") >= 1


def test_range_filter_reaches_the_session_scan(spark):
    from sessionkit.sources.tables import read_session_table

    store = read_session_table(spark, jobs.table_path(data_dir("sf0.01"), "session_store"))
    ranged = store.where(F.col("session_start") >= F.lit("2026-03-02 00:00:00").cast("timestamp"))
    assert "PushedFilters: [IsNotNull(session_start), GreaterThanOrEqual(session_start" in _plan(ranged)


def test_heavy_users_shuffle_only_sketches(spark):
    plan = _plan(jobs.approx_heavy_users(spark, data_dir("sf0.01")))
    assert "approx_top_k_combine" in plan and "SinglePartition" in plan
    assert "hashpartitioning(merge_group" in plan
    events = decode.decode_messages(spark.read.parquet(jobs.table_path(data_dir("sf0.01"), "app_messages")))
    assert "partial_count" not in _plan(activity.approx_heavy_users(events)).split("Exchange")[0]


def test_lateness_broadcasts_one_row_per_range(spark):
    events = decode.decode_messages(
        spark.read.parquet(jobs.table_path(data_dir("sf0.01"), "app_messages")), keep_arrival=True
    )
    plan = _plan(lateness.annotate_lateness(events, ranges=4))
    assert "BroadcastExchange" in plan


def test_topic_is_shuffled_before_decoding_only_on_request(spark):
    d = data_dir("sf0.01")
    assert "Exchange" not in _plan(jobs.decode_messages(spark, d))
    spark.conf.set(config.TOPIC_PARTITIONS, "3")
    try:
        assert "REPARTITION_BY_NUM" in _plan(jobs.decode_messages(spark, d))
    finally:
        spark.conf.unset(config.TOPIC_PARTITIONS)


def test_repeated_payloads_take_one_scan_and_one_shuffle(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.duplicate_payloads(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange hashpartitioning") == 1


def test_balance_check_decodes_the_topic_once(spark):
    assert "parseJson(" not in _plan(jobs.rollup_balance_check(spark, data_dir("sf0.01")))
