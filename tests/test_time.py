"""Time buckets and event-time parsing do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sessionkit.functions import payload
from sessionkit.functions.time import bucket_start, hour_of, is_aligned, utc_date
from sessionkit.operators import decode
from sessionkit.operators.publish import encode_events
from sessionkit.operators.sessions import sessionize

from .helpers import event_json, messages_df


def test_buckets_are_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08T06:59:59.999",)], "raw string").select(
            payload.event_time(F.col("raw")).alias("t")
        )
        row = df.select(
            F.unix_micros("t").alias("t"),
            F.unix_micros(hour_of("t")).alias("h"),
            F.unix_micros(bucket_start("t", 300)).alias("b"),
            utc_date("t").alias("d"),
            is_aligned(hour_of("t"), 3600).alias("a"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    t = dt.datetime(2026, 3, 8, 6, 59, 59, 999000, tzinfo=dt.timezone.utc)
    assert row["t"] == int(t.timestamp() * 1_000_000)
    assert row["h"] == int(t.replace(minute=0, second=0, microsecond=0).timestamp() * 1_000_000)
    assert row["b"] == int(t.replace(minute=55, second=0, microsecond=0).timestamp() * 1_000_000)
    assert row["d"] == dt.date(2026, 3, 8) and row["a"]


def test_session_ids_and_published_times_are_utc_in_any_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        events = decode.decode_messages(messages_df(spark, [event_json(7, "login", "2026-03-08T02:30:00.070", "phone")]))
        assert [r["session_id"] for r in sessionize(events).collect()] == ["7_20260308023000"]
        assert '"event_time_raw": "2026-03-08T02:30:00.070"' in encode_events(events).first()["value"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
