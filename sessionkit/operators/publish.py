"""Encode typed events as keyless topic messages in the producer's format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_text import ascii_json_string, producer_object
from ..functions.time import utc_text


def event_message() -> Column:
    """The message of the event in columns user_id, action, event_time and device.

    It is ``{"user_id": U, "action": A, "event_time_raw": "T", "device": D}``
    with the event time re-rendered from ``event_time`` in UTC, so decoding a
    message gives back the event it came from.
    """
    millis = F.lpad((F.pmod(F.unix_millis("event_time"), F.lit(1000))).cast("string"), 3, "0")
    # Holds nothing to escape; looking for it would render the time once more for each look.
    event_time = F.concat(F.lit('"'), F.translate(utc_text("event_time"), " ", "T"), F.lit("."), millis, F.lit('"'))
    return producer_object(
        [
            ("user_id", F.col("user_id").cast("string")),
            ("action", ascii_json_string(F.col("action"))),
            ("event_time_raw", F.coalesce(event_time, F.lit("null"))),
            ("device", ascii_json_string(F.col("device"))),
        ]
    )


def encode_events(events: DataFrame) -> DataFrame:
    """One ``(msg_key, value)`` message per event, repeats kept, key always null."""
    return events.select(F.lit(None).cast("string").alias("msg_key"), event_message().alias("value"))
