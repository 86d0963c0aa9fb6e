"""Builders for small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

from sessionkit.schemas import MESSAGES, SESSIONS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """Naive UTC datetime from ``YYYY-MM-DD HH:MM:SS[.fff]``."""
    return dt.datetime.fromisoformat(text)


def event_json(user, action, time_raw, device, spaced=True, **extra) -> str:
    body = {"user_id": user, "action": action, "event_time_raw": time_raw, "device": device, **extra}
    if spaced:
        return json.dumps(body)
    return json.dumps(body, separators=(",", ":"), ensure_ascii=False)


def messages_df(spark, values, start="2026-03-02 00:00:00", partition=0):
    """Topic records holding ``values`` in order, one second apart."""
    base = ts(start)
    rows = [(partition, i, base + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schema=MESSAGES)


def sessions_df(spark, rows):
    return spark.createDataFrame(rows, schema=SESSIONS)
