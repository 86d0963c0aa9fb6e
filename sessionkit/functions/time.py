"""Time bucketing that does not depend on the session time zone.

Windows are half-open ``[start, start + size)`` and aligned to the Unix epoch,
so a day window starts at UTC midnight and an hour window on the UTC hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    size = int(seconds) * 1_000_000
    return F.timestamp_micros(F.floor(micros / size) * size)


def hour_of(ts) -> Column:
    """``ts`` truncated to the UTC hour."""
    return bucket_start(ts, 3600)


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int")
    return F.date_from_unix_date(days)


def utc_text(ts) -> Column:
    """``ts`` as UTC wall time to the second, ``yyyy-MM-dd HH:mm:ss``."""
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(_col(ts)))
    return wall.cast("string")


def is_aligned(ts, seconds: int) -> Column:
    """True when ``ts`` is a whole multiple of ``seconds`` from the epoch."""
    return (F.unix_micros(_col(ts)) % (int(seconds) * 1_000_000)) == 0


def plus_seconds(ts, seconds: int) -> Column:
    """``ts`` moved ``seconds`` later."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + int(seconds) * 1_000_000)


def delay_millis(later, earlier) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``; negative when reversed."""
    return F.unix_millis(_col(later)) - F.unix_millis(_col(earlier))
