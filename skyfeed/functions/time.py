"""Epoch-millisecond arithmetic for intervals and hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTERVAL_MS = 2000          # width of a counting interval (micro-batch) in ms
MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def floor_ms(ms: Column, width: int) -> Column:
    """Greatest multiple of ``width`` not above ``ms`` (exact for negatives)."""
    return ms - F.pmod(ms, F.lit(width))


def interval_end_ms(ms: Column, width: int = INTERVAL_MS) -> Column:
    """End of the ``width``-long interval holding ``ms``:
    ``(floor(ms / width) + 1) * width``."""
    return floor_ms(ms, width) + F.lit(width)


def hour_floor_ms(ms: Column) -> Column:
    return floor_ms(ms, HOUR_MS)


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP column."""
    return F.unix_millis(ts)


def ntz_as_utc(ts: Column, session_tz: str) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant (TIMESTAMP),
    whatever the session time zone is."""
    as_session = ts.cast("timestamp")
    if session_tz in ("UTC", "Etc/UTC", "Z", "+00:00"):
        return as_session
    return F.to_utc_timestamp(as_session, session_tz)
