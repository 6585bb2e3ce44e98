"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from skyfeed.functions.codec import encode_value, split_value, utf8_text
from skyfeed.functions.text import (
    decimal_or_null, feed_tokens, integer_or_null, unquote)
from skyfeed.functions.time import (
    epoch_ms, floor_ms, hour_floor_ms, interval_end_ms, ntz_as_utc)

__all__ = [
    "decimal_or_null", "encode_value", "epoch_ms", "feed_tokens", "floor_ms",
    "hour_floor_ms", "integer_or_null", "interval_end_ms",
    "ntz_as_utc", "split_value", "unquote", "utf8_text",
]
