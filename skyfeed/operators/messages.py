"""Keyed position messages: encoding reports, decoding topic records.

A message is keyed by the aircraft key; its value holds seven fields joined by
single spaces: latitude, longitude, altitude, speed, aircraft model, origin,
destination.  Decoding splits at every single space (two spaces make an empty
slot), ignores slots after the seventh, and treats a colon as ordinary text.
A record that cannot be read is labelled, never fatal:

* ``null_key``   - the record has no key;
* ``null_value`` - the record has no value (a tombstone);
* ``short``      - fewer than seven slots, or the seventh is empty;
* ``accepted``   - everything else.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfeed.functions.codec import VALUE_FIELDS, encode_value, split_value, utf8_text
from skyfeed.functions.text import decimal_or_null
from skyfeed.functions.time import epoch_ms, interval_end_ms

RECORD_ID = ("topic", "partition", "offset")
# Order in which the latest message per key is chosen.
RECENCY = ("timestamp", "topic", "partition", "offset")
DECODE_STATUSES = ("null_key", "null_value", "short", "accepted")
METRICS = ("latitude", "longitude", "altitude", "speed")


def parse_topics(topics: str | Iterable[str]) -> list[str]:
    """Topic names from a comma-separated list (or a list), each once, in the
    order first named.  Names are exact: no trimming, case kept."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return list(dict.fromkeys(names))


def subscribe(records: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Records of the named topics (a partition filter on the topic column);
    unknown names add nothing and a name given twice is read once."""
    return records.where(F.col("topic").isin(parse_topics(topics)))


def as_text(records: DataFrame) -> DataFrame:
    """Records with key and value decoded from UTF-8 bytes to text."""
    return records.select("topic", "partition", "offset", "timestamp",
                          utf8_text(F.col("key")).alias("key"),
                          utf8_text(F.col("value")).alias("value"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies count once."""
    return records.dropDuplicates(list(RECORD_ID))


def decode(records: DataFrame) -> DataFrame:
    """Decode records (narrow, row by row) into the seven named fields and a
    status.  Columns: topic, partition, offset, timestamp, batch_ms, key,
    latitude ... destination, status."""
    timed = as_text(records).withColumn("batch_ms", interval_end_ms(epoch_ms(F.col("timestamp"))))
    return unpack(timed, "topic", "partition", "offset", "timestamp", "batch_ms")


def unpack(messages: DataFrame, *keep: str) -> DataFrame:
    """Messages with key and value as text, unpacked into the seven fields and a
    status, after the columns named in ``keep``."""
    slots = split_value(F.col("value"))
    status = (F.when(F.col("key").isNull(), F.lit("null_key"))
               .when(F.col("value").isNull(), F.lit("null_value"))
               .when((F.size(slots) < 7) | (F.get(slots, 6) == F.lit("")), F.lit("short"))
               .otherwise(F.lit("accepted")))
    return messages.select(
        *keep, "key", *[F.get(slots, i).alias(name) for i, name in enumerate(VALUE_FIELDS)],
        status.alias("status"))


def decode_messages(records: DataFrame) -> DataFrame:
    """Each distinct record decoded, with its status."""
    return decode(distinct_records(records))


def accepted_messages(records: DataFrame) -> DataFrame:
    """Distinct records that decode into seven fields."""
    return decode_messages(records).where(F.col("status") == F.lit("accepted")).drop("status")


def encode_messages(reports: DataFrame, topic: str) -> DataFrame:
    """Reports packed into keyed messages.  Columns: topic, key, value,
    poll_id, line_no, arrival_ms."""
    return reports.select(
        F.lit(topic).alias("topic"), "key",
        encode_value(*[F.col(c) for c in VALUE_FIELDS]).alias("value"),
        "poll_id", "line_no", "arrival_ms")


def metric_series(accepted: DataFrame) -> DataFrame:
    """One row per accepted message and metric (latitude, longitude, altitude,
    speed) with the slot read as a finite decimal number, else null."""
    long = accepted.select(
        "key", "topic", "partition", "offset", "timestamp",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("text"))
                            for m in METRICS])).alias("_m"))
    return long.select("key", "topic", "partition", "offset", "timestamp",
                       F.col("_m.metric").alias("metric"),
                       decimal_or_null(F.col("_m.text")).alias("value"))


def roundtrip_failures(reports: DataFrame) -> DataFrame:
    """Reports whose encoded message does not decode back into the same seven
    fields: reason ``rejected`` when decoding would reject the value, else
    ``mismatch``.  Encoding and decoding happen on the report's own row."""
    value = encode_value(*[F.col(c) for c in VALUE_FIELDS])
    with_value = reports.withColumn("value", value).withColumn("_slots", split_value(F.col("value")))
    slots = F.col("_slots")
    rejected = (F.size(slots) < 7) | (F.get(slots, 6) == F.lit(""))
    differs = None
    for i, name in enumerate(VALUE_FIELDS):
        d = ~F.get(slots, i).eqNullSafe(F.col(name))
        differs = d if differs is None else differs | d
    reason = F.when(rejected, F.lit("rejected")).when(differs, F.lit("mismatch"))
    return (with_value.withColumn("reason", reason).where(F.col("reason").isNotNull())
                      .select("poll_id", "line_no", "key", "value", "reason"))
