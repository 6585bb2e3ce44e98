"""The latest state in a live key-value store, a hash for each aircraft.

Each hash carries the position of the message it came from.  A writer replaces the seven
fields of a hash only by newer ones, so batches may be written again, late or in any order,
by several jobs at once, and the store ends with the newest state.  Fields that others put
into a hash stay.

Where no such store is at hand, the same hashes can be kept as a table of fields
(``hash_fields``, ``newest_fields``), which follows the same rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyfeed.operators.messages import RECENCY
from skyfeed.operators.state import HASH_TO_COLUMN

POSITION = "position"
FIELD_SCHEMA = ("key string, field string, value string, timestamp timestamp, topic string, "
                "partition int, offset bigint")


def position_text() -> Column:
    """(timestamp, topic, partition, offset) as text that sorts in the same order: numbers
    have a fixed width, and a space comes before every character of a topic's name."""
    return F.format_string("%020d %s %010d %020d", F.unix_micros("timestamp"), F.col("topic"),
                           F.col("partition"), F.col("offset"))


def _text(value: Any) -> str:
    return value.decode() if isinstance(value, bytes) else value or ""


def _write_newer(client: Any, rows: list[Row], conflict: type[Exception]) -> None:
    """Replace the fields of hashes that are older than ``rows``, all at once.  If another writer
    touches one of them meanwhile, look at all of them again."""
    while True:
        try:
            writes = client.pipeline()
            writes.watch(*(row["key"] for row in rows))
            reads = client.pipeline()
            for row in rows:
                reads.hget(row["key"], POSITION)
            stored = reads.execute()
            writes.multi()
            for row, position in zip(rows, stored):
                if _text(position) < row[POSITION]:
                    fields = {name: value for name, value in row.asDict().items() if name != "key"}
                    writes.hset(row["key"], mapping={
                        name: value for name, value in fields.items() if value is not None})
                    if gone := [name for name, value in fields.items() if value is None]:
                        writes.hdel(row["key"], *gone)
            writes.execute()
            return
        except conflict:
            continue


def write_newer_state(state: DataFrame, client_factory: Callable[[], Any],
                      conflict: type[Exception], batch_size: int = 500) -> None:
    """Write ``state`` (one row a key, with the position of its message) to a store from
    the executors.

    ``client_factory`` returns a client with the usual Redis interface, and ``conflict``
    is the error that its pipelines raise when a watched key has changed."""
    rows = state.select("key", position_text().alias(POSITION),
                        *[F.col(column).alias(name) for name, column in HASH_TO_COLUMN.items()])

    def write(part: Iterable[Row]) -> None:
        left: Iterator[Row] = iter(part)
        client = None
        while chunk := list(islice(left, batch_size)):
            client = client or client_factory()
            _write_newer(client, chunk, conflict)

    rows.foreachPartition(write)


def hash_fields(state: DataFrame) -> DataFrame:
    """``state`` as one row for each field, with the position of its message."""
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(column).alias("value"))
                       for name, column in HASH_TO_COLUMN.items()])
    return state.select("key", F.inline(fields), *RECENCY).select("key", "field", "value", *RECENCY)


def stored_fields(entries: DataFrame) -> DataFrame:
    """The hashes of a store's dump as such rows; no message has set them."""
    return entries.where("kind = 'hash' AND field IS NOT NULL AND value IS NOT NULL").selectExpr(
        "key", "field", "value", "CAST(NULL AS timestamp) AS timestamp", "CAST(NULL AS string) AS topic",
        "CAST(NULL AS int) AS partition", "CAST(NULL AS bigint) AS offset")


def newest_fields(fields: DataFrame) -> DataFrame:
    """One row for each field of a hash: that of the newest message or, if none has set it,
    the greatest value.  It does not matter in which order or how often rows are merged."""
    newest = F.max(F.struct(*RECENCY, "value")).alias("newest")
    return fields.groupBy("key", "field").agg(newest).select(
        "key", "field", "newest.value", *[f"newest.{name}" for name in RECENCY])
