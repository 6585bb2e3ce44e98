"""Declared schemas of the input tables and their batch and stream readers.

Every table is read with its schema declared, never inferred.  Timestamps are
stored as wall-clock UTC without a zone (TIMESTAMP_NTZ); readers turn them into
TIMESTAMP instants so they can carry watermarks and convert to epoch
milliseconds directly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfeed.functions.codec import VALUE_FIELDS
from skyfeed.functions.time import ntz_as_utc

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BinaryType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Raw lines of landed snapshot files.
    "feed_lines": _schema(("poll_id", _L), ("line_no", _L), ("arrival_ms", _L),
                          ("line", _S)),
    # One row per poll attempt.
    "snapshots": _schema(("poll_id", _L), ("source_host", _S), ("file_name", _S),
                         ("requested_at", _TS), ("received_at", _TS),
                         ("http_status", _I), ("body_bytes", _L)),
    # Position topic records as a broker returns them.
    "topic_records": _schema(("key", _B), ("value", _B), ("topic", _S),
                             ("partition", _I), ("offset", _L), ("timestamp", _TS),
                             ("timestamp_type", _I)),
    # Offset commits of consumer groups.
    "consumer_offsets": _schema(("group_id", _S), ("topic", _S), ("partition", _I),
                                ("committed_offset", _L), ("committed_at", _TS),
                                ("metadata", _S)),
    # Dump of the key-value store holding the latest state.
    "store_entries": _schema(("key", _S), ("kind", _S), ("field", _S), ("value", _S)),
    # Keys asked for by the dashboard and other clients.
    "lookup_requests": _schema(("request_id", _L), ("requested_at", _TS), ("key", _S),
                               ("client", _S)),
    # Whole snapshot files as they landed.
    "landed_snapshots": _schema(("poll_id", _L), ("landed_at", _TS), ("body", _S)),
    # Micro-batches of a streaming run; committed_at is null until one is finished.
    "consumer_batches": _schema(("batch_id", _L), ("started_at", _TS), ("committed_at", _TS)),
    # Aircraft state written by each of those micro-batches.
    "state_batch_rows": _schema(("batch_id", _L), ("key", _S), *[(c, _S) for c in VALUE_FIELDS],
                                ("message_at", _TS)),
    # Per-model partial counts logged by a streaming run.
    "model_count_log": _schema(("batch_id", _L), ("batch_ms", _L),
                               ("aircraft_model", _S), ("n", _L)),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table: ``<dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _zoned(spark: SparkSession, df: DataFrame, schema: T.StructType) -> DataFrame:
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    cols = [ntz_as_utc(F.col(f.name), tz).alias(f.name)
            if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
            for f in schema.fields]
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a named table with its declared schema."""
    schema = SCHEMAS[name]
    return _zoned(spark, spark.read.schema(schema).parquet(table_path(tables_dir, name)),
                  schema)


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table: ``path`` is a folder that receives new
    Parquet files, or a single file.  New files are picked up oldest first."""
    schema = SCHEMAS[name]
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path) and not any(c in path for c in "*?["):
        # A file source takes folders or globs; a one-character class turns a
        # single file into a glob that matches only itself.
        head, tail = os.path.split(path)
        path = os.path.join(head, f"[{tail[0]}]{tail[1:]}")
    return _zoned(spark, reader.parquet(path), schema)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a named table below ``tables_dir``."""
    return read_stream(spark, table_path(tables_dir, name), name, max_files_per_trigger)
