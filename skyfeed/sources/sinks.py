"""Writers for job outputs: Parquet folders, JSON lines, and a Kafka topic.

Outputs go to folders a job owns.  Micro-batch outputs are written below
``<folder>/batch_id=<n>`` and overwritten when a batch is replayed, so a
replay never adds rows twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write (or replace) a Parquet folder owned by the job."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row from a string column (JSON objects)."""
    df.select(column).write.mode("overwrite").text(path)


def batch_path(folder: str, batch_id: int) -> str:
    return os.path.join(folder, f"batch_id={batch_id}")


def write_batch(df: DataFrame, folder: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Idempotent micro-batch write: replaying batch ``batch_id`` replaces
    what its earlier attempt wrote."""
    write_table(df, batch_path(folder, batch_id), partition_by)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str,
                  form: str = "parquet") -> DataFrame:
    """A folder of files, or no rows when it has not been written yet."""
    try:
        return spark.read.schema(schema).format(form).load(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs below ``folder`` with a ``batch_id`` column;
    empty when nothing has been written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return read_or_empty(spark, folder, full)


def publish_kafka(messages: DataFrame, bootstrap_servers: str,
                  topic_column: str = "topic") -> None:
    """Publish messages keyed by aircraft key, key and value as UTF-8 bytes.

    Needs the Spark Kafka connector on the classpath."""
    (messages.selectExpr(f"{topic_column} AS topic", "CAST(key AS BINARY) AS key",
                         "CAST(value AS BINARY) AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())


def write_store_hashes(hash_rows: DataFrame, client_factory, batch_size: int = 500) -> None:
    """Write (key, field, value) rows to a key-value store as hashes, from the
    executors.  ``client_factory()`` returns a client with ``pipeline()``
    whose pipelines offer ``hset(key, mapping=...)`` and ``execute()`` (the
    usual Redis client interface).  Rows of one key are grouped so all seven
    fields of an aircraft are replaced together."""
    from pyspark.sql import functions as F

    grouped = hash_rows.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))

    def write_partition(rows):
        client = client_factory()
        pipe = client.pipeline()
        n = 0
        for row in rows:
            pipe.hset(row["key"], mapping=dict(row["fields"]))
            n += 1
            if n % batch_size == 0:
                pipe.execute()
        pipe.execute()

    grouped.foreachPartition(write_partition)
