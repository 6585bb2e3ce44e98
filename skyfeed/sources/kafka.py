"""Kafka topics as topic-record DataFrames (needs the Spark Kafka connector).

The reader returns the columns of the ``topic_records`` table, so every
operator runs unchanged on a live topic.  Topics are named comma-separated,
each read once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfeed.operators.messages import parse_topics


def _records(df: DataFrame, headers: bool) -> DataFrame:
    return df.select("key", "value", "topic", "partition", "offset", "timestamp",
                     F.col("timestampType").alias("timestamp_type"), *["headers"] * headers)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: str | Iterable[str],
               streaming: bool = True, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None, headers: bool = False) -> DataFrame:
    """Records of the named topics, as a stream (default) or a batch; with their headers
    if asked for, as ``live_topic.distinct_messages`` needs them."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(parse_topics(topics)))
              .option("startingOffsets", starting_offsets)
              .option("includeHeaders", str(headers).lower()))
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _records(reader.load(), headers)
