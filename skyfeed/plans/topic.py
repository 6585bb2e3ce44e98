"""Queries and jobs over topic records and the messages they carry."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfeed.functions.time import epoch_ms, hour_floor_ms
from skyfeed.operators import feed as feed_ops
from skyfeed.operators import messages as msg
from skyfeed.operators.aggregate import latest_per_key
from skyfeed.session import new_run_dir
from skyfeed.sources.sinks import publish_kafka, write_table
from skyfeed.sources.tables import read_table

DEFAULT_TOPIC = "positions.live"

# Reference SQL (DuckDB) over a view named topic_records.
REDELIVERED_RECORDS_SQL = """
SELECT topic, partition, "offset", count(*) AS copies FROM topic_records
GROUP BY ALL HAVING count(*) >= 2
"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record unpacked into seven fields, with its status."""
    return msg.decode_messages(_records(spark, tables_dir))


def topic_subscribe(spark: SparkSession, tables_dir: str,
                    topics: str = "positions.live,positions.backfill,positions.live"
                    ) -> DataFrame:
    """Records of a comma-separated set of topics, key and value as text,
    delivered copies kept as delivered."""
    return msg.as_text(msg.subscribe(_records(spark, tables_dir), topics))


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude, longitude, altitude and speed of accepted messages as numbers,
    one row per message and metric."""
    return msg.metric_series(msg.accepted_messages(_records(spark, tables_dir)))


def message_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose message does not decode back into the same fields."""
    lines = read_table(spark, tables_dir, "feed_lines")
    return msg.roundtrip_failures(feed_ops.extract_reports(lines))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once, with the number of copies."""
    return (_records(spark, tables_dir).groupBy(*msg.RECORD_ID)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def topic_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per topic, hour and decode status."""
    d = msg.decode_messages(_records(spark, tables_dir))
    return (d.groupBy("topic", hour_floor_ms(epoch_ms(F.col("timestamp"))).alias("hour_ms"),
                      "status").agg(F.count(F.lit(1)).alias("n")))


def multi_topic_latest_state(spark: SparkSession, tables_dir: str,
                             topics: str = "positions.live,positions.backfill") -> DataFrame:
    """Latest state per key across several topics, with the winning record."""
    accepted = msg.accepted_messages(msg.subscribe(_records(spark, tables_dir), topics))
    s = latest_per_key(accepted, ["key"], list(msg.RECENCY),
                       ["latitude", "longitude", "altitude", "speed", "aircraft_model",
                        "origin", "destination"])
    return s.select("key", "latitude", "longitude", "altitude", "speed", "aircraft_model",
                    "origin", "destination", "topic", "partition", "offset")


def labelled_reports(lines: DataFrame) -> DataFrame:
    """Every distinct line with its status, raw text and report fields
    (fields are meaningful for ok lines only)."""
    tok = F.col("_tok")
    return (feed_ops.tokenized(lines)
            .select(*feed_ops.ORDERING, "line",
                    feed_ops.status_of(F.col("line_no"), F.col("line"), tok).alias("status"),
                    *feed_ops.report_columns(tok))
            .dropDuplicates(["poll_id", "line_no"]))


def snapshot_to_topic(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                      out_dir: str | None = None,
                      kafka_servers: str | None = None) -> DataFrame:
    """Producer job: validate landed lines, publish one keyed message per ok
    report, keep rejected lines in a quarantine table and record line counts
    per status.  Messages go to a folder partitioned by topic, and to Kafka
    when servers are given.  Returns the messages written, read back."""
    out = out_dir or new_run_dir(spark, "snapshot_to_topic")
    lines = read_table(spark, tables_dir, "feed_lines")
    # Label and parse every distinct line once; the three outputs read that
    # table back instead of parsing the feed three times.
    labelled = labelled_reports(lines)
    write_table(labelled, os.path.join(out, "labelled"))
    labelled = spark.read.parquet(os.path.join(out, "labelled"))
    ok = labelled.where(F.col("status") == "ok")
    write_table(labelled.where(F.col("status") != "ok").select(
        *feed_ops.ORDERING, "status", "line"), os.path.join(out, "quarantine"))
    messages = msg.encode_messages(ok, topic)
    write_table(messages, os.path.join(out, "messages"), partition_by=["topic"])
    write_table(labelled.groupBy("status").agg(F.count(F.lit(1)).alias("n")),
                os.path.join(out, "status_counts"))
    if kafka_servers:
        publish_kafka(messages, kafka_servers)
    # The declared schema holds when no line is ok and keeps topic names text.
    written = spark.read.schema(messages.schema).parquet(os.path.join(out, "messages"))
    return written.select("topic", "key", "value", "poll_id", "line_no", "arrival_ms")
