"""A live topic whose messages carry an id, so that readers can drop what was sent again.

A stream that is stopped midway sends its last batch once more, and a topic keeps both.
Each message therefore names its report in a header.  The records have the columns that
Spark's Kafka connector writes and reads; a topic can also be kept in a folder, to which
batches are appended as they are to a broker's log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfeed.sources.sinks import read_or_empty

ID_HEADER = "message-id"
RECORD_SCHEMA = ("topic string, key binary, value binary, "
                 "headers array<struct<key: string, value: binary>>")


def to_records(messages: DataFrame) -> DataFrame:
    """Encoded messages as records to send, with the id ``<poll_id>-<line_no>``."""
    message_id = F.concat_ws("-", F.col("poll_id").cast("string"), F.col("line_no").cast("string"))
    return messages.select(
        "topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.array(F.struct(F.lit(ID_HEADER).alias("key"), message_id.cast("binary").alias("value")))
        .alias("headers"))


def send_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send records with their headers (needs the Spark Kafka connector)."""
    (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("includeHeaders", "true").save())


def append_to_folder(records: DataFrame, folder: str) -> None:
    """Add records to a topic kept in a folder, also those that are there already."""
    records.write.mode("append").parquet(folder)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a topic kept in a folder, as often as they were sent."""
    return read_or_empty(spark, folder, RECORD_SCHEMA)


def distinct_messages(records: DataFrame) -> DataFrame:
    """Each message of a topic once, with its id.  Records without an id come from other
    senders and are left out."""
    own = F.filter("headers", lambda header: header.key == ID_HEADER)
    return (records.select(F.get(own, F.lit(0)).value.cast("string").alias("message_id"),
                           "topic", "key", "value")
            .where(F.col("message_id").isNotNull()).dropDuplicates(["topic", "message_id"]))
