"""Landed snapshot files as numbered feed lines.

A poller lands each fetched snapshot as one text file.  Reading a file whole
gives exact 0-based line numbers (a line ends at a line feed, a carriage
return, or both in this order; what follows the last ending is a line only if
it is not empty).  Each file is read by one task, so parallelism comes from the
number of snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# File names end in _<poll id>.<extension>, e.g. full_1773446786857_1099511627778.js
POLL_ID_PATTERN = r"_([0-9]+)\.[A-Za-z0-9]+$"


def lines_of(body: Column) -> Column:
    """The lines of a file's whole text."""
    parts = F.split(body, "\r\n|\r|\n", -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, F.lit(1), F.size(parts) - 1)
                  ).otherwise(parts)


def numbered_lines(snapshots: DataFrame) -> DataFrame:
    """From whole snapshots (poll_id, arrival_ms, body) to feed_lines."""
    return snapshots.select("poll_id", "arrival_ms", F.posexplode(lines_of(F.col("body")))
                            .alias("line_no", "line")).select(
        "poll_id", F.col("line_no").cast("bigint").alias("line_no"), "arrival_ms", "line")


def lines_of_files(files: DataFrame) -> DataFrame:
    """From ``(value, file_name, modified)`` rows of whole files to
    feed_lines: poll_id from the file name, arrival_ms from the file's
    modification time, line_no from the position in the file."""
    return numbered_lines(files.select(
        F.regexp_extract("file_name", POLL_ID_PATTERN, 1).cast("bigint").alias("poll_id"),
        F.unix_millis("modified").alias("arrival_ms"), F.col("value").alias("body")))


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """feed_lines from a folder (or glob) of landed snapshot files."""
    files = spark.read.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified"))
    return lines_of_files(files)


def stream_snapshot_files(spark: SparkSession, path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """feed_lines from snapshot files as they land in a folder, each whole
    file in the micro-batch that picks it up."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The keyword form reads each file as one row; the same setting given as
    # an option still yields one row per line.
    files = reader.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified"))
    return lines_of_files(files)


def land_snapshot_files(snapshots: DataFrame, path: str) -> None:
    """Add whole snapshots (poll_id, arrival_ms, body) to ``path`` as one text file each,
    in folders named after both numbers."""
    (snapshots.select("poll_id", "arrival_ms", F.coalesce("body", F.lit("")).alias("body"))
     .repartition("poll_id").write.mode("append").partitionBy("poll_id", "arrival_ms").text(path))


def stream_landed_files(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """feed_lines from the files of ``land_snapshot_files`` as they land: each file is
    taken in once and whole, whenever it comes."""
    reader = spark.readStream.schema("value string, poll_id bigint, arrival_ms bigint")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The writer ends each text with one line feed of its own.
    return numbered_lines(reader.text(path, wholetext=True).withColumn(
        "body", F.expr("left(value, length(value) - 1)")))
