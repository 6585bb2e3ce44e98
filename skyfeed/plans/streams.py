"""Streaming jobs run over a landed table until its input is consumed.

Each query starts its stream on the table (read as a stream of files) with an
available-now trigger, writes below a fresh run folder of the checkpoint root,
waits for the input to be consumed and returns the job's output, read back.
The same jobs run continuously with a processing-time trigger.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfeed.functions.time import HOUR_MS, epoch_ms, floor_ms
from skyfeed.operators import state as st
from skyfeed.plans.tracks import sessions
from skyfeed.session import new_run_dir
from skyfeed.sources import live_topic
from skyfeed.sources.snapshot_files import (
    land_snapshot_files, numbered_lines, stream_landed_files)
from skyfeed.sources.store import stored_fields
from skyfeed.sources.tables import read_table, read_table_stream
from skyfeed.streaming import jobs

LIVE = "positions.live"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "topic_records")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "feed_lines")


def _snapshot_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered_lines(read_table_stream(spark, tables_dir, "landed_snapshots").select(
        "poll_id", epoch_ms(F.col("landed_at")).alias("arrival_ms"), "body"))


def _consume(spark: SparkSession, tables_dir: str, topics: str, name: str) -> str:
    out = new_run_dir(spark, name)
    jobs.consume_topic(_records(spark, tables_dir), out, topics).awaitTermination()
    return out


def topic_to_state_and_counts(spark: SparkSession, tables_dir: str,
                              topics: str = LIVE) -> DataFrame:
    """Consumer job: latest state per key (returned) and per-model interval
    counts, rejected records counted by reason, positions committed last."""
    out = _consume(spark, tables_dir, topics, "topic_to_state_and_counts")
    return st.state_rows(jobs.read_state(spark, out))


def stream_latest_state(spark: SparkSession, tables_dir: str, topics: str = LIVE) -> DataFrame:
    """Latest state per key kept current as records stream in."""
    out = _consume(spark, tables_dir, topics, "stream_latest_state")
    return st.state_rows(jobs.read_state(spark, out))


def stream_model_counts(spark: SparkSession, tables_dir: str, topics: str = LIVE) -> DataFrame:
    """Messages per model in tumbling 2-second intervals of record time."""
    out = _consume(spark, tables_dir, topics, "stream_model_counts")
    return jobs.read_counts(spark, out)


def stream_dashboard(spark: SparkSession, tables_dir: str, topics: str = LIVE) -> DataFrame:
    """The eight most recently updated aircraft, refreshed per micro-batch."""
    out = new_run_dir(spark, "stream_dashboard")
    jobs.dashboard_stream(_records(spark, tables_dir), out, topics).awaitTermination()
    return jobs.read_dashboard(spark, out)


def sliding_model_counts(spark: SparkSession, tables_dir: str, topics: str = LIVE) -> DataFrame:
    """Messages per model in 10-second windows sliding every 2 seconds."""
    out = new_run_dir(spark, "sliding_model_counts")
    jobs.sliding_counts_stream(_records(spark, tables_dir), out, topics).awaitTermination()
    return jobs.read_counts(spark, out, "windows").withColumnRenamed("batch_ms",
                                                                     "window_end_ms")


def late_tolerant_model_counts(spark: SparkSession, tables_dir: str, topics: str = LIVE,
                               lateness: str = "10 minutes") -> DataFrame:
    """Interval counts that close after ``lateness`` and drop later records."""
    out = new_run_dir(spark, "late_tolerant_model_counts")
    jobs.late_tolerant_counts_stream(_records(spark, tables_dir), out, topics,
                                     lateness=lateness).awaitTermination()
    return jobs.read_latest_totals(spark, out)


def flight_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 600_000) -> DataFrame:
    """Sessions of each aircraft from streamed accepted messages (all topics)."""
    out = new_run_dir(spark, "flight_sessions")
    jobs.land_messages(_records(spark, tables_dir), out, None).awaitTermination()
    return sessions(jobs.read_landed(spark, out), gap_ms)


def stream_state_changes(spark: SparkSession, tables_dir: str, topics: str = LIVE) -> DataFrame:
    """Change feed of the state from streamed messages."""
    out = new_run_dir(spark, "stream_state_changes")
    jobs.land_messages(_records(spark, tables_dir), out, topics).awaitTermination()
    landed = jobs.read_landed(spark, out)
    return st.change_feed(landed, floor_ms(epoch_ms(F.col("timestamp")), HOUR_MS))


def stream_line_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line statuses per 2-second arrival interval as snapshots land."""
    out = new_run_dir(spark, "stream_line_status_counts")
    jobs.line_status_stream(_lines(spark, tables_dir), out).awaitTermination()
    return jobs.read_line_status_counts(spark, out)


def snapshot_stream_to_topic(spark: SparkSession, tables_dir: str,
                             topic: str = LIVE) -> DataFrame:
    """Streaming producer: landed lines become topic messages continuously."""
    out = new_run_dir(spark, "snapshot_stream_to_topic")
    jobs.produce_topic(_lines(spark, tables_dir), out, topic).awaitTermination()
    return jobs.read_messages(spark, out)


def raw_snapshot_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines of snapshot files, from a watched folder in which each snapshot
    lands as one text file; each is taken in once and whole."""
    inbox, out = new_run_dir(spark, "snapshot-files"), new_run_dir(spark, "raw_snapshot_stream")
    land_snapshot_files(read_table(spark, tables_dir, "landed_snapshots").withColumn(
        "arrival_ms", epoch_ms("landed_at")), inbox)
    jobs.land_lines(stream_landed_files(spark, inbox), out).awaitTermination()
    return jobs.read_lines(spark, out)


def snapshots_to_live_state(spark: SparkSession, tables_dir: str, topic: str = LIVE) -> DataFrame:
    """The whole run in one job: landed snapshots become messages, and these the
    latest state (returned), model counts and the dashboard."""
    out = new_run_dir(spark, "snapshots_to_live_state")
    jobs.snapshots_to_state(_snapshot_lines(spark, tables_dir), out, topic).awaitTermination()
    return jobs.read_live_state(spark, out)


def publish_live_topic(spark: SparkSession, tables_dir: str, topic: str = LIVE) -> DataFrame:
    """Producer job for a live topic: the messages of new snapshots, as a reader gets them
    after dropping those sent again."""
    out = new_run_dir(spark, "publish_live_topic")
    folder = os.path.join(out, "topic")
    jobs.publish_snapshots(_snapshot_lines(spark, tables_dir), out, topic,
                           partial(live_topic.append_to_folder, folder=folder)).awaitTermination()
    return live_topic.distinct_messages(live_topic.read_folder(spark, folder))


def stream_state_to_store(spark: SparkSession, tables_dir: str, topics: str = LIVE) -> DataFrame:
    """Consumer job for the store: every field of every hash after the stream was written
    on top of what the store held."""
    out = new_run_dir(spark, "stream_state_to_store")
    jobs.keep_store_table(_records(spark, tables_dir), out, topics).awaitTermination()
    return jobs.read_store_table(spark, out,
                                 stored_fields(read_table(spark, tables_dir, "store_entries")))
