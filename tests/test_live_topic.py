"""Messages of a live topic: each once for its readers, however often it was sent."""

from __future__ import annotations

import functools
import os

import pytest
from pyspark.errors import StreamingQueryException

from skyfeed.plans import polls, streams
from skyfeed.operators import feed as feed_ops
from skyfeed.sources import live_topic
from skyfeed.streaming import jobs
from tests.conftest import data_root
from tests.brute import FIELDS
from tests.oracle import assert_rows


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _want(lines, topic):
    return [(f"{r.poll_id}-{r.line_no}", topic, r.key.encode(),
             " ".join(r[f] or "" for f in FIELDS).encode())
            for r in feed_ops.extract_reports(lines).collect()]


def _got(messages):
    assert messages.columns == ["message_id", "topic", "key", "value"]
    return [(r.message_id, r.topic, bytes(r.key), bytes(r.value)) for r in messages.collect()]


def test_every_report_is_one_message(spark, tables):
    want = _want(polls.raw_snapshot_scan(spark, tables), "t.1")
    assert want
    assert_rows(_got(streams.publish_live_topic(spark, tables, "t.1")), want)


def test_a_batch_sent_again_adds_no_message(spark, odd_dir, tmp_path):
    lines = polls.raw_snapshot_scan(spark, odd_dir)
    inbox, out, topic = (str(tmp_path / name) for name in ("inbox", "out", "topic"))

    def send_and_break(records):
        live_topic.append_to_folder(records, topic)
        raise ConnectionError("made up: the job ends before its batch is committed")

    def publish(send):
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        jobs.publish_snapshots(stream, out, "t", send).awaitTermination()

    lines.repartition(3, "poll_id").write.parquet(inbox)
    with pytest.raises(StreamingQueryException):
        publish(send_and_break)
    publish(functools.partial(live_topic.append_to_folder, folder=topic))
    want = _want(lines, "t")
    records = live_topic.read_folder(spark, topic)
    assert records.count() > len(want)
    assert_rows(_got(live_topic.distinct_messages(records)), want)
