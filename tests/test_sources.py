"""Readers and writers: snapshot files, table streams, store hashes."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from skyfeed.plans import state as state_plans
from skyfeed.sources.sinks import write_store_hashes
from skyfeed.sources.snapshot_files import read_snapshot_files
from tests.oracle import assert_rows


def test_snapshot_files_give_back_the_lines(spark, tmp_path, small_dir):
    """Land the small feed as one file per poll, read it back as lines."""
    rows = pq.read_table(os.path.join(small_dir, "feed_lines.parquet")).to_pylist()
    polls = {}
    for r in rows:
        polls.setdefault(r["poll_id"], {})[r["line_no"]] = r["line"]
    folder = tmp_path / "landed"
    folder.mkdir()
    expected = []
    for poll, lines in polls.items():
        n = max(lines) + 1
        # A made-up snapshot body: the table's lines, blanks where lines are absent.
        body = [lines.get(i, "") for i in range(n)]
        if any("\n" in b or "\r" in b for b in body):
            continue
        (folder / f"full_0_{poll}.js").write_text("\n".join(body) + "\n", newline="")
        expected += [(poll, i, body[i]) for i in range(n)]
    got = read_snapshot_files(spark, str(folder)).select("poll_id", "line_no", "line")
    assert_rows([tuple(r) for r in got.collect()], expected)


def test_carriage_returns_end_lines(spark, tmp_path):
    (tmp_path / "full_1_42.js").write_text("head\nab\r\n\nlast", newline="")
    got = sorted((r.line_no, r.line) for r in read_snapshot_files(spark, str(tmp_path)).collect())
    assert got == [(0, "head"), (1, "ab"), (2, ""), (3, "last")]


class _FileStore:
    """A stand-in for a key-value store client: each pipeline appends its
    hashes as JSON lines to a file of its own in a folder."""

    def __init__(self, folder):
        import uuid
        self.path = os.path.join(folder, uuid.uuid4().hex + ".jsonl")
        self.pending = []

    def pipeline(self):
        return self

    def hset(self, key, mapping):
        self.pending.append({"key": key, "fields": mapping})

    def execute(self):
        import json
        with open(self.path, "a") as f:
            for item in self.pending:
                f.write(json.dumps(item) + "\n")
        self.pending = []


def test_store_hashes_hold_the_state(spark, small_dir, tmp_path):
    import functools
    import json
    rows = state_plans.state_hash_rows(spark, small_dir)
    write_store_hashes(rows, functools.partial(_FileStore, str(tmp_path)), batch_size=7)
    stored = {}
    for name in os.listdir(tmp_path):
        for line in open(tmp_path / name):
            item = json.loads(line)
            stored[item["key"]] = item["fields"]
    state = {r.key: r for r in state_plans.latest_state(spark, small_dir).collect()}
    assert set(stored) == set(state)
    for k, r in state.items():
        assert stored[k] == {"latitude": r.latitude, "longitude": r.longitude,
                             "altitude": r.altitude, "speed": r.speed,
                             "aircraftModel": r.aircraft_model, "origin": r.origin,
                             "destination": r.destination}


def test_streamed_snapshot_files_feed_the_producer(spark, tmp_path, small_dir):
    """Snapshot files landing in a folder flow through the streaming producer
    and give the same messages as the batch producer over the same lines."""
    from skyfeed.operators import messages as msg
    from skyfeed.operators.feed import extract_reports
    from skyfeed.sources.snapshot_files import stream_snapshot_files
    from skyfeed.streaming import jobs

    rows = pq.read_table(os.path.join(small_dir, "feed_lines.parquet")).to_pylist()
    polls = {}
    for r in rows:
        polls.setdefault(r["poll_id"], {})[r["line_no"]] = r["line"]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for poll, lines in sorted(polls.items())[:6]:
        # A made-up snapshot body built from the table's lines.
        body = [lines.get(i, "") for i in range(max(lines) + 1)]
        if not any("\n" in b for b in body):
            (inbox / f"full_0_{poll}.js").write_text("\n".join(body), newline="")
    out = str(tmp_path / "out")
    stream = stream_snapshot_files(spark, str(inbox), max_files_per_trigger=2)
    jobs.produce_topic(stream, out, "positions.live").awaitTermination()
    got = jobs.read_messages(spark, out).select("key", "value", "poll_id", "line_no")
    batch_lines = read_snapshot_files(spark, str(inbox))
    want = msg.encode_messages(extract_reports(batch_lines), "positions.live").select(
        "key", "value", "poll_id", "line_no")
    assert got.count() > 0
    assert_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_blank_last_line_of_a_snapshot_file_stays(spark, tmp_path):
    (tmp_path / "full_1_42.js").write_text("head\na\n\n", newline="")
    got = [(r.line_no, r.line) for r in read_snapshot_files(spark, str(tmp_path)).collect()]
    assert sorted(got) == [(0, "head"), (1, "a"), (2, "")]


def test_landed_snapshots_are_read_whole(spark, odd_dir):
    import re

    from skyfeed.plans.polls import raw_snapshot_scan
    from skyfeed.sources.tables import read_table

    want = []
    for row in read_table(spark, odd_dir, "landed_snapshots").collect():
        lines = re.split("\r\n|\r|\n", row.body)
        want += [(row.poll_id, k, line) for k, line in enumerate(lines if lines[-1] else lines[:-1])]
    got = raw_snapshot_scan(spark, odd_dir).select("poll_id", "line_no", "line").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_numbers_end_with_the_text(spark):
    from pyspark.sql import functions as F

    from skyfeed.functions.text import decimal_or_null, integer_or_null

    row = spark.createDataFrame([("12.5\n", "7\n", "12.5")], "a string, b string, c string").select(
        decimal_or_null(F.col("a")), integer_or_null(F.col("b")), decimal_or_null(F.col("c"))).first()
    assert tuple(row) == (None, None, 12.5)
