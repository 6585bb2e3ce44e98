"""Streaming jobs equal their batch answers however input is cut into
micro-batches, after a stop and restart, and when a batch is replayed."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyfeed.plans import feed as feed_plans
from skyfeed.plans import state as state_plans
from skyfeed.plans import topic as topic_plans
from skyfeed.sources import snapshot_files
from skyfeed.sources.tables import read_stream
from skyfeed.streaming import deliveries, jobs, levels
from tests.oracle import assert_rows


def _split(src: str, dest: str, parts: int, sort_by: str, descending: bool = False) -> list[str]:
    """Write a table as ``parts`` files, rows reordered, returning the paths."""
    t = pq.read_table(src)
    t = t.sort_by([(sort_by, "descending" if descending else "ascending")])
    size = -(-t.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


def _stage(paths: list[str], folder: str) -> None:
    """Land files into a watched folder (a copy, then a rename into place)."""
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        data = pq.read_table(p)
        tmp = os.path.join(os.path.dirname(folder), "." + os.path.basename(p))
        pq.write_table(data, tmp)
        os.replace(tmp, os.path.join(folder, os.path.basename(p)))


@pytest.fixture
def landed_records(tmp_path, odd_dir):
    """The odd topic records cut into 6 files, newest records first, with the
    whole table landed again at the end (every record delivered twice)."""
    parts = _split(os.path.join(odd_dir, "topic_records.parquet"), str(tmp_path / "parts"), 6,
                   "timestamp", descending=True)
    again = pq.read_table(os.path.join(odd_dir, "topic_records.parquet"))
    extra = str(tmp_path / "parts" / "part-999.parquet")
    pq.write_table(again, extra)
    return parts + [extra]


def test_consumer_restart_and_replay(spark, tmp_path, odd_dir, landed_records):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    for cut in (3, len(landed_records)):
        _stage(landed_records[:cut], inbox)
        stream = read_stream(spark, inbox, "topic_records", max_files_per_trigger=1)
        jobs.consume_topic(stream, out, "positions.live").awaitTermination()
    # A further run over the same input and checkpoint adds nothing.
    stream = read_stream(spark, inbox, "topic_records", max_files_per_trigger=1)
    jobs.consume_topic(stream, out, "positions.live").awaitTermination()

    want = state_plans.latest_state(spark, odd_dir).collect()
    from skyfeed.operators import state as st
    got = st.state_rows(jobs.read_state(spark, out)).collect()
    assert_rows([tuple(r) for r in got], [tuple(r) for r in want])

    from skyfeed.plans import streams
    want_counts = streams.stream_model_counts(spark, odd_dir).collect()
    assert_rows([tuple(r) for r in jobs.read_counts(spark, out).collect()],
                [tuple(r) for r in want_counts])
    assert len(os.listdir(os.path.join(out, "state"))) >= 2


def test_replayed_batch_overwrites_its_output(spark, tmp_path, odd_dir, landed_records):
    """Deleting the last commit makes Spark run the last batch again; its
    outputs are replaced, not added to."""
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    _stage(landed_records, inbox)
    stream = read_stream(spark, inbox, "topic_records", max_files_per_trigger=2)
    jobs.consume_topic(stream, out, "positions.live").awaitTermination()
    before = sorted(tuple(r) for r in jobs.read_counts(spark, out).collect())
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    stream = read_stream(spark, inbox, "topic_records", max_files_per_trigger=2)
    jobs.consume_topic(stream, out, "positions.live").awaitTermination()
    assert sorted(tuple(r) for r in jobs.read_counts(spark, out).collect()) == before


def test_old_and_repeated_records_need_no_stream_state(spark, tmp_path):
    """A copy that comes many batches later is dropped, an old record that comes
    for the first time is kept, and Spark holds no state for either."""
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    os.makedirs(inbox)
    # Offsets of each file; the records are made up, a day apart for each offset.
    files = [[500_000, 500_001], [500_002, None], [900_000], [3, 500_001, 500_001], [3, None]]
    for i, offsets in enumerate(files):
        rows = [(b"QM-TEST", b"1.5 2.5 100 200 A320 SCL LIM", "positions.live", 0, o,
                 86_400 * (o or 0) % 10**9, 0) for o in offsets]
        df = spark.createDataFrame(
            rows, "key binary, value binary, topic string, partition int, offset long, t long, "
                  "timestamp_type int").withColumn("timestamp", F.timestamp_seconds("t")).drop("t")
        path = os.path.join(inbox, f"part-{i}.parquet")
        pq.write_table(df.toArrow(), path)
        os.utime(path, (1_000_000_000 + i, 1_000_000_000 + i))
    stream = read_stream(spark, inbox, "topic_records", max_files_per_trigger=1)
    query = jobs.land_messages(stream, out, "positions.live")
    query.awaitTermination()
    assert all(not p["stateOperators"] for p in query.recentProgress)
    got = [r.offset for r in jobs.read_landed(spark, out).collect()]
    assert sorted(got, key=str) == [3, 500_000, 500_001, 500_002, 900_000, None]


def test_dashboard_stream_any_order(spark, tmp_path, odd_dir, landed_records):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    _stage(landed_records, inbox)
    stream = read_stream(spark, inbox, "topic_records", max_files_per_trigger=1)
    jobs.dashboard_stream(stream, out, "positions.live").awaitTermination()
    want = state_plans.dashboard_refresh(spark, odd_dir).collect()
    assert_rows([tuple(r) for r in jobs.read_dashboard(spark, out).collect()],
                [tuple(r) for r in want])


def test_producer_restart_no_loss_no_repeat(spark, tmp_path, odd_dir):
    parts = _split(os.path.join(odd_dir, "feed_lines.parquet"), str(tmp_path / "parts"), 5,
                   "arrival_ms")
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    for cut in (2, 5):
        _stage(parts[:cut], inbox)
        stream = read_stream(spark, inbox, "feed_lines", max_files_per_trigger=1)
        jobs.produce_topic(stream, out, "positions.live").awaitTermination()
    # The same snapshot lines landing again, in a new file, yield no new messages.
    dup = str(tmp_path / "parts" / "part-dup.parquet")
    pq.write_table(pq.read_table(parts[1]), dup)
    _stage([dup], inbox)
    stream = read_stream(spark, inbox, "feed_lines", max_files_per_trigger=1)
    jobs.produce_topic(stream, out, "positions.live").awaitTermination()
    got = jobs.read_messages(spark, out)
    want = topic_plans.snapshot_to_topic(spark, odd_dir, out_dir=str(tmp_path / "batch"))
    assert_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    counts = jobs.read_line_status_counts(spark, out).groupBy().sum("n").first()[0]
    assert counts == feed_plans.line_status(spark, odd_dir).dropDuplicates(
        ["poll_id", "line_no"]).count()


def test_line_status_stream(spark, odd_dir):
    from skyfeed.functions.time import interval_end_ms
    from skyfeed.plans import streams
    got = streams.stream_line_status_counts(spark, odd_dir)
    lines = feed_plans.line_status(spark, odd_dir).dropDuplicates(["poll_id", "line_no"])
    want = (lines.groupBy(interval_end_ms(F.col("arrival_ms")).alias("batch_ms"), "status")
            .count())
    assert_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_late_tolerant_counts_drop_only_late_records(spark, tmp_path, odd_dir):
    parts = _split(os.path.join(odd_dir, "topic_records.parquet"), str(tmp_path / "parts"), 4,
                   "timestamp")
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    _stage(parts, inbox)
    stream = read_stream(spark, inbox, "topic_records", max_files_per_trigger=1)
    jobs.late_tolerant_counts_stream(stream, out, "positions.live",
                                     lateness="1 hour").awaitTermination()
    got = {(r.batch_ms, r.aircraft_model): r.n for r in jobs.read_latest_totals(spark, out).collect()}
    from skyfeed.plans import streams
    full = {(r.batch_ms, r.aircraft_model): r.n
            for r in streams.stream_model_counts(spark, odd_dir).collect()}
    assert got and all(got[k] <= full[k] for k in got)
    assert sum(got.values()) <= sum(full.values())


def _undo_last_commit(out: str) -> int:
    """As if the job had stopped just before Spark noted its last batch as finished."""
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return last


def test_a_batch_is_seen_whole_or_not_at_all(spark, tmp_path, landed_records, monkeypatch):
    """The job stops between two outputs of a batch: readers see neither, and the next
    run writes the batch again in full."""
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")

    def results():
        return [sorted(map(tuple, read(spark, out).collect()), key=str)
                for read in (jobs.read_state, jobs.read_counts)]

    def consume():
        stream = read_stream(spark, inbox, "topic_records", max_files_per_trigger=1)
        jobs.consume_topic(stream, out, "positions.live").awaitTermination()

    _stage(landed_records[:3], inbox)
    consume()
    before = results()
    _stage(landed_records[3:4], inbox)
    with monkeypatch.context() as broken:
        whole = jobs.write_merged

        def stop_at_counts(df, folder, *rest):
            if folder.endswith("counts"):
                raise RuntimeError("stopped")
            whole(df, folder, *rest)

        broken.setattr(jobs, "write_merged", stop_at_counts)
        with pytest.raises(StreamingQueryException):
            consume()
    assert results() == before
    consume()
    after = results()
    assert after != before
    _undo_last_commit(out)
    assert results() == before
    consume()
    assert results() == after


def test_few_folders_hold_a_thousand_batches():
    held = {}
    for batch in range(1000):
        held[batch] = {batch}.union(*(held[k] for k in levels.taken_over(batch)))
        folders = levels.standing(batch)
        assert len(folders) <= 10
        assert sorted(b for k in folders for b in held[k]) == list(range(batch + 1))


def test_taken_numbers_are_kept_as_ranges(spark, tmp_path):
    folder = str(tmp_path / "ranges")
    ids = deliveries.TOPIC_RECORDS
    offsets = [(0, 400_000), (400_005, 1_000_000), (400_002, 400_004), (399_990, 400_010)]
    fresh = []
    for batch_id, (start, stop) in enumerate(offsets):
        batch = spark.range(start, stop).selectExpr("'positions.live' AS topic", "0 AS partition",
                                                    "id AS offset", "id AS other")
        batch = batch.unionByName(batch.where("offset % 1000 = 0"))
        for _ in range(2):  # the second time as a replay
            new = deliveries.first_deliveries(batch, ids, folder, batch_id).checkpoint()
            deliveries.note_deliveries(new, ids, folder, batch_id)
        fresh.append(sorted(r.offset for r in new.collect()) if new.count() < 100 else new.count())
    assert fresh == [400_000, 599_995, [400_002, 400_003], [400_000, 400_001, 400_004]]
    taken = levels.read_merged(spark, folder, spark.read.parquet(folder).drop("batch_id").schema, 3)
    assert taken.count() == 10 and taken.selectExpr("sum(last - first + 1)").first()[0] == 1_000_000


def test_each_batch_is_computed_once(spark, tmp_path, odd_dir, monkeypatch):
    """Readers of a batch that start together on two machines would both compute it."""
    def seen(batch, ids, folder, batch_id):
        fresh = deliveries.first_deliveries(batch, ids, folder, batch_id)
        plan = fresh._jdf.queryExecution().optimizedPlan().toString()
        held = [i.numCachedPartitions() == i.numPartitions() for i in
                spark.sparkContext._jsc.sc().getRDDStorageInfo()] if batch.is_cached else []
        readers.append((plan.count("LogicalRDD") + plan.count("InMemoryRelation"), bool(held) and all(held)))
        return fresh

    readers = []
    monkeypatch.setattr(jobs, "first_deliveries", seen)
    inbox = str(tmp_path / "inbox")
    _stage(_split(os.path.join(odd_dir, "feed_lines.parquet"), str(tmp_path / "parts"), 2, "arrival_ms"), inbox)
    jobs.produce_topic(read_stream(spark, inbox, "feed_lines", 1), str(tmp_path / "out"),
                       "positions.live").awaitTermination()
    assert readers == [(1, False), (2, True)]


def test_snapshot_files_are_taken_in_once_whenever_they_land(spark, tmp_path):
    """Files land between runs, late and out of order.  Their lines are made up."""
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    snapshots = [(7, 700, "a\nb\n"), (9, 900, ""), (8, 950, "c\r\nd"), (2, 990, "e"), (7, 995, "f\n\n")]
    want = {(7, 0, 700, "a"), (7, 1, 700, "b"), (8, 0, 950, "c"), (8, 1, 950, "d"), (2, 0, 990, "e"),
            (7, 0, 995, "f"), (7, 1, 995, "")}
    for part in (snapshots[:2], snapshots[2:], []):
        if part:
            snapshot_files.land_snapshot_files(
                spark.createDataFrame(part, "poll_id bigint, arrival_ms bigint, body string"), inbox)
        jobs.land_lines(snapshot_files.stream_landed_files(spark, inbox, 2), out).awaitTermination()
    got = [tuple(r) for r in jobs.read_lines(spark, out).collect()]
    assert len(got) == len(want) and set(got) == want
