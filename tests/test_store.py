"""The live store ends with the newest state, whatever is written again or late."""

from __future__ import annotations

import fcntl
import functools
import json
import os

from pyspark.sql import functions as F

from skyfeed.operators import state as st
from skyfeed.plans import state as state_plans
from skyfeed.plans import streams
from skyfeed.sources.store import stored_fields, write_newer_state
from skyfeed.sources.tables import read_stream, read_table
from skyfeed.streaming import jobs
from tests import brute
from tests.oracle import assert_rows


class Changed(Exception):
    pass


class FileStore:
    """A store for these tests: one file that all worker processes share, with the part of
    the Redis interface that writers use.  Every tenth transaction meets a conflict."""

    def __init__(self, path: str):
        self.path = path

    def pipeline(self) -> FileStore:
        pipe = FileStore(self.path)
        pipe.calls, pipe.watched = [], None
        return pipe

    def watch(self, *keys: str) -> None:
        self.watched = {k: self._load()["hashes"].get(k) for k in keys}

    def multi(self) -> None:
        self.calls = []

    def hget(self, key: str, field: str) -> None:
        self.calls.append(("hget", key, field))

    def hset(self, key: str, mapping: dict) -> None:
        self.calls.append(("hset", key, mapping))

    def hdel(self, key: str, *fields: str) -> None:
        self.calls.append(("hdel", key, fields))

    def _load(self) -> dict:
        if not os.path.exists(self.path):
            return {"hashes": {}, "runs": 0}
        with open(self.path) as file:
            return json.load(file)

    def execute(self) -> list:
        with open(self.path + ".lock", "w") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            data = self._load()
            hashes, found = data["hashes"], []
            writes = self.watched is not None
            data["runs"] += writes
            conflict = writes and (data["runs"] % 10 == 0 or any(
                hashes.get(k) != v for k, v in self.watched.items()))
            for name, key, value in [] if conflict else self.calls:
                if name == "hget":
                    found.append(hashes.get(key, {}).get(value, "").encode() or None)
                elif name == "hset":
                    hashes.setdefault(key, {}).update(value)
                else:
                    for field in value:
                        hashes[key].pop(field, None)
            if writes:
                with open(self.path + ".new", "w") as file:
                    json.dump(data, file)
                os.replace(self.path + ".new", self.path)
        if conflict:
            raise Changed
        return found


def test_batches_in_any_order_leave_the_newest_state(spark, tmp_path, odd_dir):
    path = str(tmp_path / "store.json")
    write = functools.partial(write_newer_state, client_factory=functools.partial(FileStore, path),
                              conflict=Changed, batch_size=40)
    inbox = str(tmp_path / "inbox")
    records = read_table(spark, odd_dir, "topic_records")
    # Newest records first, then all again.
    newest = records.where(F.col("timestamp") >= F.lit("2026-03-14 03:00:00").cast("timestamp"))
    for part in (newest, records):
        part.coalesce(1).write.mode("append").parquet(inbox)
        stream = read_stream(spark, inbox, "topic_records", max_files_per_trigger=1)
        jobs.keep_store_current(stream, str(tmp_path / "out"), "positions.live", write).awaitTermination()
    with open(path) as file:
        stored = json.load(file)["hashes"]
    want = {r.key: r for r in state_plans.latest_state(spark, odd_dir).collect()}
    assert newest.count() > 0 and set(stored) == set(want)
    for key, row in want.items():
        fields = {name: row[column] for name, column in st.HASH_TO_COLUMN.items()}
        assert {k: v for k, v in stored[key].items() if k != "position"} == {
            k: v for k, v in fields.items() if v is not None}


def test_fields_of_others_stay(spark, tmp_path):
    path = str(tmp_path / "store.json")
    FileStore(path).pipeline().execute()
    with open(path, "w") as file:
        json.dump({"hashes": {"a": {"squawk": "7700", "speed": "1", "altitude": "2"}}, "runs": 0}, file)
    state = spark.createDataFrame([("a", *"12", None, *"4567", 5, "t", 0, 1)], "key string, " + ", ".join(
        f"{f} string" for f in brute.FIELDS) + ", seconds int, topic string, partition int, offset bigint")
    write_newer_state(state.withColumn("timestamp", F.timestamp_seconds("seconds")),
                      functools.partial(FileStore, path), Changed)
    with open(path) as file:
        stored = json.load(file)["hashes"]["a"]
    assert stored["squawk"] == "7700" and stored["speed"] == "4" and "altitude" not in stored


def _want_fields(tables_dir):
    fields = {}
    for r in brute.rows(tables_dir, "store_entries"):
        if r["kind"] == "hash" and r["field"] is not None and r["value"] is not None:
            at = r["key"], r["field"]
            fields[at] = max(fields.get(at, ""), r["value"], key=str.encode)
    fields = {at: (value, None, None, None, None) for at, value in fields.items()}
    for key, d in brute.state(tables_dir).items():
        for name, column in st.HASH_TO_COLUMN.items():
            fields[key, name] = (d[column], *brute.recency(d))
    return [(*at, *row) for at, row in fields.items()]


def test_store_table_in_any_order(spark, tmp_path, odd_dir):
    want = _want_fields(odd_dir)
    assert_rows([tuple(r) for r in streams.stream_state_to_store(spark, odd_dir).collect()], want)
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    records = read_table(spark, odd_dir, "topic_records")
    for part in (records.where("offset % 3 = 2"), records.where("offset % 3 < 2"), records.limit(99)):
        part.coalesce(1).write.mode("append").parquet(inbox)
        jobs.keep_store_table(read_stream(spark, inbox, "topic_records"), out,
                              "positions.live").awaitTermination()
    start = stored_fields(read_table(spark, odd_dir, "store_entries"))
    assert_rows([tuple(r) for r in jobs.read_store_table(spark, out, start).collect()], want)
