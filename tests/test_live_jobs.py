"""Whole-snapshot streams, state upkeep, round trips and lookups in time."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyfeed.operators import compaction
from skyfeed.operators import feed as feed_ops
from skyfeed.plans import offsets, polls, streams
from skyfeed.plans import state as state_plans
from skyfeed.sources.tables import read_table
from skyfeed.streaming import jobs
from tests import brute
from tests.oracle import assert_rows, assert_same


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request):
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


def _tuples(df):
    return [tuple(r) for r in df.collect()]


def _lines(tables_dir):
    out = []
    for r in brute.rows(tables_dir, "landed_snapshots"):
        parts = re.split("\r\n|\r|\n", r["body"])
        parts = parts if parts[-1] else parts[:-1]
        out += [(r["poll_id"], i, brute.ms(r["landed_at"]), line) for i, line in enumerate(parts)]
    return out


def test_snapshot_lines(spark, tables):
    want = _lines(tables)
    assert_rows(_tuples(polls.raw_snapshot_scan(spark, tables)), want)
    assert_rows(_tuples(streams.raw_snapshot_stream(spark, tables)), want)


def test_live_state_in_any_cut(spark, tables, scratch):
    lines = spark.createDataFrame(_lines(tables), "poll_id bigint, line_no bigint, arrival_ms bigint, "
                                                  "line string")
    best, n, counts = {}, Counter(), Counter()
    for r in feed_ops.extract_reports(lines).collect():
        if r.key is None or not r.destination:
            continue
        n[r.key] += 1
        counts[(r.arrival_ms // 2000 + 1) * 2000, r.aircraft_model] += 1
        order = (r.arrival_ms, r.poll_id, r.line_no)
        best[r.key] = max(best.get(r.key, (order,)), (order, *[r[f] for f in brute.FIELDS]))
    want = [(k, *v[1:], *v[0], n[k]) for k, v in best.items()]
    got = streams.snapshots_to_live_state(spark, tables)
    columns = ["key", *brute.FIELDS, "arrival_ms", "poll_id", "line_no", "n_messages"]
    assert got.columns == columns
    assert_rows(_tuples(got), want)

    # The same files in another order and one in each micro-batch, with a stop between.
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    for part in range(4):
        lines.where(F.pmod(F.xxhash64("poll_id"), F.lit(4)) == part).coalesce(1).write.mode(
            "append").parquet(inbox)
        if part % 2:
            stream = (spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(inbox))
            jobs.snapshots_to_state(stream, out, "positions.live").awaitTermination()
    assert_rows(_tuples(jobs.read_live_state(spark, out)), want)
    assert_rows(_tuples(jobs.read_counts(spark, out)), [(*k, v) for k, v in counts.items()])
    newest = sorted(best, key=lambda k: best[k][0])[-8:]
    assert [r.key for r in jobs.read_live_dashboard(spark, out).orderBy("rank").collect()] == newest
    marker = spark.read.parquet(f"{out}/marker").orderBy(F.desc("batch_id")).first()
    assert marker.key == newest[0]
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() + sum(1 for _ in jobs.read_messages(spark, out).collect()) == lines.count()
    assert bad.where("status = 'ok' or status is null").count() == 0


def test_compaction_in_several_runs(spark, tables, scratch):
    rows, batches, counts = (read_table(spark, tables, t) for t in (
        "state_batch_rows", "consumer_batches", "model_count_log"))
    # First only every third batch is committed, so smaller numbers follow later.
    early = batches.withColumn("committed_at", F.when(F.col("batch_id") % 3 == 0, F.col("committed_at")))
    compaction.fold_batches(rows, early, counts, scratch)
    # A run that broke off before its last step leaves only an unlisted folder.
    rows.limit(5).write.parquet(f"{scratch}/snapshot-broken/state")
    compaction.fold_batches(rows, batches, counts, scratch)
    state, report, totals = compaction.read_snapshot(spark, scratch)
    assert_same(state, tables, state_plans.COMPACT_CONSUMER_STATE_SQL)
    committed = batches.where("committed_at is not null")
    assert report.count() == report.select("batch_id").distinct().count() == committed.count()
    assert report.agg(F.sum("n_taken")).first()[0] == state.count()
    assert report.agg(F.sum("n_keys")).first()[0] == state.agg(F.sum("n_batches")).first()[0]
    from skyfeed.plans.counts import rollup
    assert_rows(_tuples(totals), _tuples(rollup(counts.join(committed, "batch_id", "left_semi"))))


def test_store_round_trip(spark, tables):
    want = [(k, *[v[f] for f in brute.FIELDS], []) for k, v in brute.state(tables).items()]
    assert_rows(_tuples(state_plans.state_hash_sink_roundtrip(spark, tables)), want)


def test_store_comparison_names_differences(spark):
    from skyfeed.operators.state import compare_stored
    schema = "key string, " + ", ".join(f"{f} string" for f in brute.FIELDS)
    state = spark.createDataFrame([("a", *"1234567"), ("b", *"1234567")], schema)
    stored = spark.createDataFrame([("a", "1", "2", None, "4", "5 ", "6", "7"), ("c", *"1234567")], schema)
    got = {r.key: r.differing for r in compare_stored(state, stored).collect()}
    assert got == {"a": ["altitude", "aircraft_model"], "b": list(brute.FIELDS), "c": list(brute.FIELDS)}


def test_lookup_as_of(spark, tables):
    told = brute.accepted(tables)
    want = []
    for r in brute.rows(tables, "lookup_requests"):
        known = [d for d in told if d["key"] == r["key"] and d["timestamp"] <= r["requested_at"]]
        d = max(known, key=brute.recency, default=None)
        fields = ("latitude", "longitude", "speed", "aircraft_model", "origin", "destination")
        want.append((r["request_id"], r["requested_at"], r["key"], d is not None,
                     *[d and d[f] for f in fields],
                     d and (r["requested_at"] - d["timestamp"]) // dt.timedelta(milliseconds=1)))
    assert_rows(_tuples(state_plans.state_lookup_as_of(spark, tables)), want)


def test_resume_reads_nothing_twice(spark, tables, scratch):
    first = offsets.consumer_resume_from_offsets(spark, tables, out_dir=scratch)
    assert first.count() > 0
    assert offsets.consumer_resume_from_offsets(spark, tables, out_dir=scratch).count() == 0
