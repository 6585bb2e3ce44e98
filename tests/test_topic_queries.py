"""Topic, state and lookup queries against plain-Python answers."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from skyfeed.plans import state as state_plans
from skyfeed.plans import offsets, streams, topic
from tests import brute
from tests.oracle import assert_rows

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    import os
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


def _state_rows(s):
    return [(k, *[v[f] for f in brute.FIELDS], v["timestamp"], v["n_messages"])
            for k, v in s.items()]


def test_decode_messages(spark, tables):
    want = [(d["topic"], d["partition"], d["offset"], d["timestamp"], d["batch_ms"], d["key"],
             *[d[f] for f in brute.FIELDS], d["status"]) for d in brute.decoded(tables)]
    assert_rows([tuple(r) for r in topic.decode_messages(spark, tables).collect()], want)


def test_topic_subscribe_reads_each_topic_once(spark, tables):
    want = [(r["topic"], r["partition"], r["offset"], r["timestamp"], brute.text(r["key"]),
             brute.text(r["value"])) for r in brute.rows(tables, "topic_records")
            if r["topic"] in ("positions.live", "positions.backfill")]
    got = topic.topic_subscribe(spark, tables, "positions.live,positions.backfill,positions.live")
    assert_rows([tuple(r) for r in got.collect()], want)
    assert topic.topic_subscribe(spark, tables, "nope, positions.live").count() == 0


def test_latest_state(spark, tables):
    want = _state_rows(brute.state(tables))
    assert_rows([tuple(r) for r in state_plans.latest_state(spark, tables).collect()], want)


def test_streamed_state_equals_batch(spark, tables):
    want = _state_rows(brute.state(tables))
    got = streams.topic_to_state_and_counts(spark, tables)
    assert_rows([tuple(r) for r in got.collect()], want)


def test_stream_model_counts(spark, tables):
    c = Counter((d["batch_ms"], d["aircraft_model"]) for d in brute.accepted(tables))
    got = streams.stream_model_counts(spark, tables)
    assert_rows([tuple(r) for r in got.collect()], [(*k, v) for k, v in c.items()])


def test_sliding_model_counts(spark, tables):
    c = Counter()
    for d in brute.accepted(tables):
        first = d["batch_ms"]
        for end in range(first, first + 10000, 2000):
            assert end - 10000 <= d["t_ms"] < end
            c[(end, d["aircraft_model"])] += 1
    got = streams.sliding_model_counts(spark, tables)
    assert_rows([tuple(r) for r in got.collect()], [(*k, v) for k, v in c.items()])


def _dashboard(tables):
    s = sorted(brute.state(tables).values(), key=brute.recency)[-8:]
    return [(d["key"], d["latitude"], d["longitude"], d["speed"], d["aircraft_model"],
             d["origin"], d["destination"], i + 1) for i, d in enumerate(s)]


def test_dashboard_refresh_and_focus(spark, tables):
    want = _dashboard(tables)
    assert_rows([tuple(r) for r in state_plans.dashboard_refresh(spark, tables).collect()], want)
    assert_rows([tuple(r) for r in streams.stream_dashboard(spark, tables).collect()], want)
    focus = [(w[0], brute.decimal(w[1]), brute.decimal(w[2])) for w in want if w[7] == 1]
    assert_rows([tuple(r) for r in state_plans.focus_position(spark, tables).collect()], focus)


def test_state_lookup_and_misses(spark, tables):
    s = brute.state(tables)
    reqs = brute.rows(tables, "lookup_requests")
    want = []
    for r in reqs:
        d = s.get(r["key"]) if r["key"] is not None else None
        want.append((r["request_id"], r["requested_at"], r["key"], d is not None,
                     *([d[f] for f in ("latitude", "longitude", "speed", "aircraft_model",
                                       "origin", "destination")] if d else [None] * 6)))
    assert_rows([tuple(r) for r in state_plans.state_lookup(spark, tables).collect()], want)
    misses = Counter(w[2] for w in want if not w[3])
    norm = defaultdict(list)
    for k in s:
        norm[k.strip().upper()].append(k)
    exp = []
    for k, n in misses.items():
        cands = norm.get(k.strip().upper(), []) if k is not None else []
        exp.append((k, n, cands[0] if len(cands) == 1 else None, len(cands)))
    assert_rows([tuple(r) for r in state_plans.unmatched_lookups(spark, tables).collect()], exp)


def test_json_and_hash_rows(spark, tables):
    s = brute.state(tables)
    got = {r.key: json.loads(r.json) for r in state_plans.state_json_export(spark, tables).collect()}
    assert set(got) == set(s)
    for k, d in s.items():
        assert got[k] == {"key": k, "latitude": d["latitude"], "longitude": d["longitude"],
                          "speed": d["speed"], "model": d["aircraft_model"],
                          "origin": d["origin"], "destination": d["destination"]}
    rows = state_plans.state_hash_rows(spark, tables).collect()
    assert len(rows) == 7 * len(s)
    back = defaultdict(dict)
    for r in rows:
        back[r.key][r.field] = r.value
    assert all(back[k]["aircraftModel"] == d["aircraft_model"] for k, d in s.items())


def test_metric_series(spark, tables):
    want = []
    for d in brute.accepted(tables, None):
        for m in ("latitude", "longitude", "altitude", "speed"):
            want.append((d["key"], d["topic"], d["partition"], d["offset"], d["timestamp"], m,
                         brute.decimal(d[m])))
    assert_rows([tuple(r) for r in topic.metric_series(spark, tables).collect()], want)


def test_state_changes(spark, tables):
    per = defaultdict(list)
    for d in brute.accepted(tables):
        per[d["key"]].append(d)
    exp = []
    for k, ms in per.items():
        ms.sort(key=brute.recency)
        prev, n = None, 0
        for d in ms:
            fields = tuple(d[f] for f in brute.FIELDS)
            if fields != prev:
                n += 1
                exp.append((k, d["topic"], d["partition"], d["offset"], d["timestamp"], n))
            prev = fields
    assert_rows([tuple(r) for r in streams.stream_state_changes(spark, tables).collect()], exp)


def test_multi_topic_state(spark, tables):
    s = brute.state(tables, ("positions.live", "positions.backfill"))
    exp = [(k, *[d[f] for f in brute.FIELDS], d["topic"], d["partition"], d["offset"])
           for k, d in s.items()]
    assert_rows([tuple(r) for r in topic.multi_topic_latest_state(spark, tables).collect()], exp)


def test_stale_and_traffic(spark, tables):
    acc = brute.accepted(tables)
    now = max(d["t_ms"] for d in acc)
    s = brute.state(tables)
    exp = [(k, d["timestamp"], now - d["t_ms"]) for k, d in s.items()
           if d["t_ms"] < now - 900000]
    assert_rows([tuple(r) for r in state_plans.stale_aircraft(spark, tables).collect()], exp)
    c = Counter((d["destination"], d["aircraft_model"]) for d in s.values())
    assert_rows([tuple(r) for r in
                 state_plans.destination_current_traffic(spark, tables).collect()],
                [(*k, v) for k, v in c.items()])


def test_recent_per_model(spark, tables):
    per = defaultdict(list)
    for d in brute.state(tables).values():
        per[d["aircraft_model"]].append(d)
    exp = []
    for m, ds in per.items():
        for i, d in enumerate(sorted(ds, key=brute.recency, reverse=True)[:3]):
            exp.append((m, i + 1, d["key"], d["timestamp"]))
    assert_rows([tuple(r) for r in
                 state_plans.recent_aircraft_per_model(spark, tables).collect()], exp)


def test_reject_counts(spark, tables):
    c = Counter((d["topic"], d["t_ms"] // 3600000 * 3600000, d["status"])
                for d in brute.decoded(tables))
    assert_rows([tuple(r) for r in topic.topic_reject_counts(spark, tables).collect()],
                [(*k, v) for k, v in c.items()])


def test_resume_from_offsets(spark, tables):
    commits = [c for c in brute.rows(tables, "consumer_offsets") if c["group_id"] == "state-writer"]
    pos = {}
    for c in commits:
        k = (c["topic"], c["partition"])
        if k not in pos or (c["committed_at"], c["committed_offset"]) > pos[k]:
            pos[k] = (c["committed_at"], c["committed_offset"])
    topics = {c["topic"] for c in commits}
    seen = {}
    for r in brute.rows(tables, "topic_records"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    exp = [(t, p, o, brute.text(r["key"]), brute.text(r["value"]), r["timestamp"])
           for (t, p, o), r in seen.items()
           if t in topics and ((t, p) not in pos or o >= pos[(t, p)][1])]
    got = offsets.consumer_resume_from_offsets(spark, tables)
    assert_rows([tuple(r) for r in got.collect()], exp)
