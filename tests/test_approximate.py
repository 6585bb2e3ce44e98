"""Approximate queries meet their error bounds against exact answers."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from skyfeed.plans import reports
from skyfeed.plans.feed import reports as report_rows
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_distinct_estimates_within_bounds(spark, tables):
    exact = {(r.hour_ms, r.aircraft_model): r.n_aircraft
             for r in reports.hourly_distinct_aircraft(spark, tables).collect()}
    est = {(r.hour_ms, r.aircraft_model): r.est_aircraft
           for r in reports.approx_distinct_aircraft(spark, tables).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.03


def test_percentiles_within_positions(spark, tables):
    speeds = defaultdict(list)
    for r in report_rows(spark, tables).select("aircraft_model", "speed").collect():
        if r.speed is not None and re.fullmatch(r"-?[0-9]+", r.speed):
            v = int(r.speed)
            if -2**63 <= v < 2**63:
                speeds[r.aircraft_model].append(v)
    got = {r.aircraft_model: r for r in reports.approx_speed_percentiles(spark, tables).collect()}
    assert set(got) == set(speeds)
    for m, vals in speeds.items():
        vals.sort()
        n = len(vals)
        assert got[m].n_speed == n
        slack = max(1, math.floor(0.01 * n))
        for p, v in ((0.5, got[m].p50), (0.95, got[m].p95)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(i - target) for i in positions) <= slack, (m, p)


def test_heavy_hitters_bounds(spark, tables):
    counts = Counter(r.key for r in report_rows(spark, tables).select("key").collect())
    n = sum(counts.values())
    got = {r.key: r.est_reports for r in reports.heavy_hitter_aircraft(spark, tables).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, e in got.items():
        assert abs(e - counts[k]) <= 0.001 * n and e <= n
