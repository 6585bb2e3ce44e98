"""Flights, the map minute by minute, and repaired reports against plain loops."""

from __future__ import annotations

import json
import math
import os
import re
from itertools import groupby

import pytest

from skyfeed.operators.feed import REPORT_FIELDS, extract_reports
from skyfeed.plans import feed
from skyfeed.sources.tables import read_table
from tests import brute
from tests.conftest import data_root
from tests.oracle import assert_rows


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _number(text):
    return float(text) if brute.DECIMAL.fullmatch(text) else math.nan


def _km(a, b):
    (p1, l1), (p2, l2) = [[math.radians(x) for x in place] for place in (a, b)]
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _flights(messages):
    points = []
    for d in messages:
        lat, lon, altitude = (_number(d[f]) for f in ("latitude", "longitude", "altitude"))
        if abs(lat) <= 90 and abs(lon) <= 180 and not math.isnan(altitude):
            points.append((d["key"], brute.recency(d), (lat, lon), altitude > 0, d))
    points.sort(key=lambda p: p[:2])
    for key, own in groupby(points, key=lambda p: p[0]):
        own, number, i = list(own), 0, 0
        while i < len(own):
            end = i
            while end < len(own) and own[end][3]:
                end += 1
            if end > i:
                number += 1
                way = [p[2] for p in own[max(i - 1, 0):end + 1]]
                last = own[end - 1][4]
                yield (key, number, own[i - 1][1][0] if i else None,
                       own[end][1][0] if end < len(own) else None, last["aircraft_model"],
                       last["origin"], last["destination"], end - i,
                       math.fsum(_km(a, b) for a, b in zip(way, way[1:])))
            i = end + 1


def _true_report(line):
    """The eight fields by the json module alone, numbers found again in the text."""
    try:
        members = json.loads("{" + line.removeprefix(",") + "}", object_pairs_hook=list,
                             parse_int=lambda t: ("n", t), parse_float=lambda t: ("n", t),
                             parse_constant=lambda t: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    if len(members) != 1 or not isinstance(members[0][1], list):
        return None
    values = members[0][1] + [None] * 13
    if not all(isinstance(values[i], str) and values[i] for i in (8, 9, 11, 12)):
        return None
    picked = [values[i] for i in (9, 1, 2, 4, 5, 8, 11, 12)]
    return tuple(v if isinstance(v, str) else v[1] if isinstance(v, tuple) else None for v in picked)


def _repaired(lines):
    known = {(r.poll_id, r.line_no): tuple(r[f] for f in REPORT_FIELDS)
             for r in extract_reports(lines).collect()}
    for r in lines.dropDuplicates(["poll_id", "line_no"]).collect():
        true, split = _true_report(r.line), known.get((r.poll_id, r.line_no))
        if true and true != split:
            yield (r.poll_id, r.line_no, r.arrival_ms, *true, "corrected" if split else "recovered")


def test_recovered_reports(spark, tables):
    got = [tuple(r) for r in feed.recover_feed_reports(spark, tables).collect()]
    assert_rows(got, _repaired(read_table(spark, tables, "feed_lines")))
