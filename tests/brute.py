"""Plain-Python reference answers for queries over topic records.

They read the Parquet files with pyarrow and loop over rows, so they are only
meant for the small test tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

FIELDS = ("latitude", "longitude", "altitude", "speed", "aircraft_model", "origin",
          "destination")
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def ms(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1))


def decoded(tables_dir: str) -> list[dict]:
    seen = {}
    for r in rows(tables_dir, "topic_records"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    out = []
    for (topic, part, off), r in seen.items():
        key, value = text(r["key"]), text(r["value"])
        slots = value.split(" ") if value is not None else []
        if key is None:
            status = "null_key"
        elif value is None:
            status = "null_value"
        elif len(slots) < 7 or slots[6] == "":
            status = "short"
        else:
            status = "accepted"
        t = ms(r["timestamp"])
        d = {"topic": topic, "partition": part, "offset": off, "timestamp": r["timestamp"],
             "batch_ms": (t // 2000 + 1) * 2000, "key": key, "status": status, "t_ms": t}
        for i, f in enumerate(FIELDS):
            d[f] = slots[i] if i < len(slots) else None
        out.append(d)
    return out


def accepted(tables_dir: str, topics=("positions.live",)) -> list[dict]:
    return [d for d in decoded(tables_dir)
            if d["status"] == "accepted" and (topics is None or d["topic"] in topics)]


def recency(d):
    return (d["timestamp"], d["topic"], d["partition"], d["offset"])


def state(tables_dir: str, topics=("positions.live",)) -> dict[str, dict]:
    best, n = {}, Counter()
    for d in accepted(tables_dir, topics):
        n[d["key"]] += 1
        if d["key"] not in best or recency(d) > recency(best[d["key"]]):
            best[d["key"]] = d
    return {k: dict(v, n_messages=n[k]) for k, v in best.items()}


def decimal(s):
    return float(s) if s is not None and DECIMAL.fullmatch(s) else None
