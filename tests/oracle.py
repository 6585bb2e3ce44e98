"""Run reference SQL in DuckDB over the same tables and compare results."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("feed_lines", "snapshots", "topic_records", "consumer_offsets",
          "store_entries", "lookup_requests", "model_count_log",
          "state_batch_rows", "consumer_batches")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _key(v):
    """Sort key that is stable under float noise: floats to 6 significant digits."""
    if isinstance(v, float):
        return (1, "f", float(f"{v:.6g}") if not math.isnan(v) else "nan")
    if isinstance(v, Decimal):
        return (1, "f", float(f"{float(v):.6g}"))
    if isinstance(v, (list, tuple)):
        return (1, "t", repr([_key(x) for x in v]))
    if v is None:
        return (0, "", "")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    return (1, type(v).__name__, v)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, Decimal):
        a = float(a)
    if isinstance(b, Decimal):
        b = float(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") and a is not None and a.tzinfo is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and b is not None and b.tzinfo is not None:
        b = b.replace(tzinfo=None)
    return a == b


def canon(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(_key(x) for x in r))


def assert_rows(got, expected, rel: float = 1e-9) -> int:
    a, b = canon(got), canon(expected)
    if len(a) != len(b):
        raise AssertionError(f"{len(a)} vs {len(b)} rows; first got {a[:3]}, expected {b[:3]}")
    for x, y in zip(a, b):
        if not (len(x) == len(y) and all(_same(u, v, rel) for u, v in zip(x, y))):
            raise AssertionError(f"row differs: got {x}, expected {y}")
    return len(a)


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> int:
    cols, expected = duck_rows(tables_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    return assert_rows([tuple(r) for r in spark_df.collect()], expected, rel)
