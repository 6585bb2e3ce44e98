"""Every query that has reference SQL equals DuckDB running it on the same
tables: the small scale and the odd tables (nulls, copies, repeated keys)."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same

MODULES = ["feed", "reports", "topic", "state", "offsets", "counts", "polls", "tracks",
           "routes"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"skyfeed.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    yield m, name


CASES = sorted(_cases())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", CASES)
def test_query_matches_reference_sql(spark, module, name, folder):
    tables = os.path.join(data_root(), folder)
    mod = importlib.import_module(f"skyfeed.plans.{module}")
    assert_same(getattr(mod, name)(spark, tables), tables, getattr(mod, f"{name.upper()}_SQL"))


def test_there_are_many_cases():
    assert len(CASES) >= 40


@pytest.mark.parametrize("threshold", [0, 1000, 60000])
def test_late_snapshots_thresholds(spark, mid_dir, threshold):
    from skyfeed.plans import polls
    sql = polls.LATE_SNAPSHOTS_SQL.replace("> 60000", f"> {threshold}")
    assert_same(polls.late_snapshots(spark, mid_dir, threshold_ms=threshold), mid_dir, sql)


@pytest.mark.parametrize("gap", [10000, 60000])
def test_snapshot_gaps_thresholds(spark, mid_dir, gap):
    from skyfeed.plans import polls
    sql = polls.SNAPSHOT_GAPS_SQL.replace("> 60000", f"> {gap}")
    assert_same(polls.snapshot_gaps(spark, mid_dir, gap_ms=gap), mid_dir, sql)
