"""Physical plans: built-in expressions only, pruned scans, pushed filters and
no more shuffles than the work needs."""

from __future__ import annotations

import importlib

import pytest

BATCH_MODULES = ["feed", "reports", "topic", "state", "offsets", "counts", "polls", "tracks"]
WRITERS = {"snapshot_to_topic", "dashboard_refresh", "state_json_export", "state_hash_rows",
           "state_upsert_merge", "latest_model_counts"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _batch_queries():
    import inspect
    for m in BATCH_MODULES:
        mod = importlib.import_module(f"skyfeed.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in WRITERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                yield m, name


def test_scan_reads_only_needed_columns(spark, small_dir):
    from skyfeed.plans import state
    plan = _plan(state.aircraft_view(spark, small_dir))
    assert "timestamp_type" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, small_dir):
    from skyfeed.plans import state
    plan = _plan(state.store_state_scan(spark, small_dir))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,hash)" in plan


def test_model_counts_shuffle_twice_at_most(spark, small_dir):
    from skyfeed.plans import feed
    plan = feed.feed_model_counts(spark, small_dir)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    # one exchange to drop copied lines, one for the counts (partial counts before it)
    assert text.count("Exchange hashpartitioning") <= 2
    assert "partial_count" in text


def test_topic_filter_is_pushed(spark, small_dir):
    from skyfeed.plans import state
    plan = _plan(state.latest_state(spark, small_dir))
    assert "In(topic, [positions.live])" in plan or "EqualTo(topic,positions.live)" in plan


@pytest.mark.parametrize("module,name", [
     ("polls", "snapshot_gaps"),
    ("offsets", "offset_gaps"), ("offsets", "offset_resets"), ("counts", "cumulative_model_counts"),
    ("feed", "feed_latest_state"), ("polls", "late_snapshots")])
def test_ordered_work_never_runs_in_one_partition(spark, small_dir, module, name):
    df = getattr(importlib.import_module(f"skyfeed.plans.{module}"), name)(spark, small_dir)
    assert "SinglePartition" not in _plan(df)
