"""Queries and jobs over the latest aircraft state, the store and lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfeed.functions.time import epoch_ms
from skyfeed.operators import messages as msg
from skyfeed.operators import state as st
from skyfeed.operators.compaction import fold_batches, read_snapshot
from skyfeed.session import new_run_dir
from skyfeed.sources.sinks import write_json_lines, write_table
from skyfeed.sources.tables import SCHEMAS, read_table

DEFAULT_TOPICS = "positions.live"

# Reference SQL (DuckDB) over views named like the tables.
COMPACT_CONSUMER_STATE_SQL = """
SELECT key, s.latitude, s.longitude, s.altitude, s.speed, s.aircraft_model, s.origin,
       s.destination, s.message_at, s.batch_id, n_batches
FROM (SELECT key, arg_max(r, (message_at, batch_id)) AS s, count(DISTINCT batch_id) AS n_batches
      FROM state_batch_rows r JOIN consumer_batches b USING (batch_id)
      WHERE b.committed_at IS NOT NULL GROUP BY key)
"""

STORE_STATE_SCAN_SQL = """
SELECT key, max(value) FILTER (WHERE field = 'latitude') AS latitude,
       max(value) FILTER (WHERE field = 'longitude') AS longitude,
       max(value) FILTER (WHERE field = 'altitude') AS altitude,
       max(value) FILTER (WHERE field = 'speed') AS speed,
       max(value) FILTER (WHERE field = 'aircraftModel') AS aircraft_model,
       max(value) FILTER (WHERE field = 'origin') AS origin,
       max(value) FILTER (WHERE field = 'destination') AS destination
FROM store_entries
WHERE kind = 'hash' AND value IS NOT NULL
  AND field IN ('latitude', 'longitude', 'altitude', 'speed', 'aircraftModel', 'origin',
                'destination')
GROUP BY key
"""

STORE_VALIDATION_SQL = """
WITH e AS (SELECT DISTINCT key, kind, field, value FROM store_entries),
known(field, pos) AS (VALUES ('latitude', 1), ('longitude', 2), ('altitude', 3), ('speed', 4),
                      ('aircraftModel', 5), ('origin', 6), ('destination', 7)),
per_field AS (
  SELECT key, field, count(DISTINCT value) AS n_values,
         max(CASE WHEN value = '' THEN 1 ELSE 0 END) AS has_empty
  FROM e GROUP BY key, field),
per_key AS (
  SELECT key, list_sort(list(DISTINCT kind)) AS kinds, bool_or(kind = 'hash') AS has_hash
  FROM e GROUP BY key),
agg AS (
  SELECT k.key, k.kinds,
    CASE WHEN k.has_hash THEN coalesce((
      SELECT list(kn.field ORDER BY kn.pos) FROM known kn
      WHERE NOT EXISTS (SELECT 1 FROM per_field f WHERE f.key = k.key AND f.field = kn.field
                        AND f.n_values > 0)), []) ELSE [] END AS missing_fields,
    coalesce((SELECT list_sort(list(f.field)) FROM per_field f WHERE f.key = k.key
              AND f.field IS NOT NULL AND f.field NOT IN (SELECT field FROM known)), [])
      AS unknown_fields,
    (SELECT count(*) FROM per_field f WHERE f.key = k.key AND f.n_values >= 2
       AND f.field IN (SELECT field FROM known)) AS n_conflicts,
    (SELECT coalesce(sum(has_empty), 0) FROM per_field f WHERE f.key = k.key)::BIGINT AS n_empty,
    (SELECT count(*) FROM per_field f WHERE f.key = k.key AND f.field IS NOT NULL
       AND f.n_values = 0) AS n_null
  FROM per_key k)
SELECT * FROM agg
WHERE kinds <> ['hash'] OR len(missing_fields) > 0 OR len(unknown_fields) > 0
   OR n_conflicts > 0 OR n_empty > 0 OR n_null > 0
"""


def accepted(spark: SparkSession, tables_dir: str,
             topics: str | None = DEFAULT_TOPICS) -> DataFrame:
    """Accepted messages of the given topics (all topics when None)."""
    records = read_table(spark, tables_dir, "topic_records")
    if topics is not None:
        records = msg.subscribe(records, topics)
    return msg.accepted_messages(records)


def topic_state(spark: SparkSession, tables_dir: str,
                topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Latest state per key (with the winning record's position)."""
    return st.state_of(accepted(spark, tables_dir, topics))


def latest_state(spark: SparkSession, tables_dir: str,
                 topics: str = DEFAULT_TOPICS) -> DataFrame:
    """The state table: key, seven fields, timestamp, n_messages."""
    return st.state_rows(topic_state(spark, tables_dir, topics))


def aircraft_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aircraft without altitude, model field renamed."""
    return st.view(topic_state(spark, tables_dir))


def state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup request answered with the exact key's state or nulls."""
    requests = read_table(spark, tables_dir, "lookup_requests")
    return st.lookup(requests, topic_state(spark, tables_dir))


def recent_aircraft(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """The ``n`` most recently updated aircraft, rank 1 the oldest of them."""
    return st.most_recent(topic_state(spark, tables_dir), n)


def focus_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric position of the oldest of the eight most recent aircraft."""
    return st.focus_position(recent_aircraft(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Dashboard job: write the eight most recent aircraft, the map marker and
    every aircraft as JSON; return the table written, read back."""
    out = out_dir or new_run_dir(spark, "dashboard_refresh")
    # All three outputs read the state from here, so the topic is read once.
    write_table(topic_state(spark, tables_dir), os.path.join(out, "state"))
    state = spark.read.parquet(os.path.join(out, "state"))
    recent = st.most_recent(state, 8)
    write_table(recent, os.path.join(out, "recent"))
    written = spark.read.parquet(os.path.join(out, "recent"))
    write_table(st.focus_position(written), os.path.join(out, "focus"))
    write_json_lines(st.json_export(state), "json", os.path.join(out, "aircraft_json"))
    return written.select("key", "latitude", "longitude", "speed", "model", "origin",
                          "destination", "rank")


def recent_aircraft_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most recently updated aircraft of each model."""
    return st.recent_per_model(topic_state(spark, tables_dir), 3)


def stale_aircraft(spark: SparkSession, tables_dir: str,
                   threshold_ms: int = 900_000) -> DataFrame:
    """Aircraft whose latest message is older than ``threshold_ms`` before the
    newest accepted message of the same topics."""
    acc = accepted(spark, tables_dir)
    now_ms = acc.agg(F.max(epoch_ms(F.col("timestamp")))).scalar()
    state = st.state_of(acc)
    last_ms = epoch_ms(F.col("timestamp"))
    return (state.where(last_ms < now_ms - F.lit(threshold_ms))
                 .select("key", F.col("timestamp").alias("last_seen"),
                         (now_ms - last_ms).alias("age_ms")))


def destination_current_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft per (destination, model) in the latest state."""
    return st.traffic_by_destination(topic_state(spark, tables_dir))


def state_json_export(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Write every aircraft as one JSON object per line; return (key, json)."""
    out = out_dir or new_run_dir(spark, "state_json_export")
    write_table(st.json_export(topic_state(spark, tables_dir)), os.path.join(out, "by_key"))
    exported = spark.read.parquet(os.path.join(out, "by_key"))
    write_json_lines(exported, "json", os.path.join(out, "json"))
    return exported


def state_hash_rows(spark: SparkSession, tables_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Write the state as store hashes (seven field rows per key, replaced
    together); return the rows written."""
    out = out_dir or new_run_dir(spark, "state_hash_rows")
    rows = st.hash_rows(topic_state(spark, tables_dir))
    write_table(rows, os.path.join(out, "hash_rows"))
    return spark.read.parquet(os.path.join(out, "hash_rows")).select("key", "field", "value")


def state_lookup_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup request answered with the state at the time it was asked."""
    return st.lookup_as_of(read_table(spark, tables_dir, "lookup_requests"),
                           accepted(spark, tables_dir))


def state_hash_sink_roundtrip(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write the state as store hashes, read them back as state rows, and name
    the fields that do not come back as they were (none if all is well)."""
    out = out_dir or new_run_dir(spark, "state_hash_sink_roundtrip")
    write_table(topic_state(spark, tables_dir), os.path.join(out, "state"))
    state = spark.read.parquet(os.path.join(out, "state"))
    entries = st.hash_rows(state).withColumn("kind", F.lit("hash"))
    write_table(entries.select("key", "kind", "field", "value"), os.path.join(out, "store_entries"))
    stored = st.scan_store(spark.read.schema(SCHEMAS["store_entries"]).parquet(
        os.path.join(out, "store_entries")))
    return st.compare_stored(state, stored)


def unmatched_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that found nothing, and the near match a trim and case fold finds."""
    state = topic_state(spark, tables_dir)
    requests = read_table(spark, tables_dir, "lookup_requests")
    return st.unmatched(st.lookup(requests, state), state)


def lookup_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups and hits per client and hour."""
    requests = read_table(spark, tables_dir, "lookup_requests")
    return st.hit_rate(st.lookup(requests, topic_state(spark, tables_dir), keep=("client",)))


def store_state_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aircraft of the store dump as one state row."""
    return st.scan_store(read_table(spark, tables_dir, "store_entries"))


def store_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store keys that break the aircraft hash layout."""
    return st.validate_store(read_table(spark, tables_dir, "store_entries"))


def compact_consumer_state(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Fold the state that committed micro-batches wrote into one snapshot, with
    a report of the batches and their model counts; return the snapshot's state.
    With the ``out_dir`` of an earlier run, only newly committed batches are read."""
    out = out_dir or new_run_dir(spark, "compact_consumer_state")
    fold_batches(*[read_table(spark, tables_dir, name) for name in (
        "state_batch_rows", "consumer_batches", "model_count_log")], out)
    return read_snapshot(spark, out)[0]


def state_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the consumed state adds, drops or changes against the store dump."""
    return st.diff(store_state_scan(spark, tables_dir), topic_state(spark, tables_dir))


def state_upsert_merge(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Upsert consumed state into the stored state and write the result as a
    new snapshot folder (the one read is never overwritten)."""
    out = out_dir or new_run_dir(spark, "state_upsert_merge")
    merged = st.upsert(store_state_scan(spark, tables_dir), topic_state(spark, tables_dir))
    write_table(merged, os.path.join(out, "snapshot"))
    return spark.read.parquet(os.path.join(out, "snapshot"))
