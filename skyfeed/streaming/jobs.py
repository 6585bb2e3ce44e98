"""Streaming producer, consumer, dashboard and feed-health jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfeed.functions.codec import VALUE_FIELDS
from skyfeed.functions.time import INTERVAL_MS, interval_end_ms
from skyfeed.operators import feed as feed_ops
from skyfeed.operators import messages as msg
from skyfeed.operators import state as st
from skyfeed.operators.aggregate import latest_per_key
from skyfeed.sources import live_topic, store
from skyfeed.sources.sinks import batch_path, read_batches, write_batch
from skyfeed.streaming.deliveries import (
    SNAPSHOT_LINES, TOPIC_RECORDS, RecordIds, first_deliveries, note_deliveries)
from skyfeed.streaming.levels import last_commit, read_committed, read_merged, write_merged

BatchWriter = Callable[[DataFrame, int], None]

_STATE_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in VALUE_FIELDS]
    + [T.StructField("timestamp", T.TimestampType()), T.StructField("topic", T.StringType()),
       T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
       T.StructField("n_messages", T.LongType())])
_COUNT_SCHEMA = T.StructType([T.StructField("batch_ms", T.LongType()),
                              T.StructField("aircraft_model", T.StringType()),
                              T.StructField("n", T.LongType())])


def _start(stream: DataFrame, writer: BatchWriter, out_dir: str, ids: RecordIds | None = None,
           available_now: bool = True, processing_time: str | None = None,
           output_mode: str = "append") -> StreamingQuery:
    """Run ``writer`` on every micro-batch; with ``ids``, on the records that were
    not delivered before."""
    delivered = os.path.join(out_dir, "_delivered")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        kept = []

        def keep(df: DataFrame) -> DataFrame:
            kept.append(df.persist())
            return kept[-1]

        try:
            if ids:
                if batch_id > 0:
                    # Looked at twice to find what came before.  Readers that start together
                    # would each compute it, so it is computed ahead of them.
                    keep(batch).count()
                batch = first_deliveries(batch, ids, delivered, batch_id)
            # The batch feeds several outputs: compute it once.
            batch = keep(batch)
            if ids:
                note_deliveries(batch, ids, delivered, batch_id)
            writer(batch, batch_id)
        finally:
            for df in kept:
                df.unpersist()

    w = (stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start()


# ---------------------------------------------------------------- consumer

def consume_topic(records: DataFrame, out_dir: str, topics: str | Iterable[str],
                  **trigger) -> StreamingQuery:
    """Consumer job over a stream of topic records.

    Per micro-batch, in this order: the latest state of the keys it touched
    (``state/``), message counts per model and 2-second interval
    (``counts/``), record counts per decode status (``statuses/``), and last
    the next offset per topic partition (``positions/``), so positions are
    committed only after the outputs are written.  Readers see all of these at
    once, when Spark has finished the batch."""
    decoded = msg.decode(msg.subscribe(records, topics))

    def write(batch: DataFrame, batch_id: int) -> None:
        acc = batch.where(F.col("status") == "accepted")
        write_merged(st.state_of(acc).select(*_STATE_SCHEMA.fieldNames()),
                     os.path.join(out_dir, "state"), batch_id, _merge_state)
        counts = acc.groupBy("batch_ms", "aircraft_model").agg(F.count(F.lit(1)).alias("n"))
        write_merged(counts, os.path.join(out_dir, "counts"), batch_id, _add_counts())
        statuses = batch.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
        write_batch(statuses, os.path.join(out_dir, "statuses"), batch_id)
        positions = batch.groupBy("topic", "partition").agg(
            (F.max("offset") + 1).alias("next_offset"))
        write_batch(positions, os.path.join(out_dir, "positions"), batch_id)

    return _start(decoded, write, out_dir, TOPIC_RECORDS, **trigger)


def keep_store_current(records: DataFrame, out_dir: str, topics: str | Iterable[str],
                       write: Callable[[DataFrame], None], **trigger) -> StreamingQuery:
    """Hand the latest state of the keys that each micro-batch touched to ``write``, such as
    ``sources.store.write_newer_state`` with its client.  Records that come again or late
    do no harm there, so none are remembered here."""
    accepted = msg.decode(msg.subscribe(records, topics)).where(F.col("status") == "accepted")
    return _start(accepted, lambda batch, _: write(st.state_of(batch)), out_dir, **trigger)


def keep_store_table(records: DataFrame, out_dir: str, topics: str | Iterable[str],
                     **trigger) -> StreamingQuery:
    """Write each aircraft's hash into a store kept as a table (``store/``).  Of a hash's
    messages the newest wins, whenever it is written."""
    accepted = msg.decode(msg.subscribe(records, topics)).where(F.col("status") == "accepted")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_merged(store.hash_fields(st.state_of(batch)), os.path.join(out_dir, "store"),
                     batch_id, store.newest_fields)

    return _start(accepted, write, out_dir, **trigger)


def read_store_table(spark: SparkSession, out_dir: str, start: DataFrame) -> DataFrame:
    """The fields of all hashes on top of those that the store held at the ``start``, with
    the position of the message that set them."""
    written = read_merged(spark, os.path.join(out_dir, "store"),
                          T.StructType.fromDDL(store.FIELD_SCHEMA), last_commit(spark, out_dir))
    return store.newest_fields(written.unionByName(start))


def _merge_state(parts: DataFrame) -> DataFrame:
    return latest_per_key(parts, ["key"], list(msg.RECENCY), list(VALUE_FIELDS),
                          total="n_messages").select(*_STATE_SCHEMA.fieldNames())


def _add_counts(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda parts: parts.groupBy(*(keys or ("batch_ms", "aircraft_model"))).agg(
        F.sum("n").alias("n"))


def read_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current state from the consumer's outputs: per key the row of the greatest
    (timestamp, topic, partition, offset), message counts summed."""
    return _merge_state(read_merged(spark, os.path.join(out_dir, "state"), _STATE_SCHEMA,
                                    last_commit(spark, out_dir)))


def read_counts(spark: SparkSession, out_dir: str, folder: str = "counts",
                keys: tuple[str, ...] = ("batch_ms", "aircraft_model"),
                schema: T.StructType = _COUNT_SCHEMA) -> DataFrame:
    """Totals per key over all finished batches; a late record adds to its interval
    whenever it comes."""
    return _add_counts(*keys)(read_merged(spark, os.path.join(out_dir, folder), schema,
                                          last_commit(spark, out_dir)))


# ---------------------------------------------------------------- dashboard

def _table_before(spark: SparkSession, folder: str, batch_id: int,
                  schema: T.StructType) -> DataFrame:
    """The table that the last batch before ``batch_id`` wrote, or no rows."""
    # Every batch writes the table, so the one before is normally at
    # batch_id - 1; only after a gap are all earlier tables scanned.
    before = read_batches(spark, batch_path(folder, batch_id - 1), schema).drop("batch_id")
    if batch_id == 0 or before.inputFiles():
        return before
    earlier = read_batches(spark, folder, schema).where(F.col("batch_id") < batch_id)
    last = earlier.agg(F.max("batch_id")).first()[0]
    return earlier.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def _refreshed(fresh: DataFrame, folder: str, batch_id: int, schema: T.StructType,
               order: tuple[str, ...], n: int) -> DataFrame:
    """The ``n`` most recent aircraft among those shown before and ``fresh``."""
    shown = _table_before(fresh.sparkSession, folder, batch_id, schema)
    merged = latest_per_key(shown.unionByName(fresh.select(*schema.fieldNames())), ["key"],
                            list(order), [*VALUE_FIELDS, "n_messages"])
    return merged.orderBy(*[F.col(c).desc() for c in order]).limit(n).select(*schema.fieldNames())


def dashboard_stream(records: DataFrame, out_dir: str, topics: str | Iterable[str],
                     n: int = 8, **trigger) -> StreamingQuery:
    """Keep the ``n`` most recently updated aircraft current.

    The new table is the top ``n`` of the previous table merged with the
    batch's per-key winners: a key outside both cannot be among the ``n``
    newest, so the result equals recomputing from the whole state."""
    decoded = msg.decode(msg.subscribe(records, topics)).where(F.col("status") == "accepted")
    folder = os.path.join(out_dir, "dashboard")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = st.state_of(batch).withColumn("n_messages", F.lit(None).cast("bigint"))
        write_batch(_refreshed(fresh, folder, batch_id, _STATE_SCHEMA, msg.RECENCY, n), folder, batch_id)

    return _start(decoded, write, out_dir, TOPIC_RECORDS, **trigger)


def read_dashboard(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest dashboard table, rank 1 the oldest of the aircraft shown."""
    tables = read_committed(spark, out_dir, "dashboard", _STATE_SCHEMA)
    last = tables.agg(F.max("batch_id").alias("batch_id"))
    current = tables.join(last, "batch_id", "left_semi")
    return st.most_recent(current, 8)


# ---------------------------------------------------------------- windows

def sliding_counts_stream(records: DataFrame, out_dir: str, topics: str | Iterable[str],
                          width_ms: int = 10_000, slide_ms: int = INTERVAL_MS,
                          **trigger) -> StreamingQuery:
    """Messages per model in windows of ``width_ms`` sliding by ``slide_ms``,
    as partial counts per micro-batch (summed by ``read_counts``)."""
    decoded = msg.decode(msg.subscribe(records, topics)).where(F.col("status") == "accepted")
    per_window = width_ms // slide_ms

    def write(batch: DataFrame, batch_id: int) -> None:
        # Count per slide first, then spread each slide's count over the
        # windows that contain it.
        slides = batch.groupBy(F.col("batch_ms").alias("first_end"), "aircraft_model").agg(
            F.count(F.lit(1)).alias("n"))
        ends = F.sequence(F.col("first_end"),
                          F.col("first_end") + F.lit((per_window - 1) * slide_ms),
                          F.lit(slide_ms))
        windows = (slides.select(F.explode(ends).alias("batch_ms"), "aircraft_model", "n")
                   .groupBy("batch_ms", "aircraft_model").agg(F.sum("n").alias("n")))
        write_merged(windows, os.path.join(out_dir, "windows"), batch_id, _add_counts())

    return _start(decoded, write, out_dir, TOPIC_RECORDS, **trigger)


def late_tolerant_counts_stream(records: DataFrame, out_dir: str,
                                topics: str | Iterable[str], lateness: str = "10 minutes",
                                **trigger) -> StreamingQuery:
    """Per-model 2-second counts that close an interval once the watermark
    (newest record time minus ``lateness``) passes it; records later than
    that are dropped.  Updated totals are written per micro-batch; the last
    written total of an interval is final."""
    decoded = msg.decode(msg.subscribe(records, topics)).where(F.col("status") == "accepted")
    timed = decoded.withWatermark("timestamp", lateness)
    distinct = timed.dropDuplicatesWithinWatermark(list(msg.RECORD_ID))
    counts = (distinct.groupBy(F.window("timestamp", f"{INTERVAL_MS // 1000} seconds"),
                               "aircraft_model").count()
              .select(F.unix_millis(F.col("window.end")).alias("batch_ms"), "aircraft_model",
                      F.col("count").alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(out_dir, "totals"), batch_id)

    return _start(counts, write, out_dir, output_mode="update", **trigger)


def read_latest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final totals of ``late_tolerant_counts_stream``: per interval and model
    the total written by the latest micro-batch."""
    parts = read_committed(spark, out_dir, "totals", _COUNT_SCHEMA)
    return latest_per_key(parts, ["batch_ms", "aircraft_model"], ["batch_id"], ["n"]).drop(
        "batch_id")


# ---------------------------------------------------------------- landing

def land_messages(records: DataFrame, out_dir: str, topics: str | Iterable[str] | None,
                  **trigger) -> StreamingQuery:
    """Land each accepted message once in ``messages/`` for analyses that need
    a key's whole ordered history (sessions, change feeds)."""
    src = records if topics is None else msg.subscribe(records, topics)
    decoded = msg.decode(src).where(F.col("status") == "accepted").drop("status")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(out_dir, "messages"), batch_id)

    return _start(decoded, write, out_dir, TOPIC_RECORDS, **trigger)


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
        T.StructField("batch_ms", T.LongType()), T.StructField("key", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in VALUE_FIELDS])
    return read_committed(spark, out_dir, "messages", schema).drop("batch_id")


# ---------------------------------------------------------------- producer

def produce_topic(lines: DataFrame, out_dir: str, topic: str, **trigger) -> StreamingQuery:
    """Streaming producer: landed lines become keyed messages (``messages/``,
    partitioned by topic), rejected lines go to ``quarantine/`` with their
    status, and ``statuses/`` counts lines per status and interval.  A line
    landed twice yields one message."""
    t = feed_ops.tokenized(lines)
    tok = F.col("_tok")
    labelled = t.select(
        *feed_ops.ORDERING, "line",
        feed_ops.status_of(F.col("line_no"), F.col("line"), tok).alias("status"),
        *feed_ops.report_columns(tok))

    def write(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where(F.col("status") == "ok")
        write_batch(msg.encode_messages(ok, topic), os.path.join(out_dir, "messages"), batch_id,
                    partition_by=["topic"])
        rejected = batch.where(F.col("status") != "ok").select(
            *feed_ops.ORDERING, "status", "line")
        write_batch(rejected, os.path.join(out_dir, "quarantine"), batch_id)
        statuses = batch.groupBy(interval_end_ms(F.col("arrival_ms")).alias("batch_ms"),
                                 "status").agg(F.count(F.lit(1)).alias("n"))
        write_merged(statuses, os.path.join(out_dir, "statuses"), batch_id,
                     _add_counts("batch_ms", "status"))

    return _start(labelled, write, out_dir, SNAPSHOT_LINES, **trigger)


def publish_snapshots(lines: DataFrame, out_dir: str, topic: str, send: Callable[[DataFrame], None],
                      **trigger) -> StreamingQuery:
    """Publish the reports of new snapshots to a live topic through ``send``, such as
    ``live_topic.send_to_kafka`` with its servers.

    A batch that was broken off is sent again as a whole; its messages then carry the same
    ids as before.  Lines that are not ok give no message."""
    records = live_topic.to_records(msg.encode_messages(feed_ops.extract_reports_all(lines), topic))
    return _start(records, lambda batch, _: send(batch), out_dir, **trigger)


def read_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
        T.StructField("poll_id", T.LongType()), T.StructField("line_no", T.LongType()),
        T.StructField("arrival_ms", T.LongType()), T.StructField("topic", T.StringType())])
    # Each batch folder is partitioned by topic below it.
    df = read_committed(spark, out_dir, "messages", schema)
    return df.select("topic", "key", "value", "poll_id", "line_no", "arrival_ms")


_STATUS_SCHEMA = T.StructType([T.StructField("batch_ms", T.LongType()),
                               T.StructField("status", T.StringType()),
                               T.StructField("n", T.LongType())])


def line_status_stream(lines: DataFrame, out_dir: str, **trigger) -> StreamingQuery:
    """Live feed health: distinct lines per status and 2-second arrival
    interval, as partial counts per micro-batch."""
    labelled = feed_ops.label_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(interval_end_ms(F.col("arrival_ms")).alias("batch_ms"),
                               "status").agg(F.count(F.lit(1)).alias("n"))
        write_merged(counts, os.path.join(out_dir, "statuses"), batch_id,
                     _add_counts("batch_ms", "status"))

    return _start(labelled, write, out_dir, SNAPSHOT_LINES, **trigger)


def read_line_status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_counts(spark, out_dir, "statuses", ("batch_ms", "status"), _STATUS_SCHEMA)


# ---------------------------------------------------------------- whole snapshots

_LINE_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("arrival_ms", T.LongType()), T.StructField("line", T.StringType())])
_LIVE_ORDER = ("arrival_ms", "poll_id", "line_no")
_LIVE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("key", *VALUE_FIELDS)]
    + [T.StructField(c, T.LongType()) for c in (*_LIVE_ORDER, "n_messages")])


def _merge_live(parts: DataFrame) -> DataFrame:
    return latest_per_key(parts, ["key"], list(_LIVE_ORDER), list(VALUE_FIELDS),
                          total="n_messages").select(*_LIVE_SCHEMA.fieldNames())


def land_lines(lines: DataFrame, out_dir: str, **trigger) -> StreamingQuery:
    """Keep the numbered lines of new snapshots in ``lines/``.  A snapshot is one
    row of its source, so a micro-batch holds all of its lines or none."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(out_dir, "lines"), batch_id)

    return _start(lines, write, out_dir, **trigger)


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_committed(spark, out_dir, "lines", _LINE_SCHEMA).drop("batch_id")


def snapshots_to_state(lines: DataFrame, out_dir: str, topic: str, shown: int = 8,
                       **trigger) -> StreamingQuery:
    """Producer, consumer and dashboard in one job over the lines of new snapshots.

    Per micro-batch: rejected lines with their status (``quarantine/``), keyed
    messages (``messages/``), the latest state of the keys it touched
    (``state/``), messages per model and 2-second arrival interval
    (``counts/``), the most recently updated aircraft (``dashboard/``) and the
    map marker (``marker/``).  A batch run again replaces what it wrote."""
    tokens = F.col("_tok")
    labelled = feed_ops.tokenized(lines).select(
        *feed_ops.ORDERING, "line",
        feed_ops.status_of(F.col("line_no"), F.col("line"), tokens).alias("status"),
        *feed_ops.report_columns(tokens))

    def write(batch: DataFrame, batch_id: int) -> None:
        def put(df: DataFrame, name: str, **options) -> None:
            write_batch(df, os.path.join(out_dir, name), batch_id, **options)

        put(batch.where("status != 'ok'").select(*feed_ops.ORDERING, "status", "line"), "quarantine")
        messages = msg.encode_messages(batch.where("status = 'ok'"), topic)
        put(messages, "messages", partition_by=["topic"])
        accepted = msg.unpack(messages, *_LIVE_ORDER).where("status = 'accepted'")
        state = latest_per_key(accepted, ["key"], list(_LIVE_ORDER), list(VALUE_FIELDS),
                               count_as="n_messages")
        write_merged(state.select(*_LIVE_SCHEMA.fieldNames()), os.path.join(out_dir, "state"),
                     batch_id, _merge_live)
        write_merged(accepted.groupBy(interval_end_ms(F.col("arrival_ms")).alias("batch_ms"),
                                      "aircraft_model").agg(F.count(F.lit(1)).alias("n")),
                     os.path.join(out_dir, "counts"), batch_id, _add_counts())
        folder = os.path.join(out_dir, "dashboard")
        put(_refreshed(state, folder, batch_id, _LIVE_SCHEMA, _LIVE_ORDER, shown), "dashboard")
        table = lines.sparkSession.read.schema(_LIVE_SCHEMA).parquet(batch_path(folder, batch_id))
        put(st.focus_position(st.most_recent(table, shown, _LIVE_ORDER)), "marker")

    return _start(labelled, write, out_dir, **trigger)


def read_live_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest state of every aircraft from ``snapshots_to_state``."""
    return _merge_live(read_merged(spark, os.path.join(out_dir, "state"), _LIVE_SCHEMA,
                                   last_commit(spark, out_dir)))


def read_live_dashboard(spark: SparkSession, out_dir: str, shown: int = 8) -> DataFrame:
    """The latest dashboard of ``snapshots_to_state``, rank 1 the oldest shown."""
    tables = read_committed(spark, out_dir, "dashboard", _LIVE_SCHEMA)
    current = tables.join(tables.agg(F.max("batch_id").alias("batch_id")), "batch_id", "left_semi")
    return st.most_recent(current, shown, _LIVE_ORDER)
