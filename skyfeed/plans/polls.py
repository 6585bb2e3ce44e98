"""Snapshot fetching: latency, gaps without successful polls, late landings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfeed.functions.time import HOUR_MS, MINUTE_MS, epoch_ms, floor_ms
from skyfeed.operators.sequence import ordered_steps
from skyfeed.session import new_run_dir
from skyfeed.sources.snapshot_files import numbered_lines
from skyfeed.sources.tables import read_table

# Reference SQL (DuckDB) over views named like the tables.
FETCH_LATENCY_SQL = """
WITH s AS (
  SELECT source_host, date_trunc('hour', requested_at) AS hour, received_at,
         CASE WHEN received_at IS NOT NULL
              THEN epoch_ms(received_at) - epoch_ms(requested_at) END AS ms
  FROM snapshots),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_host, hour ORDER BY ms) AS pos,
                  count(ms) OVER (PARTITION BY source_host, hour) AS k FROM s)
SELECT source_host, hour, count(*) AS n_polls, count(*) - count(received_at) AS n_failed,
       avg(ms) AS mean_ms, max(ms) AS max_ms,
       max(CASE WHEN ms IS NOT NULL AND pos = (k + 1) // 2 THEN ms END) AS median_ms
FROM ranked GROUP BY source_host, hour
"""

SNAPSHOT_GAPS_SQL = """
WITH ok AS (SELECT * FROM snapshots WHERE poll_id IN (SELECT poll_id FROM feed_lines)),
failed AS (SELECT * FROM snapshots WHERE poll_id NOT IN (SELECT poll_id FROM feed_lines)),
scoped AS (SELECT source_host AS scope, requested_at, poll_id FROM ok
           UNION ALL SELECT 'all', requested_at, poll_id FROM ok),
pairs AS (SELECT scope, lag(requested_at) OVER (PARTITION BY scope ORDER BY requested_at, poll_id)
                 AS gap_start, requested_at AS gap_end FROM scoped)
SELECT scope AS source_host, gap_start, gap_end,
       epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms_observed,
       (SELECT count(*) FROM failed f WHERE (p.scope = 'all' OR f.source_host = p.scope)
          AND f.requested_at > p.gap_start AND f.requested_at < p.gap_end) AS n_failed
FROM pairs p
WHERE gap_start IS NOT NULL AND epoch_ms(gap_end) - epoch_ms(gap_start) > 60000
"""

LATE_SNAPSHOTS_SQL = """
WITH polls AS (
  SELECT f.poll_id, s.source_host, s.requested_at, min(f.arrival_ms) AS first_arrival_ms,
         epoch_ms(s.requested_at) AS requested_ms
  FROM feed_lines f JOIN snapshots s USING (poll_id) GROUP BY ALL)
SELECT p.poll_id, p.source_host, p.requested_at, p.first_arrival_ms,
       p.first_arrival_ms - p.requested_ms AS delay_ms,
       (SELECT count(*) FROM polls q WHERE q.poll_id <> p.poll_id
          AND q.requested_at > p.requested_at AND q.first_arrival_ms < p.first_arrival_ms)
         AS overtaken
FROM polls p WHERE p.first_arrival_ms - p.requested_ms > 60000
"""

ALL_HOSTS = "all"


def fetch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls, failures and fetch time statistics per source host and hour.
    The median is the lower one: position ceil(k/2) of k sorted values."""
    s = read_table(spark, tables_dir, "snapshots")
    ms = F.when(F.col("received_at").isNotNull(),
                epoch_ms(F.col("received_at")) - epoch_ms(F.col("requested_at")))
    return (s.select("source_host", F.date_trunc("hour", "requested_at").alias("hour"),
                     "received_at", ms.alias("ms"))
            .groupBy("source_host", "hour")
            .agg(F.count(F.lit(1)).alias("n_polls"),
                 F.count(F.when(F.col("received_at").isNull(), 1)).alias("n_failed"),
                 F.avg("ms").alias("mean_ms"), F.max("ms").alias("max_ms"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ms)").cast("bigint")
                 .alias("median_ms")))


def _hour_buckets(start_ms: Column, end_ms: Column) -> Column:
    """The hour buckets (as floor epoch ms) covering [start_ms, end_ms]."""
    end = F.greatest(start_ms, end_ms)
    return F.sequence(floor_ms(start_ms, HOUR_MS), floor_ms(end, HOUR_MS), F.lit(HOUR_MS))


def snapshot_gaps(spark: SparkSession, tables_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """Stretches longer than ``gap_ms`` between consecutive successful polls,
    per source host and over all hosts, with the failed polls inside them."""
    snaps = read_table(spark, tables_dir, "snapshots").select(
        "poll_id", "source_host", "requested_at")
    landed = read_table(spark, tables_dir, "feed_lines").select("poll_id").distinct()
    ok = snaps.join(landed, "poll_id", "left_semi")
    failed = snaps.join(landed, "poll_id", "left_anti")

    def scoped(df: DataFrame) -> DataFrame:
        per_host = df.select(F.col("source_host").alias("scope"), "requested_at", "poll_id")
        overall = df.select(F.lit(ALL_HOSTS).alias("scope"), "requested_at", "poll_id")
        return per_host.unionByName(overall).withColumn(
            "t_ms", epoch_ms(F.col("requested_at")))

    steps = ordered_steps(scoped(ok), ["scope"], ["requested_at", "poll_id"],
                          ["requested_at", "t_ms"], bucket=floor_ms(F.col("t_ms"), HOUR_MS))
    gaps = (steps.where(F.col("t_ms") - F.col("prev_t_ms") > gap_ms)
            .select("scope", F.col("prev_requested_at").alias("gap_start"),
                    F.col("requested_at").alias("gap_end"),
                    F.col("prev_t_ms").alias("s_ms"), F.col("t_ms").alias("e_ms")))
    # Failed polls inside a gap: a range join made an equi-join on hour buckets.
    spans = gaps.select("scope", "gap_start", "s_ms", "e_ms",
                        F.explode(_hour_buckets(F.col("s_ms"), F.col("e_ms"))).alias("bucket"))
    fails = scoped(failed).withColumn("bucket", floor_ms(F.col("t_ms"), HOUR_MS))
    inside = (spans.join(fails.select("scope", "bucket", F.col("t_ms").alias("f_ms")),
                         ["scope", "bucket"])
              .where((F.col("f_ms") > F.col("s_ms")) & (F.col("f_ms") < F.col("e_ms")))
              .groupBy("scope", "gap_start").agg(F.count(F.lit(1)).alias("n_failed")))
    out = gaps.join(inside, ["scope", "gap_start"], "left")
    return out.select(F.col("scope").alias("source_host"), "gap_start", "gap_end",
                      (F.col("e_ms") - F.col("s_ms")).alias("gap_ms_observed"),
                      F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"))


def late_snapshots(spark: SparkSession, tables_dir: str,
                   threshold_ms: int = 60_000) -> DataFrame:
    """Polls whose first line landed more than ``threshold_ms`` after the
    request, with how many later-requested polls landed before them.

    A poll q overtakes a late poll p when q.req > p.req and q.first < p.first.
    Either q was requested while p was in flight (p.req < q.req < p.first), or
    q landed before it was requested (q.first < p.first <= q.req), which takes a
    clock that is off.  Each case is an equi-join on minutes or hours of a
    bounded time span."""
    firsts = (read_table(spark, tables_dir, "feed_lines").groupBy("poll_id")
              .agg(F.min("arrival_ms").alias("first_arrival_ms")))
    snaps = read_table(spark, tables_dir, "snapshots").select(
        "poll_id", "source_host", "requested_at")
    polls = snaps.join(firsts, "poll_id").withColumn(
        "req_ms", epoch_ms(F.col("requested_at")))
    late = polls.where(F.col("first_arrival_ms") - F.col("req_ms") > threshold_ms)
    lp = late.select(F.col("poll_id").alias("p_id"), F.col("req_ms").alias("p_req"),
                     F.col("first_arrival_ms").alias("p_first"))
    q = polls.select(F.col("req_ms").alias("q_req"), F.col("first_arrival_ms").alias("q_first"))

    # In flight: whole minutes between request and landing count by minute of
    # request and landing; only polls of the minutes at the ends are compared.
    q = q.withColumns({"q_req_min": floor_ms(F.col("q_req"), MINUTE_MS),
                       "q_min": floor_ms(F.col("q_first"), MINUTE_MS)})
    lp = lp.withColumns({"p_req_min": floor_ms(F.col("p_req"), MINUTE_MS),
                         "p_min": floor_ms(F.col("p_first"), MINUTE_MS)})
    overtakes = ((F.col("q_req") > F.col("p_req")) & (F.col("q_req") < F.col("p_first"))
                 & (F.col("q_first") < F.col("p_first")))
    between = (F.col("q_req_min") > F.col("p_req_min")) & (F.col("q_req_min") < F.col("p_min"))
    minutes = F.sequence("p_req_min", "p_min", F.lit(MINUTE_MS))
    whole = (lp.withColumn("q_req_min", F.explode(minutes))
             .join(q.groupBy("q_req_min", "q_min").agg(F.count(F.lit(1)).alias("n")), "q_req_min")
             .where(between & (F.col("q_min") < F.col("p_min"))).select("p_id", "n"))
    ends = (lp.withColumn("q_req_min", F.explode(F.array_distinct(F.array("p_req_min", "p_min"))))
            .join(q, "q_req_min").where(overtakes))
    landing = lp.join(q, F.col("q_min") == F.col("p_min")).where(between & overtakes)
    one = F.lit(1).cast("bigint").alias("n")
    in_flight = (whole.unionByName(ends.select("p_id", one)).unionByName(landing.select("p_id", one))
                 .groupBy("p_id").agg(F.sum("n").alias("a")))
    early = (q.where(F.col("q_first") < F.col("q_req"))
             .withColumn("bucket", F.explode(_hour_buckets(F.col("q_first"), F.col("q_req"))))
             .join(lp.withColumn("bucket", floor_ms(F.col("p_first"), HOUR_MS)), "bucket")
             .where((F.col("q_first") < F.col("p_first")) & (F.col("p_first") <= F.col("q_req")))
             .groupBy("p_id").agg(F.count(F.lit(1)).alias("b")))
    out = (late.join(in_flight, late.poll_id == in_flight.p_id, "left").drop("p_id")
               .join(early, late.poll_id == early.p_id, "left").drop("p_id"))
    return out.select("poll_id", "source_host", "requested_at", "first_arrival_ms",
                      (F.col("first_arrival_ms") - F.col("req_ms")).alias("delay_ms"),
                      (F.coalesce("a", F.lit(0)) + F.coalesce("b", F.lit(0))).cast("bigint")
                      .alias("overtaken"))


def raw_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered feed lines of landed snapshots, each read as one whole text from
    a file of its own."""
    landed = read_table(spark, tables_dir, "landed_snapshots")
    path = new_run_dir(spark, "raw_snapshot_scan")
    landed.select("poll_id", "body").repartition("poll_id").write.partitionBy("poll_id").text(path)
    # The writer ends each text with one line feed of its own.
    files = spark.read.schema("value string, poll_id bigint").text(path, wholetext=True).select(
        "poll_id", F.expr("left(value, length(value) - 1)").alias("body"))
    return numbered_lines(files.join(
        landed.select("poll_id", epoch_ms("landed_at").alias("arrival_ms")), "poll_id"))
