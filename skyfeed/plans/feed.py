"""Queries over the landed feed lines: validation, reports, feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfeed.functions.time import hour_floor_ms, interval_end_ms
from skyfeed.operators import feed as feed_ops
from skyfeed.operators import repair
from skyfeed.operators.aggregate import latest_per_key
from skyfeed.session import new_run_dir
from skyfeed.sources.sinks import write_table
from skyfeed.sources.tables import read_table

# Line labels and reports in DuckDB SQL, over a view named feed_lines.
# DuckDB lists are 1-based, so token i of the feed is tok[i + 1].
LABELLED_LINES_SQL = """
SELECT poll_id, line_no, arrival_ms, line, tok,
  CASE WHEN line_no = 0 THEN 'header'
       WHEN substr(line, 1, 1) IN ('{', '}') THEN 'envelope'
       WHEN tok[11] IS NULL OR tok[12] IS NULL OR tok[14] IS NULL OR tok[15] IS NULL
         OR length(tok[11]) <= 1 OR length(tok[12]) <= 1
         OR length(tok[14]) <= 1 OR length(tok[15]) <= 1 THEN 'malformed'
       WHEN '""' IN (tok[11], tok[12], tok[14], tok[15]) THEN 'missing'
       ELSE 'ok' END AS status
FROM (SELECT *, regexp_split_to_array(line, '[^a-zA-Z0-9".-]+') AS tok FROM feed_lines)
"""

REPORTS_SQL = f"""
SELECT DISTINCT poll_id, line_no, arrival_ms,
       tok[12][2:-2] AS key, tok[4] AS latitude, tok[5] AS longitude,
       tok[7] AS altitude, tok[8] AS speed, tok[11][2:-2] AS aircraft_model,
       tok[14][2:-2] AS origin, tok[15][2:-2] AS destination
FROM ({LABELLED_LINES_SQL}) WHERE status = 'ok'
"""

DISTINCT_LABELLED_LINES_SQL = f"""
SELECT DISTINCT poll_id, line_no, arrival_ms, status, line FROM ({LABELLED_LINES_SQL})
"""

LINE_STATUS_SQL = f"SELECT poll_id, line_no, arrival_ms, status FROM ({LABELLED_LINES_SQL})"

EXTRACT_REPORTS_SQL = REPORTS_SQL

FEED_MODEL_COUNTS_SQL = f"""
SELECT (floor(arrival_ms / 2000)::BIGINT + 1) * 2000 AS batch_ms, aircraft_model,
       count(*) AS n
FROM ({REPORTS_SQL}) GROUP BY ALL
"""

FEED_LATEST_STATE_SQL = f"""
SELECT key, arg_max(latitude, (arrival_ms, poll_id, line_no)) AS latitude,
       arg_max(longitude, (arrival_ms, poll_id, line_no)) AS longitude,
       arg_max(altitude, (arrival_ms, poll_id, line_no)) AS altitude,
       arg_max(speed, (arrival_ms, poll_id, line_no)) AS speed,
       arg_max(aircraft_model, (arrival_ms, poll_id, line_no)) AS aircraft_model,
       arg_max(origin, (arrival_ms, poll_id, line_no)) AS origin,
       arg_max(destination, (arrival_ms, poll_id, line_no)) AS destination,
       max(arrival_ms) AS arrival_ms,
       arg_max(poll_id, (arrival_ms, poll_id, line_no)) AS poll_id,
       arg_max(line_no, (arrival_ms, poll_id, line_no)) AS line_no,
       count(*) AS n_reports
FROM ({REPORTS_SQL}) GROUP BY key
"""

POLL_QUALITY_REPORT_SQL = f"""
WITH lines AS (SELECT DISTINCT poll_id, line_no, status FROM ({LABELLED_LINES_SQL})),
per_poll AS (
  SELECT poll_id, count(*) AS n_lines,
         count(*) FILTER (WHERE status = 'header') AS n_header,
         count(*) FILTER (WHERE status = 'envelope') AS n_envelope,
         count(*) FILTER (WHERE status = 'malformed') AS n_malformed,
         count(*) FILTER (WHERE status = 'missing') AS n_missing,
         count(*) FILTER (WHERE status = 'ok') AS n_ok
  FROM lines GROUP BY poll_id),
copies AS (SELECT poll_id, count(*) AS n_rows FROM feed_lines GROUP BY poll_id)
SELECT s.poll_id, s.source_host, s.http_status,
       coalesce(p.n_lines, 0) AS n_lines, coalesce(p.n_header, 0) AS n_header,
       coalesce(p.n_envelope, 0) AS n_envelope, coalesce(p.n_malformed, 0) AS n_malformed,
       coalesce(p.n_missing, 0) AS n_missing, coalesce(p.n_ok, 0) AS n_ok,
       coalesce(c.n_rows - p.n_lines, 0) AS n_repeated,
       CASE WHEN coalesce(p.n_lines, 0) = 0 THEN NULL
            ELSE p.n_ok::DOUBLE / p.n_lines END AS ok_share
FROM snapshots s LEFT JOIN per_poll p USING (poll_id) LEFT JOIN copies c USING (poll_id)
"""

STATUS_BY_HOUR_SQL = f"""
SELECT (floor(arrival_ms / 3600000)::BIGINT) * 3600000 AS hour_ms, status, count(*) AS n
FROM (SELECT DISTINCT poll_id, line_no, arrival_ms, status FROM ({LABELLED_LINES_SQL}))
GROUP BY ALL
"""

DUPLICATE_LINES_PER_POLL_SQL = f"""
SELECT poll_id, key, count(*) AS n,
       count(DISTINCT (latitude, longitude)) AS n_positions
FROM ({REPORTS_SQL}) GROUP BY poll_id, key HAVING count(*) >= 2
"""

AIRCRAFT_PER_POLL_SQL = f"""
SELECT poll_id, min(arrival_ms) AS first_arrival_ms, count(*) AS n_reports,
       count(DISTINCT key) AS n_aircraft, count(DISTINCT aircraft_model) AS n_models
FROM ({REPORTS_SQL}) GROUP BY poll_id
"""

KEY_CASE_CONFLICTS_SQL = f"""
WITH k AS (SELECT key, upper(key) AS folded, count(*) AS n FROM ({REPORTS_SQL}) GROUP BY key)
SELECT folded, key, n FROM k
WHERE folded IN (SELECT folded FROM k GROUP BY folded HAVING count(*) >= 2)
"""

REJECTED_LINES_SQL = f"""
SELECT poll_id, line_no, arrival_ms, status, line
FROM ({DISTINCT_LABELLED_LINES_SQL}) WHERE status <> 'ok'
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct position reports of the landed feed."""
    return feed_ops.extract_reports(_lines(spark, tables_dir))


def line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with its status label; copies stay copies."""
    return feed_ops.label_lines(_lines(spark, tables_dir))


def extract_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One position report of eight text fields per distinct ok line."""
    return reports(spark, tables_dir)


def feed_model_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per aircraft model in each 2-second arrival interval, labelled by
    the interval's end.  Counts messages, not aircraft; not cumulative."""
    r = reports(spark, tables_dir)
    return (r.groupBy(interval_end_ms(F.col("arrival_ms")).alias("batch_ms"),
                      "aircraft_model")
             .agg(F.count(F.lit(1)).alias("n")))


def feed_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest report of every aircraft key, all fields from that one report,
    with the number of reports of the key."""
    r = reports(spark, tables_dir)
    return latest_per_key(
        r, ["key"], ["arrival_ms", "poll_id", "line_no"],
        ["latitude", "longitude", "altitude", "speed", "aircraft_model", "origin",
         "destination"], count_as="n_reports")


def poll_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: lines per status, repeated rows and the ok share, joined
    to the poll's fetch record (failed polls included)."""
    labelled = feed_ops.label_lines(_lines(spark, tables_dir))
    # Copies collapse in the map-side partial aggregate before any shuffle.
    per_line = labelled.groupBy("poll_id", "line_no").agg(
        F.first("status").alias("status"), F.count(F.lit(1)).alias("copies"))
    counts = [F.count(F.lit(1)).alias("n_lines")]
    counts += [F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}")
               for s in feed_ops.STATUSES]
    counts.append(F.sum(F.col("copies") - 1).alias("n_repeated"))
    per_poll = per_line.groupBy("poll_id").agg(*counts)
    snaps = read_table(spark, tables_dir, "snapshots").select(
        "poll_id", "source_host", "http_status")
    joined = snaps.join(per_poll, "poll_id", "left")
    zero = F.lit(0).cast("bigint")
    cols = [F.col("poll_id"), F.col("source_host"), F.col("http_status")]
    cols += [F.coalesce(F.col(c), zero).alias(c) for c in
             ["n_lines"] + [f"n_{s}" for s in feed_ops.STATUSES] + ["n_repeated"]]
    cols.append(F.when(F.col("n_lines") > 0, F.col("n_ok") / F.col("n_lines"))
                 .cast("double").alias("ok_share"))
    return joined.select(*cols)


def status_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines per arrival hour and status."""
    lines = feed_ops.labelled_distinct_lines(_lines(spark, tables_dir))
    return (lines.groupBy(hour_floor_ms(F.col("arrival_ms")).alias("hour_ms"), "status")
                 .agg(F.count(F.lit(1)).alias("n")))


def duplicate_lines_per_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft reported two or more times within one snapshot."""
    r = reports(spark, tables_dir)
    return (r.groupBy("poll_id", "key")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_distinct("latitude", "longitude").alias("n_positions"))
             .where(F.col("n") >= 2))


def aircraft_per_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot with reports: first arrival, reports, aircraft and models."""
    r = reports(spark, tables_dir)
    return r.groupBy("poll_id").agg(
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct("key").alias("n_aircraft"),
        F.count_distinct("aircraft_model").alias("n_models"))


def key_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key spellings that differ only by letter case from another spelling."""
    per_key = (reports(spark, tables_dir).groupBy("key")
               .agg(F.count(F.lit(1)).alias("n"))
               .withColumn("folded", F.upper("key")))
    spellings = (per_key.groupBy("folded").agg(F.count(F.lit(1)).alias("spellings"))
                 .where(F.col("spellings") >= 2))
    return per_key.join(spellings, "folded", "left_semi").select("folded", "key", "n")


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line that yields no report, with status and raw text,
    written to a quarantine table and read back."""
    rejected = feed_ops.rejected_lines(_lines(spark, tables_dir))
    path = new_run_dir(spark, "rejected_lines")
    write_table(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def recover_feed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that the producer's token split loses or garbles, repaired."""
    return repair.recovered_reports(_lines(spark, tables_dir))
