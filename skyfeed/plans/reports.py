"""Analytics over position reports: models, hours, routes, airports, speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfeed.functions.text import integer_or_null
from skyfeed.functions.time import hour_floor_ms
from skyfeed.operators.aggregate import top_k, top_per_group
from skyfeed.plans.feed import REPORTS_SQL, reports

_HOUR = "(floor(arrival_ms / 3600000)::BIGINT) * 3600000"
# Integer text: optional minus and digits only, else null.
_INT_SQL = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"

MODEL_SHARE_BY_HOUR_SQL = f"""
SELECT hour_ms, aircraft_model, n, n::DOUBLE / sum(n) OVER (PARTITION BY hour_ms) AS share
FROM (SELECT {_HOUR} AS hour_ms, aircraft_model, count(*) AS n
      FROM ({REPORTS_SQL}) GROUP BY ALL)
"""

TOP_MODELS_PER_HOUR_SQL = f"""
SELECT hour_ms, rank::INTEGER AS rank, aircraft_model, n FROM (
  SELECT hour_ms, aircraft_model, n,
         row_number() OVER (PARTITION BY hour_ms ORDER BY n DESC, aircraft_model) AS rank
  FROM (SELECT {_HOUR} AS hour_ms, aircraft_model, count(*) AS n
        FROM ({REPORTS_SQL}) GROUP BY ALL))
WHERE rank <= 5
"""

HOURLY_DISTINCT_AIRCRAFT_SQL = f"""
SELECT {_HOUR} AS hour_ms, aircraft_model, count(DISTINCT key) AS n_aircraft,
       count(*) AS n_reports
FROM ({REPORTS_SQL}) GROUP BY ALL
"""

ROUTE_COUNTS_SQL = f"""
SELECT origin, destination, count(*) AS n_reports, count(DISTINCT key) AS n_aircraft
FROM ({REPORTS_SQL}) GROUP BY ALL
"""

AIRPORT_ACTIVITY_SQL = f"""
WITH r AS ({REPORTS_SQL}),
o AS (SELECT origin AS airport, count(*) AS out_reports, count(DISTINCT key) AS out_aircraft
      FROM r WHERE origin <> '' GROUP BY 1),
i AS (SELECT destination AS airport, count(*) AS in_reports, count(DISTINCT key) AS in_aircraft
      FROM r WHERE destination <> '' GROUP BY 1)
SELECT airport, coalesce(out_reports, 0) AS out_reports, coalesce(out_aircraft, 0) AS out_aircraft,
       coalesce(in_reports, 0) AS in_reports, coalesce(in_aircraft, 0) AS in_aircraft
FROM o FULL OUTER JOIN i USING (airport)
"""

AIRCRAFT_ACTIVITY_SQL = f"""
SELECT key, count(*) AS n_reports, count(DISTINCT poll_id) AS n_polls,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms,
       count(DISTINCT aircraft_model) AS n_models,
       count(DISTINCT (origin, destination)) AS n_routes
FROM ({REPORTS_SQL}) GROUP BY key
"""

TOP_AIRCRAFT_SQL = f"""
SELECT rank::INTEGER AS rank, key, n_reports, n_reports::DOUBLE / total AS share FROM (
  SELECT key, n_reports, sum(n_reports) OVER () AS total,
         row_number() OVER (ORDER BY n_reports DESC, key) AS rank
  FROM (SELECT key, count(*) AS n_reports FROM ({REPORTS_SQL}) GROUP BY key))
WHERE rank <= 10
"""

ALTITUDE_BAND_COUNTS_SQL = f"""
SELECT aircraft_model, (floor(alt / 5000)::BIGINT) * 5000 AS band, count(*) AS n
FROM (SELECT aircraft_model, {_INT_SQL.format(c="altitude")} AS alt FROM ({REPORTS_SQL}))
GROUP BY ALL
"""

SPEED_STATS_BY_MODEL_SQL = f"""
SELECT aircraft_model, count(*) AS n, count(spd) AS n_speed, min(spd) AS min_speed,
       max(spd) AS max_speed, avg(spd) AS mean_speed, stddev_samp(spd) AS stddev_speed
FROM (SELECT aircraft_model, {_INT_SQL.format(c="speed")} AS spd FROM ({REPORTS_SQL}))
GROUP BY aircraft_model
"""


def _hourly(r: DataFrame) -> DataFrame:
    return r.withColumn("hour_ms", hour_floor_ms(F.col("arrival_ms")))


def model_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's share of the reports of each arrival hour."""
    counts = (_hourly(reports(spark, tables_dir)).groupBy("hour_ms", "aircraft_model")
              .agg(F.count(F.lit(1)).alias("n")))
    # The window runs over aggregated (hour, model) rows: one per model.
    total = F.sum("n").over(Window.partitionBy("hour_ms"))
    return counts.withColumn("share", (F.col("n") / total).cast("double"))


def top_models_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most reported models of each hour (ties by model text)."""
    counts = (_hourly(reports(spark, tables_dir)).groupBy("hour_ms", "aircraft_model")
              .agg(F.count(F.lit(1)).alias("n")))
    top = top_per_group(counts, ["hour_ms"], [F.desc("n"), F.asc("aircraft_model")], 5)
    return top.select("hour_ms", "rank", "aircraft_model", "n")


def hourly_distinct_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct aircraft and reports per model and hour."""
    return (_hourly(reports(spark, tables_dir)).groupBy("hour_ms", "aircraft_model")
            .agg(F.count_distinct("key").alias("n_aircraft"),
                 F.count(F.lit(1)).alias("n_reports")))


def approx_distinct_aircraft(spark: SparkSession, tables_dir: str,
                             rsd: float = 0.01) -> DataFrame:
    """Distinct aircraft per model and hour, estimated with HyperLogLog++.

    The sketch is merged map-side, so no per-key shuffle is needed; with a
    relative standard deviation of 1 % estimates stay well within 10 %."""
    return (_hourly(reports(spark, tables_dir)).groupBy("hour_ms", "aircraft_model")
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("est_aircraft")))


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and distinct aircraft per (origin, destination) text pair."""
    return (reports(spark, tables_dir).groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.count_distinct("key").alias("n_aircraft")))


def airport_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport code: reports and aircraft leaving from it and heading to it."""
    ends = F.array(F.struct(F.col("origin").alias("airport"), F.lit(1).alias("leaves")),
                   F.struct(F.col("destination").alias("airport"), F.lit(0).alias("leaves")))
    per_aircraft = (reports(spark, tables_dir).select("key", F.inline(ends))
                    .where(F.col("airport") != "").groupBy("airport", "key")
                    .agg(F.sum("leaves").alias("n_out"), F.sum(1 - F.col("leaves")).alias("n_in")))
    return per_aircraft.groupBy("airport").agg(
        F.sum("n_out").alias("out_reports"), F.count_if(F.col("n_out") > 0).alias("out_aircraft"),
        F.sum("n_in").alias("in_reports"), F.count_if(F.col("n_in") > 0).alias("in_aircraft"))


def aircraft_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft key: reports, snapshots, time span, models and routes."""
    return reports(spark, tables_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct("poll_id").alias("n_polls"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
        F.count_distinct("aircraft_model").alias("n_models"),
        F.count_distinct("origin", "destination").alias("n_routes"))


def _reports_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports(spark, tables_dir).groupBy("key").agg(F.count(F.lit(1)).alias("n_reports"))


def top_aircraft(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with most reports and their share of all reports."""
    per_key = _reports_per_key(spark, tables_dir)
    total = per_key.agg(F.sum("n_reports")).scalar()
    top = top_k(per_key, [F.desc("n_reports"), F.asc("key")], k)
    return top.select("rank", "key", "n_reports",
                      (F.col("n_reports") / total).cast("double").alias("share"))


def heavy_hitter_aircraft(spark: SparkSession, tables_dir: str,
                          share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of all reports, with their counts.

    Counts per key are combined map-side, so the shuffle carries one partial
    count per key and input partition; the result is exact, which meets any
    error allowance of an approximate answer."""
    per_key = _reports_per_key(spark, tables_dir)
    total = per_key.agg(F.sum("n_reports")).scalar()
    return (per_key.where(F.col("n_reports") >= F.lit(share) * total)
            .select("key", F.col("n_reports").alias("est_reports")))


def altitude_band_counts(spark: SparkSession, tables_dir: str,
                         band_ft: int = 5000) -> DataFrame:
    """Reports per model and altitude band (null band for unreadable text)."""
    alt = integer_or_null(F.col("altitude"))
    band = (F.floor(alt / F.lit(band_ft)) * F.lit(band_ft)).cast("bigint")
    return (reports(spark, tables_dir).groupBy("aircraft_model", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n")))


def _speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports(spark, tables_dir).select(
        "aircraft_model", integer_or_null(F.col("speed")).alias("spd"))


def speed_stats_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of speed per model."""
    return _speeds(spark, tables_dir).groupBy("aircraft_model").agg(
        F.count(F.lit(1)).alias("n"), F.count("spd").alias("n_speed"),
        F.min("spd").alias("min_speed"), F.max("spd").alias("max_speed"),
        F.avg("spd").alias("mean_speed"), F.stddev_samp("spd").alias("stddev_speed"))


def approx_speed_percentiles(spark: SparkSession, tables_dir: str,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile speed per model.

    ``percentile_approx`` keeps a mergeable quantile summary per model and
    input partition; its rank error is at most ``n / accuracy``."""
    return (_speeds(spark, tables_dir).where(F.col("spd").isNotNull())
            .groupBy("aircraft_model")
            .agg(F.count(F.lit(1)).alias("n_speed"),
                 F.percentile_approx("spd", [0.5, 0.95], accuracy).alias("_p"))
            .select("aircraft_model", "n_speed", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p95")))
