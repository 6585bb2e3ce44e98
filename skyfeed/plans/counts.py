"""Per-model interval counts: logged partial counts rolled up and reported.

A streaming run logs, per micro-batch, partial counts per (interval, model).
A replayed micro-batch repeats its rows identically, and a later micro-batch
may add a further partial count for an earlier interval, so the final count
of an interval and model is the sum over distinct (micro-batch, interval,
model) entries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfeed.functions.time import INTERVAL_MS
from skyfeed.operators.aggregate import latest_per_key, top_k, top_per_group
from skyfeed.session import new_run_dir
from skyfeed.sources.sinks import write_table
from skyfeed.sources.tables import read_table

# Reference SQL (DuckDB) over a view named model_count_log.
COUNT_LOG_ROLLUP_SQL = """
SELECT batch_ms, aircraft_model, sum(n) AS n, count(*) AS n_batches
FROM (SELECT DISTINCT batch_id, batch_ms, aircraft_model, n FROM model_count_log)
GROUP BY batch_ms, aircraft_model
"""

LATEST_MODEL_COUNTS_SQL = f"""
SELECT aircraft_model, arg_max(n, batch_ms) AS n, max(batch_ms) AS last_batch_ms
FROM ({COUNT_LOG_ROLLUP_SQL}) GROUP BY aircraft_model
"""

BATCH_PREVIEW_SQL = f"""
SELECT batch_ms, rank::INTEGER AS rank, aircraft_model, n, models > 10 AS truncated FROM (
  SELECT batch_ms, aircraft_model, n,
         row_number() OVER (PARTITION BY batch_ms ORDER BY n DESC, aircraft_model) AS rank,
         count(*) OVER (PARTITION BY batch_ms) AS models
  FROM ({COUNT_LOG_ROLLUP_SQL}))
WHERE rank <= 10
"""

BATCH_TIMELINE_SQL = f"""
WITH r AS ({COUNT_LOG_ROLLUP_SQL}),
t AS (SELECT batch_ms, count(*) AS n_models, sum(n) AS n_messages FROM r GROUP BY batch_ms),
s AS (SELECT unnest(range(min(batch_ms), max(batch_ms) + 1, 2000)) AS batch_ms FROM r)
SELECT s.batch_ms, coalesce(t.n_models, 0) AS n_models,
       coalesce(t.n_messages, 0)::BIGINT AS n_messages
FROM s LEFT JOIN t USING (batch_ms)
"""

BUSIEST_BATCHES_SQL = f"""
WITH r AS ({COUNT_LOG_ROLLUP_SQL}),
t AS (SELECT batch_ms, sum(n)::BIGINT AS n_messages,
             arg_min(aircraft_model, (-n, aircraft_model)) AS top_model
      FROM r GROUP BY batch_ms)
SELECT rank::INTEGER AS rank, batch_ms, n_messages, top_model FROM (
  SELECT *, row_number() OVER (ORDER BY n_messages DESC, batch_ms) AS rank FROM t)
WHERE rank <= 10
"""

MODEL_COUNT_TREND_SQL = f"""
WITH r AS ({COUNT_LOG_ROLLUP_SQL})
SELECT a.batch_ms, a.aircraft_model, a.n, coalesce(b.n, 0) AS prev_n,
       a.n - coalesce(b.n, 0) AS delta
FROM r a LEFT JOIN r b ON a.aircraft_model = b.aircraft_model AND b.batch_ms = a.batch_ms - 2000
"""

CUMULATIVE_MODEL_COUNTS_SQL = f"""
SELECT batch_ms, aircraft_model, n,
       sum(n) OVER (PARTITION BY aircraft_model ORDER BY batch_ms)::BIGINT AS running_n
FROM ({COUNT_LOG_ROLLUP_SQL})
"""

COUNT_LOG_REPLAYS_SQL = """
SELECT batch_id, count(*) AS rows, count(DISTINCT (batch_ms, aircraft_model)) AS distinct_rows,
       count(*) - count(DISTINCT (batch_ms, aircraft_model)) AS extra
FROM model_count_log GROUP BY batch_id
HAVING count(*) > count(DISTINCT (batch_ms, aircraft_model))
"""


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_count_log")


def rollup(log: DataFrame) -> DataFrame:
    """Final counts per (batch_ms, aircraft_model) from partial-count rows.
    Replayed rows are copies and count once."""
    partials = log.dropDuplicates(["batch_id", "batch_ms", "aircraft_model"])
    return partials.groupBy("batch_ms", "aircraft_model").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_batches"))


def count_log_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-model counts per interval, safe against replays."""
    return rollup(_log(spark, tables_dir))


def latest_counts(log: DataFrame) -> DataFrame:
    """Each model's count from the last interval in which it appeared; models
    absent from later intervals keep that older count."""
    latest = latest_per_key(rollup(log), ["aircraft_model"], ["batch_ms"], ["n"])
    return latest.select("aircraft_model", "n", F.col("batch_ms").alias("last_batch_ms"))


def latest_model_counts(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Write each model's latest count to a table of its own (apart from the
    aircraft state) and return it, read back."""
    out = out_dir or new_run_dir(spark, "latest_model_counts")
    write_table(latest_counts(_log(spark, tables_dir)), os.path.join(out, "model_counts"))
    return spark.read.parquet(os.path.join(out, "model_counts")).select(
        "aircraft_model", "n", "last_batch_ms")


def batch_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` model counts per interval, largest first, marking intervals
    that had more models."""
    r = rollup(_log(spark, tables_dir))
    models = Window.partitionBy("batch_ms")
    ranked = r.withColumn("_models", F.count(F.lit(1)).over(models))
    top = top_per_group(ranked, ["batch_ms"], [F.desc("n"), F.asc("aircraft_model")], n)
    return top.select("batch_ms", "rank", "aircraft_model", "n",
                      (F.col("_models") > n).alias("truncated"))


def batch_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 2-second interval from the first to the last logged one, empty
    intervals included, with model and message totals."""
    r = rollup(_log(spark, tables_dir))
    totals = r.groupBy("batch_ms").agg(F.count(F.lit(1)).alias("n_models"),
                                       F.sum("n").alias("n_messages"))
    bounds = totals.agg(F.min("batch_ms").alias("lo"), F.max("batch_ms").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return totals.limit(0)
    lo, hi = bounds["lo"], bounds["hi"]
    n_intervals = (hi - lo) // INTERVAL_MS + 1
    slices = max(1, min(n_intervals // 1_000_000 + 1, 10_000))
    grid = spark.range(lo, hi + 1, INTERVAL_MS, numPartitions=slices).withColumnRenamed(
        "id", "batch_ms")
    zero = F.lit(0).cast("bigint")
    return grid.join(totals, "batch_ms", "left").select(
        "batch_ms", F.coalesce("n_models", zero).alias("n_models"),
        F.coalesce("n_messages", zero).alias("n_messages"))


def busiest_batches(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` intervals with most messages and each one's top model."""
    r = rollup(_log(spark, tables_dir))
    # Top model: greatest n, ties to the least model text.
    totals = r.groupBy("batch_ms").agg(
        F.sum("n").alias("n_messages"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("aircraft_model"))).alias("_top"))
    top = top_k(totals, [F.desc("n_messages"), F.asc("batch_ms")], k)
    return top.select("rank", "batch_ms", "n_messages",
                      F.col("_top.aircraft_model").alias("top_model"))


def model_count_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's count against its count in the preceding interval."""
    r = rollup(_log(spark, tables_dir)).select("batch_ms", "aircraft_model", "n")
    prev = r.select((F.col("batch_ms") + INTERVAL_MS).alias("batch_ms"), "aircraft_model",
                    F.col("n").alias("prev_n"))
    j = r.join(prev, ["batch_ms", "aircraft_model"], "left")
    prev_n = F.coalesce("prev_n", F.lit(0).cast("bigint"))
    return j.select("batch_ms", "aircraft_model", "n", prev_n.alias("prev_n"),
                    (F.col("n") - prev_n).alias("delta"))


def cumulative_model_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of messages per model across intervals.

    The window holds one row per interval in which the model appeared."""
    r = rollup(_log(spark, tables_dir)).select("batch_ms", "aircraft_model", "n")
    w = (Window.partitionBy("aircraft_model").orderBy("batch_ms")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return r.withColumn("running_n", F.sum("n").over(w))


def count_log_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-batches whose count rows were written more than once."""
    entries = (_log(spark, tables_dir).groupBy("batch_id", "batch_ms", "aircraft_model")
               .agg(F.count(F.lit(1)).alias("copies")))
    per_batch = entries.groupBy("batch_id").agg(F.sum("copies").alias("rows"),
                                                F.count(F.lit(1)).alias("distinct_rows"))
    return (per_batch.where(F.col("rows") > F.col("distinct_rows"))
            .withColumn("extra", F.col("rows") - F.col("distinct_rows")))
