"""Folding the consumer's per-batch outputs into one snapshot.

Each run writes a snapshot of its own and lists it in ``runs`` as its last
step.  So a run broken off midway leaves the snapshot before it in force, and
the next run folds the same batches again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfeed.functions.codec import VALUE_FIELDS
from skyfeed.operators.aggregate import latest_per_key
from skyfeed.sources.sinks import read_or_empty, write_table

_STATE = ", ".join(["key string", *[f"{c} string" for c in VALUE_FIELDS],
                    "message_at timestamp", "batch_id bigint", "n_batches bigint"])
_REPORT = "batch_id bigint, n_keys bigint, n_taken bigint"
_COUNTS = "batch_ms bigint, aircraft_model string, n bigint, n_batches bigint"
_RUNS = "run bigint, name string"


def read_snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The newest finished snapshot: the state, the report of all batches folded
    so far, and their model counts.  All are empty before the first run."""
    newest = read_or_empty(spark, os.path.join(folder, "runs"), _RUNS).agg(
        F.max_by("name", "run")).first()[0]
    path = os.path.join(folder, newest or "none")
    return tuple(read_or_empty(spark, os.path.join(path, table), schema) for table, schema in (
        ("state", _STATE), ("report", _REPORT), ("counts", _COUNTS)))


def fold_batches(rows: DataFrame, batches: DataFrame, counts: DataFrame, folder: str) -> None:
    """Fold the committed batches that no earlier run has folded, whatever their
    number, into a new snapshot in ``folder``.

    The state keeps each key's row with the greatest (message_at, batch_id) and
    the number of batches that held the key.  The report tells for each batch how
    many keys it had and how many rows of the snapshot are its own.  Batches
    without ``committed_at`` are left for a later run."""
    spark = rows.sparkSession
    state, report, totals = read_snapshot(spark, folder)
    name = f"snapshot-{uuid.uuid4().hex}"
    path = os.path.join(folder, name)
    fresh = (batches.where(F.col("committed_at").isNotNull()).select("batch_id")
             .join(report, "batch_id", "left_anti"))
    write_table(fresh, os.path.join(path, "folded"))
    fresh = spark.read.schema("batch_id bigint").parquet(os.path.join(path, "folded"))

    held = (rows.join(fresh, "batch_id", "left_semi").dropDuplicates(["batch_id", "key"])
            .withColumn("n_batches", F.lit(1).cast("bigint")))
    folded = latest_per_key(state.unionByName(held), ["key"], ["message_at", "batch_id"],
                            list(VALUE_FIELDS), total="n_batches")
    write_table(folded, os.path.join(path, "state"))

    taken = (spark.read.schema(_STATE).parquet(os.path.join(path, "state"))
             .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_taken")))
    keys = held.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_keys"))
    known = fresh.join(keys, "batch_id", "left").unionByName(report.drop("n_taken"))
    write_table(known.join(taken, "batch_id", "left").na.fill(0), os.path.join(path, "report"))

    partial = (counts.join(fresh, "batch_id", "left_semi")
               .dropDuplicates(["batch_id", "batch_ms", "aircraft_model"])
               .select("batch_ms", "aircraft_model", "n", F.lit(1).cast("bigint").alias("n_batches")))
    write_table(totals.unionByName(partial).groupBy("batch_ms", "aircraft_model").agg(
        F.sum("n").alias("n"), F.sum("n_batches").alias("n_batches")), os.path.join(path, "counts"))

    runs = read_or_empty(spark, os.path.join(folder, "runs"), _RUNS)
    (runs.agg((F.coalesce(F.max("run"), F.lit(0)) + 1).alias("run"), F.lit(name).alias("name"))
     .write.mode("append").parquet(os.path.join(folder, "runs")))
