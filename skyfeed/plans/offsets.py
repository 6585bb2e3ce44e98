"""Consumer-group positions, lag, resumption and offset anomalies."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfeed.operators import messages as msg
from skyfeed.operators.aggregate import latest_per_key
from skyfeed.operators.sequence import ordered_steps
from skyfeed.session import new_run_dir
from skyfeed.sources.sinks import read_or_empty, write_table
from skyfeed.sources.tables import read_table

# Offsets are grouped into blocks of this many for the per-partition scans, so
# one busy partition is worked on by many tasks.
OFFSET_BLOCK = 1_000_000
TP = ["topic", "partition"]
_COMMIT = ["group_id", *TP, "committed_offset", "committed_at"]
_COMMIT_SCHEMA = ("group_id string, topic string, partition int, committed_offset bigint, "
                  "committed_at timestamp")


def positions(offsets: DataFrame) -> DataFrame:
    """A group's position per (topic, partition): the offset of its latest
    commit (ties: greatest offset), even when that moved backwards."""
    return latest_per_key(offsets, ["group_id", *TP], ["committed_at", "committed_offset"], [])


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges between consecutive offsets of each partition."""
    offs = read_table(spark, tables_dir, "topic_records").select(*TP, "offset").distinct()
    steps = ordered_steps(offs, TP, ["offset"], ["offset"],
                          bucket=F.floor(F.col("offset") / OFFSET_BLOCK))
    gaps = steps.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(*TP, (F.col("prev_offset") + 1).alias("first_missing"),
                       (F.col("offset") - 1).alias("last_missing"),
                       (F.col("offset") - F.col("prev_offset") - 1).alias("n_missing"))


def _distinct_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (read_table(spark, tables_dir, "topic_records").select(*TP, "offset").distinct()
            .withColumn("block", F.floor(F.col("offset") / OFFSET_BLOCK)))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed (group, topic, partition): end offset, lag and the number
    of distinct records at or after the committed offset.

    Records behind are counted per offset block: whole later blocks from a
    small per-block count table, the position's own block from its rows."""
    pos = positions(read_table(spark, tables_dir, "consumer_offsets"))
    pos = pos.withColumn("pblock", F.floor(F.col("committed_offset") / OFFSET_BLOCK))
    offs = _distinct_offsets(spark, tables_dir)
    blocks = offs.groupBy(*TP, "block").agg(F.count(F.lit(1)).alias("cnt"),
                                            F.max("offset").alias("bmax"))
    ends = blocks.groupBy(*TP).agg((F.max("bmax") + 1).alias("end_offset"))
    later = (pos.join(blocks, TP).where(F.col("block") > F.col("pblock"))
             .groupBy("group_id", *TP).agg(F.sum("cnt").alias("later")))
    # Equi-join on the position's own block: only that block's offsets pair up.
    same = (pos.withColumnRenamed("pblock", "block").join(offs, [*TP, "block"])
            .where(F.col("offset") >= F.col("committed_offset"))
            .groupBy("group_id", *TP).agg(F.count(F.lit(1)).alias("same")))
    keys = ["group_id", *TP]
    j = (pos.join(ends, TP, "left").join(later, keys, "left").join(same, keys, "left"))
    return j.select(
        *keys, "committed_offset", "committed_at", "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        (F.coalesce("later", F.lit(0)) + F.coalesce("same", F.lit(0))).cast("bigint")
        .alias("records_behind"))


def consumer_resume_from_offsets(spark: SparkSession, tables_dir: str,
                                 group_id: str = "state-writer",
                                 out_dir: str | None = None) -> DataFrame:
    """The records a group has not consumed yet: from each partition's
    committed position, or from the start for partitions never committed, in
    the topics the group follows.

    The records are written first and the new positions then committed below
    ``out_dir``; a later run with the same folder goes on from there.  A run that
    fails in between commits nothing, so its records are read again."""
    out = out_dir or new_run_dir(spark, "consumer_resume_from_offsets")
    commits = (read_table(spark, tables_dir, "consumer_offsets").select(*_COMMIT)
               .unionByName(read_or_empty(spark, os.path.join(out, "commits"), _COMMIT_SCHEMA))
               .where(F.col("group_id") == group_id))
    pos = positions(commits).select(*TP, "committed_offset", "committed_at")
    followed = commits.select("topic").distinct()
    unread = (read_table(spark, tables_dir, "topic_records").join(followed, "topic", "left_semi")
              .join(pos, TP, "left").where(F.col("committed_offset").isNull()
                                           | (F.col("offset") >= F.col("committed_offset"))))
    path = os.path.join(out, "records", uuid.uuid4().hex)
    texts = msg.as_text(msg.distinct_records(unread)).select(*TP, "offset", "key", "value", "timestamp")
    write_table(texts, path)
    written = spark.read.schema(texts.schema).parquet(path)
    # Never older than the commit it replaces, whatever the clocks say.
    now = F.greatest(F.current_timestamp(), F.col("committed_at"))
    (written.groupBy(*TP).agg((F.max("offset") + 1).alias("next_offset")).join(pos, TP, "left")
     .select(F.lit(group_id).alias("group_id"), *TP, F.col("next_offset").alias("committed_offset"),
             now.alias("committed_at"))
     .write.mode("append").parquet(os.path.join(out, "commits")))
    return written


def offset_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    commits = (read_table(spark, tables_dir, "consumer_offsets")
               .select("group_id", *TP, "committed_at", "committed_offset").distinct())
    steps = ordered_steps(commits, ["group_id", *TP], ["committed_at", "committed_offset"],
                          ["committed_offset"],
                          bucket=F.date_trunc("day", F.col("committed_at")))
    back = steps.where(F.col("committed_offset") < F.col("prev_committed_offset"))
    return back.select("group_id", *TP, "committed_at", "committed_offset",
                       F.col("prev_committed_offset").alias("previous_offset"),
                       (F.col("prev_committed_offset") - F.col("committed_offset"))
                       .alias("rewind"))


# Reference SQL (DuckDB) over views named like the tables.
OFFSET_GAPS_SQL = """
SELECT topic, partition, prev + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - prev - 1 AS n_missing
FROM (SELECT topic, partition, "offset",
             lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, partition, "offset" FROM topic_records))
WHERE "offset" - prev > 1
"""

OFFSET_RESETS_SQL = """
SELECT group_id, topic, partition, committed_at, committed_offset,
       prev AS previous_offset, prev - committed_offset AS rewind
FROM (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                            ORDER BY committed_at, committed_offset) AS prev
      FROM (SELECT DISTINCT group_id, topic, partition, committed_at, committed_offset
            FROM consumer_offsets))
WHERE committed_offset < prev
"""

CONSUMER_LAG_SQL = """
WITH pos AS (
  SELECT group_id, topic, partition,
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
         max(committed_at) AS committed_at
  FROM consumer_offsets GROUP BY ALL),
offs AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records)
SELECT p.group_id, p.topic, p.partition, p.committed_offset, p.committed_at,
       (SELECT max("offset") + 1 FROM offs o WHERE o.topic = p.topic AND o.partition = p.partition)
         AS end_offset,
       (SELECT max("offset") + 1 FROM offs o WHERE o.topic = p.topic AND o.partition = p.partition)
         - p.committed_offset AS lag,
       (SELECT count(*) FROM offs o WHERE o.topic = p.topic AND o.partition = p.partition
          AND o."offset" >= p.committed_offset) AS records_behind
FROM pos p
"""
