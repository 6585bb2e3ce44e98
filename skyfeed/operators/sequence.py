"""Ordered per-key sequences that stay parallel when one key is huge.

A plain window ``partitionBy(key).orderBy(t)`` sends every row of a key to one
task.  Here rows are windowed per (key, bucket) instead, where the bucket is a
coarse slice of the ordering (an hour of time, a block of offsets).  A small
per-bucket summary table then supplies, for the first row of each bucket, the
last row of the nearest earlier bucket, and the number of rows before the
bucket, so that step numbers and predecessors are the same as with a single
window per key.  The summary holds one row per (key, bucket), so its size
follows the time span, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_steps(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], bucket: Column | None = None,
                  seq_as: str = "seq", prev_prefix: str = "prev_",
                  running: Sequence[str] = (), running_prefix: str = "cum_") -> DataFrame:
    """Add ``seq_as`` (1, 2, ... per key in ``order``), ``prev_<c>`` for each
    ``c`` in ``carry`` (its value on the previous row of the key, or null) and
    ``cum_<c>`` for each ``c`` in ``running`` (sum of ``c`` over the key's rows
    up to and including this one).

    ``order`` must be unique within a key.  ``bucket`` must be monotone in
    ``order`` (for example the hour of a time column); without it a single
    window per key is used."""
    prev_cols = {c: f"{prev_prefix}{c}" for c in carry}
    cum_cols = {c: f"{running_prefix}{c}" for c in running}
    upto = (Window.unboundedPreceding, Window.currentRow)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        out = df.withColumn(seq_as, F.row_number().over(w).cast("bigint"))
        for c, p in prev_cols.items():
            out = out.withColumn(p, F.lag(c).over(w))
        for c, p in cum_cols.items():
            out = out.withColumn(p, F.sum(c).over(w.rowsBetween(*upto)))
        return out

    b = "_bucket"
    with_bucket = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    local = with_bucket.withColumn("_rn", F.row_number().over(w))
    for c, p in prev_cols.items():
        local = local.withColumn(p, F.lag(c).over(w))
    for c, p in cum_cols.items():
        local = local.withColumn(p, F.sum(c).over(w.rowsBetween(*upto)))

    summary = with_bucket.groupBy(*keys, b).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.max(F.struct(*[F.col(c) for c in dict.fromkeys((*order, *carry))])).alias("_last"),
        *[F.sum(c).alias(f"_sum_{i}") for i, c in enumerate(cum_cols)])
    wb = Window.partitionBy(*keys).orderBy(b)
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, b,
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
        F.lag("_last").over(wb).alias("_prev_last"),
        *[F.coalesce(F.sum(f"_sum_{i}").over(earlier), F.lit(0)).alias(f"_pre_{i}")
          for i in range(len(cum_cols))])

    joined = local.join(summary, on=[*keys, b], how="inner")
    out = joined.withColumn(seq_as, (F.col("_before") + F.col("_rn")).cast("bigint"))
    for c, p in prev_cols.items():
        out = out.withColumn(p, F.when(F.col("_rn") == 1, F.col(f"_prev_last.{c}"))
                                  .otherwise(F.col(p)))
    for i, (c, p) in enumerate(cum_cols.items()):
        out = out.withColumn(p, F.col(f"_pre_{i}") + F.col(p))
    pre = [f"_pre_{i}" for i in range(len(cum_cols))]
    return out.drop(b, "_rn", "_before", "_prev_last", *pre)
