"""Generic aggregation patterns used across the jobs.

All of them aggregate with map-side partial results before the shuffle, so a
key holding a large share of the rows (a test transponder, a popular model)
costs one partial row per input partition rather than a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], count_as: str | None = None,
                   total: str | None = None) -> DataFrame:
    """One row per key, taken whole from the row with the greatest ``order``
    tuple, so fields of different rows never mix (last write wins).

    The winner is the maximum of one struct whose leading fields are the
    ordering columns.  ``count_as`` adds the number of rows of the key, and
    ``total`` the sum of that column over them."""
    winner = F.max(F.struct(*[F.col(c) for c in (*order, *values)])).alias("_winner")
    aggs = [winner]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    if total:
        aggs.append(F.sum(total).alias(total))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    out += [F.col(f"_winner.{c}").alias(c) for c in (*values, *order)]
    out += [F.col(c) for c in (count_as, total) if c]
    return grouped.select(*out)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  k: int, rank_as: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked from 1.

    ``row_number() <= k`` plans as a window group limit, which keeps only the
    top rows of each group before and after the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return (df.withColumn(rank_as, F.row_number().over(w))
              .where(F.col(rank_as) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          rank_as: str = "rank") -> DataFrame:
    """The global first ``k`` rows in ``order``, ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    which only ever sees ``k`` rows per input partition."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_as, F.row_number().over(Window.orderBy(*order)))
