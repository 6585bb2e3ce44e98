"""Outputs of micro-batches that stay quick to read, and to which Spark's commits apply.

A table that is merged over all micro-batches (a state, counts, ranges) would need ever
more files to read.  So every second batch takes over the rows of the batch before it,
every fourth those of the two before, and so on: what the first n batches wrote stands in
as many folders as n has ones in binary, and each row is rewritten once per doubling.

A reader looks at batches only that Spark's checkpoint lists as finished.  All outputs of
a batch thus appear together, and a batch broken off midway is not seen at all.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfeed.sources.sinks import batch_path, read_batches, read_or_empty, write_batch


def taken_over(batch_id: int) -> list[int]:
    """Earlier batches whose folders that of ``batch_id`` replaces."""
    found, step = [], 1
    while (batch_id + 1) % (2 * step) == 0:
        found.append(batch_id - step)
        step *= 2
    return found


def standing(last: int) -> list[int]:
    """Batches whose folders hold all rows of the batches up to ``last``."""
    found, n = [], last + 1
    while n > 0:
        found.append(n - 1)
        n &= n - 1
    return found


def last_commit(spark: SparkSession, out_dir: str) -> int:
    """The last micro-batch that Spark finished, -1 before the first."""
    commits = read_or_empty(spark, os.path.join(out_dir, "_checkpoint", "commits"),
                            "value string", form="text")
    names = {path.rsplit("/", 1)[-1] for path in commits.inputFiles()}
    return max((int(name) for name in names if name.isdigit()), default=-1)


def write_merged(df: DataFrame, folder: str, batch_id: int,
                 merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write a batch's rows merged with those of the folders it takes over.
    ``merge`` gives the same result whether rows are merged at once or in steps."""
    older = [batch_path(folder, k) for k in taken_over(batch_id)]
    if older:
        rows = df.sparkSession.read.schema(df.schema).parquet(*older)
        df = merge(df.unionByName(rows))
    write_batch(df, folder, batch_id)


def read_merged(spark: SparkSession, folder: str, schema: T.StructType, last: int) -> DataFrame:
    """The rows of all batches up to ``last``, still to be merged over few folders."""
    if last < 0:
        # Known to be empty, so that the optimizer drops what is joined with it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*(batch_path(folder, k) for k in standing(last)))


def read_committed(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Rows of all finished batches of a table that is not merged, with their batch_id."""
    return read_batches(spark, os.path.join(out_dir, name), schema).where(
        F.col("batch_id") <= F.lit(last_commit(spark, out_dir)))
