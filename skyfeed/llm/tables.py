"""Intermediate tables of corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfeed.session import new_run_dir
from skyfeed.sources.tables import table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A corpus table of ``tables_dir`` with the columns it has."""
    return spark.read.parquet(table_path(tables_dir, name))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a setting of the session for the jobs that run meanwhile."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as a table of its own and read it back.

    Later steps start from the files, so a lost executor costs its own tasks
    only and nothing is computed twice.  The shuffle files of the steps before
    are removed as soon as the table stands."""
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'llm')}/{name}"
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame, name: str) -> DataFrame:
    """Add ``row_key``, a whole number that names each row for good.

    In a table that Spark wrote it is made of the number in a file's name and the
    row's place in the file.  Other rows are written as such a table first."""
    parts = [re.search(r"/part-(\d+)-[^/]*$", path) for path in docs.inputFiles()]
    if not parts or None in parts or len({p[1] for p in parts}) < len(parts):
        docs = written(docs, name)
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)-", 1).cast("bigint")
    return docs.withColumn("row_key", F.shiftleft(part, 40) + F.col("_metadata.row_index"))
