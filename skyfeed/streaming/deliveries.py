"""Each record once, however often it is delivered.

The numbers of the records taken in are kept as ranges, which grow together as they
touch.  So nothing is held in Spark's state store, a million records in a row are a few
rows, and a copy is recognised however late it comes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfeed.streaming.levels import read_merged, write_merged

#: Numbers that one task looks through in order; ranges end at its multiples.
BLOCK = 100_000


@dataclass(frozen=True)
class RecordIds:
    """The columns that identify a record: its series, and its number there."""

    series: tuple[str, ...]
    number: str


TOPIC_RECORDS = RecordIds(("topic", "partition"), "offset")
SNAPSHOT_LINES = RecordIds(("poll_id",), "line_no")


def join_ranges(ranges: DataFrame, ids: RecordIds) -> DataFrame:
    """Ranges (series, block, first, last) that touch become one."""
    in_order = Window.partitionBy(*ids.series, "block").orderBy("first")
    return (ranges.withColumn("new", (F.col("first") > F.lag("last").over(in_order) + 1).cast("int"))
            .withColumn("part", F.sum(F.coalesce("new", F.lit(0))).over(in_order))
            .groupBy(*ids.series, "block", "part")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select(*ids.series, "block", "first", "last"))


def _ranges(records: DataFrame, ids: RecordIds) -> DataFrame:
    """A range for each record.  A missing number counts as -1."""
    number = F.coalesce(ids.number, F.lit(-1)).cast("bigint")
    return records.select(*ids.series, F.floor(number / BLOCK).alias("block"),
                          number.alias("first"), number.alias("last"))


def first_deliveries(batch: DataFrame, ids: RecordIds, folder: str, batch_id: int) -> DataFrame:
    """The records of ``batch`` that no earlier micro-batch took in, each once.

    ``folder`` is the table of ranges.  What this batch itself noted there in an
    attempt that broke off does not count."""
    number = F.coalesce(ids.number, F.lit(-1)).cast("bigint")
    records = batch.withColumns({"_block": F.floor(number / BLOCK), "_at": number,
                                 "_until": F.lit(None).cast("bigint")})
    taken = read_merged(batch.sparkSession, folder, _ranges(batch, ids).schema, batch_id - 1)
    touched = records.select(*ids.series, "_block").distinct()
    same = [taken[c].eqNullSafe(touched[c]) for c in ids.series] + [taken["block"] == touched["_block"]]
    ranges = taken.join(touched, same, "left_semi").select(
        *ids.series, F.col("block").alias("_block"), F.col("first").alias("_at"),
        F.col("last").alias("_until"))
    # In order of numbers, a record was taken in if a range before it reaches it.
    in_order = Window.partitionBy(*ids.series, "_block").orderBy("_at", F.col("_until").isNull())
    return (records.unionByName(ranges, allowMissingColumns=True)
            .withColumns({"_before": F.lag("_at").over(in_order),
                          "_reached": F.max("_until").over(in_order)})
            .where("_until IS NULL AND NOT _before <=> _at AND ifnull(_reached < _at, true)")
            .select(*batch.columns))


def note_deliveries(fresh: DataFrame, ids: RecordIds, folder: str, batch_id: int) -> None:
    """Add the numbers of ``fresh`` to the table; a replay replaces its own."""
    write_merged(join_ranges(_ranges(fresh, ids), ids), folder, batch_id,
                 lambda ranges: join_ranges(ranges, ids))
