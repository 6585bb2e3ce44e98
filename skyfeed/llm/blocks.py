"""Dealing groups of any size to tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfeed.llm.tables import written


def deal(members: DataFrame, weight: Column) -> DataFrame:
    """Deal members (columns cluster, doc and others) to tasks so that every two
    members of a cluster meet.

    ``weight`` is an aggregate that says how many tasks a cluster fills.  Small
    clusters share a task.  A large one is cut into parts, and every two parts
    meet in a task of their own: there only pairs of different parts are new,
    where ``low`` and ``high`` differ.  Adds task, part, low and high."""
    sizes = written(members.groupBy("cluster").agg(weight.alias("weight")), "cluster_sizes")
    small = sizes.where("weight <= 1").agg(F.sum("weight")).first()[0] or 0.0
    return (members.join(sizes, "cluster")
            .withColumn("parts", F.ceil("weight").cast("int"))
            .withColumn("part", F.pmod(F.xxhash64("doc"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            .withColumn("task", F.when(
                F.col("parts") == 1,
                F.struct(F.pmod(F.xxhash64("cluster"), F.lit(int(2 * small) + 1)).alias("key"),
                         F.lit(-1).alias("low"), F.lit(-1).alias("high")))
                .otherwise(F.struct(F.col("cluster").alias("key"), "low", "high")))
            .drop("weight", "parts", "other"))
