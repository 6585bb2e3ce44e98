"""The observed route network: reachability, components and airport ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfeed.operators import graph
from skyfeed.plans.feed import REPORTS_SQL, reports

# Reference SQL (DuckDB): fewest legs between airports by recursive search.
ROUTE_REACHABILITY_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT origin AS src, destination AS dst FROM ({REPORTS_SQL})
  WHERE origin <> '' AND destination <> '' AND origin <> destination),
walk(airport, reachable, hops) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT w.airport, e.dst, w.hops + 1 FROM walk w JOIN e ON w.reachable = e.src
  WHERE w.hops < (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)))
SELECT airport, reachable, min(hops)::INTEGER AS hops FROM walk
WHERE airport <> reachable GROUP BY ALL
"""


def route_edges(r: DataFrame) -> DataFrame:
    """Directed edges origin -> destination of reports with two different,
    non-empty airport codes."""
    return (r.where((F.col("origin") != "") & (F.col("destination") != "")
                    & (F.col("origin") != F.col("destination")))
            .select(F.col("origin").alias("src"), F.col("destination").alias("dst"))
            .distinct())


def route_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports reachable from each airport, with the fewest legs."""
    return graph.shortest_hops(route_edges(reports(spark, tables_dir)))


def route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports grouped by routes in either direction; each group is named by
    its least airport code."""
    labels = graph.min_label_components(route_edges(reports(spark, tables_dir)))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("airport"), F.col("label").alias("component"), "size")


def airport_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of airports over the distinct observed routes."""
    pr = graph.pagerank(route_edges(reports(spark, tables_dir)), damping=damping)
    return pr.select(F.col("node").alias("airport"), "rank", "out_degree", "in_degree")
