"""Iterative graph algorithms as repeated joins and aggregations.

Each iteration is a DataFrame plan.  Intermediate results are cut from their
lineage with ``checkpoint()`` (written to the session's checkpoint folder), so
plans stay small and a lost executor recomputes one iteration, not all.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfeed.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shortest_hops(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """All (src, dst) with dst reachable from src over ``edges(src, dst)``,
    dst != src, with the least number of edges (semi-naive breadth-first
    search: each round extends only the pairs found in the round before)."""
    e = _cut(edges.select("src", "dst").distinct())
    frontier = _cut(e.where(F.col("src") != F.col("dst"))
                     .select(F.col("src").alias("airport"), F.col("dst").alias("reachable"),
                             F.lit(1).alias("hops")))
    found = frontier
    hops = 1
    while max_rounds is None or hops < max_rounds:
        hops += 1
        step = (frontier.join(e, frontier.reachable == e.src)
                .select("airport", F.col("dst").alias("reachable"))
                .where(F.col("airport") != F.col("reachable")).distinct())
        new = _cut(step.join(found, ["airport", "reachable"], "left_anti")
                   .withColumn("hops", F.lit(hops)))
        if new.isEmpty():
            break
        found = _cut(found.unionByName(new))
        frontier = new
    return found.select("airport", "reachable", F.col("hops").cast("int").alias("hops"))


def min_label_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph of ``edges(src, dst)``:
    every node labelled with the least node of its component.

    Each round hooks every label (a node standing for its group) to the least
    label found across any edge leaving its group, then lets every node jump
    to its label's new label.  Groups merge along whole edges of the label
    graph, so long chains collapse in few rounds.  It ends when no label
    changes."""
    und = _cut(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = _cut(und.select(F.col("src").alias("node")).distinct()
                  .withColumn("label", F.col("node")))
    while True:
        by_src = labels.select(F.col("node").alias("src"), F.col("label").alias("ls"))
        by_dst = labels.select(F.col("node").alias("dst"), F.col("label").alias("ld"))
        # Least label across any edge into each group, keyed by the group label.
        hooks = (und.join(by_src, "src").join(by_dst, "dst")
                 .where(F.col("ls") < F.col("ld"))
                 .groupBy(F.col("ld").alias("label")).agg(F.min("ls").alias("hook")))
        # A node's label becomes the least of its own label, its group's hook
        # and its neighbours' labels.
        via_group = labels.join(hooks, "label", "left").select(
            "node", F.least("label", F.coalesce("hook", "label")).alias("label"))
        via_edge = und.join(by_src, "src").select(F.col("dst").alias("node"),
                                                  F.col("ls").alias("label"))
        merged = _cut(via_group.unionByName(via_edge).groupBy("node")
                      .agg(F.min("label").alias("label")))
        # Jump: take the label of the node named by the label.
        roots = _cut(merged.select(F.col("node").alias("label"),
                                   F.col("label").alias("root")))
        jumped = _cut(merged.join(roots, "label", "left").select(
            "node", F.least("label", F.coalesce("root", "label")).alias("label")))
        old = labels.select("node", F.col("label").alias("old_label"))
        changed = jumped.join(old, "node").where(F.col("label") != F.col("old_label"))
        labels = jumped
        if changed.isEmpty():
            return labels


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             check_every: int = 10) -> DataFrame:
    """PageRank over the distinct unweighted edges ``(src, dst)``: the fixed
    point of r(v) = (1 - d) / N + d * (sum over u -> v of r(u) / out(u)
    + sum over nodes u without out-edges of r(u) / N).  Iterates until the
    largest change is below ``tol``.  Columns: node, rank, out_degree,
    in_degree."""
    e = _cut(edges.select("src", "dst").distinct())
    out_deg = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    nodes = (e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node")))
             .distinct())
    zero = F.lit(0).cast("bigint")
    degrees = _cut(nodes.join(out_deg, "node", "left").join(in_deg, "node", "left")
                   .select("node", F.coalesce("out_degree", zero).alias("out_degree"),
                           F.coalesce("in_degree", zero).alias("in_degree")))
    n = degrees.count()
    if n == 0:
        return degrees.withColumn("rank", F.lit(0.0)).select(
            "node", "rank", "out_degree", "in_degree")
    weighted = _cut(e.join(out_deg, e.src == out_deg.node)
                    .select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("w")))
    ranks = _cut(degrees.select("node", "out_degree", F.lit(1.0 / n).alias("rank")))
    for i in count(1):
        # Rank held by nodes without out-edges: one number per round, so the
        # next round's plan refers to this round's ranks only once.
        dangling = F.lit(ranks.where(F.col("out_degree") == 0).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0])
        sent = (weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow")))
        nxt = (ranks.select("node", "out_degree", F.col("rank").alias("old"))
               .join(sent, "node", "left")
               .select("node", "out_degree", "old",
                       (F.lit((1.0 - damping) / n)
                        + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0))
                                            + dangling / F.lit(n))).alias("rank")))
        # Each round refers to the last one twice (its ranks and their
        # inflow), so the lineage is cut every round to keep plans small.
        nxt = _cut(nxt)
        done = (i % check_every == 0 and
                nxt.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0] < tol)
        ranks = nxt.drop("old")
        if done:
            break
    return ranks.join(degrees.select("node", "in_degree"), "node").select(
        "node", "rank", "out_degree", "in_degree")
