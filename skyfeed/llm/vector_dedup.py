"""Near-duplicate vectors by iterative quantisation and Hamming tables.

A rotation learned from a sample turns vectors into binary codes with balanced
bits.  The codes are cut into short substrings, each with a table of its own
(multi-index hashing): vectors that agree in one substring are candidates, and
their original vectors decide in double precision.  A task passes on how many
links each vector has and one vector it is connected to, never all pairs.  More rotations add tables
until pairs at the threshold are found with the wanted probability.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfeed.llm.blocks import deal
from skyfeed.llm.tables import written
from skyfeed.operators.graph import min_label_components

#: Vectors that one task compares with each other.
BLOCK_VECTORS = 4000


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 40) -> np.ndarray:
    """A rotation after which the signs of ``sample`` (unit vectors, centred)
    lose little: codes and rotation are fitted in turn."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    for _ in range(rounds):
        codes = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ codes, full_matrices=False)
        rotation = left @ right
    return rotation


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def partners(units: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector another one at ``cosine`` from it, in a random direction."""
    aside = np.random.default_rng(0).standard_normal(units.shape)
    aside = _unit(aside - (aside * units).sum(1, keepdims=True) * units)
    return cosine * units + math.sqrt(1 - cosine ** 2) * aside


def agreement(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each two centred vectors the probability that a bit of their codes is
    the same.  Centring widens angles where vectors have a direction in common."""
    return 1 - np.arccos(np.clip((_unit(some) * _unit(others)).sum(1), -1, 1)) / math.pi


def table_plan(n: int, bits: int, agree: np.ndarray, recall: float) -> tuple[int, int]:
    """Bits of a substring and the number of tables that find pairs at the
    threshold with probability ``recall``, for ``n`` vectors whose bits agree
    with probabilities ``agree``.  Longer substrings need more tables with
    shorter lists; the cheapest plan is taken.  No bits: all vectors meet."""
    plans = [(16.0 + n, 0, 1)]
    for width in range(1, min(bits, max(6, math.ceil(math.log2(max(n, 2) / 16)))) + 1):
        miss = 1 - agree ** width
        most = 1
        while most * 16 < plans[0][0] and (miss ** most).mean() > 1 - recall:
            most *= 2
        tables = most // 2 + 1 + bisect.bisect_left(
            range(most // 2 + 1, most), True, key=lambda k: (miss ** k).mean() <= 1 - recall)
        plans.append((tables * (16 + n / 2 ** width), width, tables))
    return min(plans)[1:]


def first_connected(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row connected to it."""
    first, unseen = np.arange(len(close)), close.any(1)
    for start in np.flatnonzero(unseen).tolist():
        reached = np.array([start]) if unseen[start] else np.zeros(0, np.int64)
        while len(reached):
            first[reached], unseen[reached] = start, False
            reached = np.flatnonzero(close[reached].any(0) & unseen)
    return first


@dataclass
class Tables:
    """Hamming tables for vectors of one length."""

    centre: np.ndarray
    rotations: list[np.ndarray]
    width: int
    number: int

    @classmethod
    def fit(cls, sample: np.ndarray, n: int, cosine: float, recall: float) -> Tables:
        """Tables for labels with ``n`` vectors at most, learned from ``sample``."""
        units = _unit(sample)
        centre, near = units.mean(0), partners(units, cosine)
        width, number = table_plan(n, units.shape[1], agreement(units - centre, near - centre), recall)
        tables = cls(centre, [], width, number)
        while width:
            rotations = -(-tables.number // (units.shape[1] // width))
            tables.rotations += [learn_rotation(units - centre, seed)
                                 for seed in range(len(tables.rotations), rotations)]
            # Learned rotations are alike to some degree, so the plan can fall short.
            if (tables.keys(units) == tables.keys(near)).any(1).mean() >= recall:
                break
            tables.number += -(-tables.number // 8)
            if tables.number * (16 + n / 2 ** width) > 16 + n:  # comparing all is cheaper
                return cls(centre, [], 0, 1)
        return tables

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The key of each vector in each table."""
        if not self.width:
            return np.zeros((len(vectors), 1), np.int64)
        unit = _unit(vectors) - self.centre
        weights = 1 << np.arange(self.width, dtype=np.int64)
        keys = []
        for rotation in self.rotations:
            bits = unit @ rotation >= 0
            keys += [bits[:, k:k + self.width] @ weights
                     for k in range(0, bits.shape[1] - self.width + 1, self.width)]
        return np.stack(keys[:self.number], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists as rows; shorter ones end with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), lengths.max(initial=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def near_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.99,
                 sample: int = 10_000, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link vectors of equal length and label whose cosine is ``cosine`` or more.

    Returns for each vector: vec_id, n_links, component_id (the least id
    reachable by links) and kept (whether that is its own).  Vectors that are
    null, zero, without a label or with null or non-finite components link with
    nothing.  Each length has rotations of its own, learned from ``sample``
    vectors at most; all vectors are indexed.  Every row has its row in the result: equal
    rows link with each other, and a row without an id is kept.  Rows that repeat an id with
    another vector share one component.  Other columns are not kept."""
    vectors = vectors.select(F.col(id_col).cast("bigint").alias("id"),
                             F.col(vector_col).cast("array<double>").alias("vector"),
                             F.col(label_col).alias("label"))
    usable = (F.col("vector").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: (
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        & F.exists("vector", lambda x: x != 0))
    valid = written(vectors.where(F.coalesce(usable, F.lit(False))), "valid")
    classes = written(valid.groupBy("label", "vector").agg(
        F.min("id").alias("doc"), F.count(F.lit(1)).alias("copies")), "classes")
    sizes = (classes.groupBy(F.size("vector").alias("length"), "label").count()
             .groupBy("length").agg(F.max("count").alias("largest")).collect())
    tables = {}
    for length, largest in sizes:
        taken = (classes.where(F.size("vector") == length).select("vector")
                 .orderBy(F.xxhash64("doc")).limit(sample).collect())
        tables[length] = Tables.fit(np.array([r.vector for r in taken]), largest, cosine, recall)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                keys = tables[length].keys(_matrix(own.column("vector")))
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc"), pa.array(list(keys), pa.list_(pa.int64()))], ["doc", "keys"])

    group = F.xxhash64("label", F.size("vector"))
    codes = classes.select("doc", "vector").mapInArrow(index, "doc bigint, keys array<bigint>")
    codes = written(codes, "codes")
    members = written(codes.join(classes.select("doc", group.alias("group")), "doc")
                      .select("doc", "group", F.posexplode("keys").alias("table", "key"))
                      .select("doc", "table", F.xxhash64("group", "table", "key").alias("cluster")), "index")

    def compare(table: pa.Table) -> pa.Table:
        cluster = table.column("cluster").to_numpy()
        order = np.argsort(cluster, kind="stable")
        table, cluster = table.take(pa.array(order)).combine_chunks(), cluster[order]
        unit = _matrix(table.column("vector").combine_chunks())
        norms = np.linalg.norm(unit, axis=1)
        keys = _matrix(table.column("keys").combine_chunks())
        docs, copies, groups, part, low, high, number = (table.column(c).to_numpy() for c in (
            "doc", "copies", "group", "part", "low", "high", "table"))
        edges = np.flatnonzero(np.concatenate(([True], cluster[1:] != cluster[:-1], [True])))
        links, head = np.zeros(len(docs), np.int64), docs.copy()
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a > 1:
                close = unit[a:b] @ unit[a:b].T / np.outer(norms[a:b], norms[a:b]) >= cosine
                close &= groups[a:b, None] == groups[None, a:b]
                if low[a] != high[a]:
                    close &= part[a:b, None] != part[None, a:b]
                np.fill_diagonal(close, False)
                # A pair counts in the first table where its keys agree.
                for earlier in range(number[a] if close.any() else 0):
                    close &= keys[a:b, None, earlier] != keys[None, a:b, earlier]
                links[a:b] = close @ copies[a:b]
                head[a:b] = docs[a + first_connected(close)]
        found = pa.table({"doc": docs, "links": links, "head": head})
        return found.filter(pa.array(links > 0))

    tasks = deal(members, F.count(F.lit(1)) / BLOCK_VECTORS).join(
        classes.select("doc", "vector", "copies", group.alias("group")), "doc").join(
        codes, "doc")
    found = written(tasks.groupBy("task").applyInArrow(
        compare, "doc bigint, links bigint, head bigint"), "links")
    parts = min_label_components(found.where("doc != head").select(
        F.col("head").alias("src"), F.col("doc").alias("dst")).distinct())
    counts = found.groupBy("doc").agg(F.sum("links").alias("links"))
    heads = (classes.join(counts, "doc", "left")
             .join(parts.withColumnsRenamed({"node": "doc", "label": "component"}), "doc", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "doc").alias("component")))
    linked = valid.join(heads, ["label", "vector"]).select("id", "n", "component")
    alone = vectors.where(~F.coalesce(usable, F.lit(False))).select(
        "id", F.lit(0).alias("n"), F.col("id").alias("component"))
    return linked.unionByName(alone).select(
        F.col("id").alias("vec_id"), F.col("n").cast("bigint").alias("n_links"),
        F.col("component").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))
