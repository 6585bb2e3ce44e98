"""Graph, sequence and learning operators against brute force and held-out
data, on small inputs built here (with odd shapes: cycles, self-loops,
isolated pairs, long chains, one hot key)."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfeed.operators import graph
from skyfeed.operators.sequence import ordered_steps
from tests.oracle import assert_rows

EDGES = ([("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("D", "D"), ("E", "F"),
          ("G", "H"), ("H", "G"), ("X1", "X2")]
         + [(f"L{i:02d}", f"L{i + 1:02d}") for i in range(30)] + [("L30", "A")])


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "src string, dst string")


def _bfs(edges):
    adj = defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    out = []
    for start in list(adj):
        dist, q = {start: 0}, deque([start])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        # Reaching the start again through a cycle does not count.
        out += [(start, v, h) for v, h in dist.items() if v != start]
    return out


def test_shortest_hops(spark, edges):
    got = graph.shortest_hops(edges.where(F.col("src") != F.col("dst")))
    assert_rows([tuple(r) for r in got.collect()], _bfs([e for e in EDGES if e[0] != e[1]]))


def test_components(spark, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in EDGES:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in {x for e in EDGES for x in e}:
        members[find(n)].append(n)
    want = [(n, min(ms), ) for ms in members.values() for n in ms]
    got = graph.min_label_components(edges).collect()
    assert_rows([(r.node, r.label) for r in got], want)


def test_pagerank(spark, edges):
    clean = sorted({e for e in EDGES if e[0] != e[1]})
    nodes = sorted({x for e in clean for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for s, d in clean:
        out[s].append(d)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[idx[u]] for u in nodes if not out[u])
        new += 0.85 * dangling / n
        for u in nodes:
            for v in out[u]:
                new[idx[v]] += 0.85 * r[idx[u]] / len(out[u])
        r = new
    got = {row.node: row for row in
           graph.pagerank(spark.createDataFrame(clean, "src string, dst string")).collect()}
    assert abs(sum(x.rank for x in got.values()) - 1.0) < 1e-9
    for u in nodes:
        assert abs(got[u].rank - r[idx[u]]) < 1e-9
        assert got[u].out_degree == len(out[u])


def test_ordered_steps_bucketed_equals_single_window(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(40)}"
        rows.append((key, rng.randrange(0, 10_000_000), i, rng.randrange(5)))
    df = spark.createDataFrame(rows, "key string, t long, id long, v long")
    plain = ordered_steps(df, ["key"], ["t", "id"], ["t", "v"], running=["v"])
    split = ordered_steps(df, ["key"], ["t", "id"], ["t", "v"], running=["v"],
                          bucket=F.floor(F.col("t") / 100_000))
    cols = ["key", "id", "seq", "prev_t", "prev_v", "cum_v"]
    assert_rows([tuple(r) for r in split.select(*cols).collect()],
                [tuple(r) for r in plain.select(*cols).collect()])
