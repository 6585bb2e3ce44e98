"""Groups of near vectors against a comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from skyfeed.llm import vector_dedup


def test_first_connected_follows_chains():
    close = np.zeros((5, 5), bool)
    for a, b in [(1, 4), (4, 2)]:
        close[a, b] = close[b, a] = True
    assert vector_dedup.first_connected(close).tolist() == [0, 1, 1, 3, 1]


@pytest.mark.parametrize("block", [4000, 40])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    """Also where a group is cut into parts that meet in tasks of their own."""
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 32))
    # One large group, small ones, and vectors of their own; some are exact copies.
    vectors = np.concatenate([
        centres[[0] * 120 + [1] * 9 + [2] * 5] + 0.12 * rng.standard_normal((134, 32)),
        rng.standard_normal((60, 32))])
    vectors[190:] = vectors[0]
    labels = np.where(np.arange(len(vectors)) % 7 == 3, "b", "a")
    rows = [(i, v.tolist(), str(x)) for i, (v, x) in enumerate(zip(vectors, labels))]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None])
    np.fill_diagonal(close, False)
    first = vector_dedup.first_connected(close)
    want = [(i, int(close[i].sum()), int(first[i]), bool(first[i] == i)) for i in range(len(rows))]
    got = vector_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label string"),
        recall=0.999999)
    assert sorted(map(tuple, got.collect())) == want
    assert close.sum() > 5000


@pytest.mark.parametrize("common", [0.0, 0.5, 0.7, 0.9])
@pytest.mark.parametrize("n", [2000, 200_000])
def test_tables_find_near_pairs_with_a_common_direction(n, common):
    rng = np.random.default_rng(8)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    direction = np.eye(64)[0] * np.sqrt(common)
    vectors = unit(direction + np.sqrt(1 - common) * unit(rng.standard_normal((3000, 64))))
    aside = rng.standard_normal(vectors.shape)
    aside = unit(aside - (aside * vectors).sum(1, keepdims=True) * vectors)
    near = 0.935 * vectors + np.sqrt(1 - 0.935 ** 2) * aside
    tables = vector_dedup.Tables.fit(vectors, n, 0.93, 0.99)
    assert (tables.keys(vectors) == tables.keys(near)).any(1).mean() >= 0.985


def test_vectors_of_each_length_are_compared(spark):
    rng = np.random.default_rng(2)
    long, short = rng.standard_normal((300, 24)), rng.standard_normal((200, 8))
    vectors = [*long, *short, *(short[:50] * 2), short[0], np.append(short[1], np.zeros(16))]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in vector_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label string"),
        recall=0.999999).collect()}
    assert len(got) == len(rows)
    assert not any(got[i].kept for i in range(500, 551))
    assert got[551].n_links == 0


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [1.0, 0.1], "a"), (3, None, "a"),
            (3, None, "a"), (None, [0.0, 1.0], "a"), (None, None, None)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label string")
    found = vector_dedup.near_vectors(frame)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (3, 0, 3, True),
        (None, 0, None, True), (None, 0, None, True)], key=str)
    assert vector_dedup.near_vectors(frame.where("false")).count() == 0
