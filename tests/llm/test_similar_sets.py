"""Near-duplicate texts against a comparison of all sets.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from skyfeed.llm import jaccard_join


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghijkl", k=7)) for _ in range(n)]


def brute_force(rows, words, percent):
    """(shingles, component, links) of every id; rows with one id are one document."""
    sets = []
    for doc, text in rows:
        found = (text or "").lower().split()
        sets.append((doc, {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))}
                     if found else set()))
    root = {doc: doc for doc, _ in sets}
    links = [0] * len(sets)
    pairs = []
    for i, (doc, a) in enumerate(sets):
        for j, (other, b) in enumerate(sets):
            if i != j and a and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                pairs.append((doc, other))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = least
    return [(doc, len(a), root[doc], n) for (doc, a), n in zip(sets, links)]


def joined(frame, words, percent):
    return sorted((r.doc_id, r.n_shingles, r.component_id, r.n_links)
                  for r in jaccard_join.jaccard_components(frame, words, percent).collect())


def holders_of(key: int, grams: list[str], rng: random.Random, n: int) -> list[str]:
    """Texts of 65 words that share one fragment, and little else, with a set."""
    texts = []
    while len(texts) < n:
        tries = []
        for _ in range(2000):
            parts = [*grams, *made_up_words(rng, 65 - 4 * len(grams))]
            rng.shuffle(parts)
            tries.append(" ".join(parts))
        owner, keys, needs = jaccard_join.fragment_keys(
            *jaccard_join.ngram_sets(pa.array(tries), 4), 85)
        texts += [tries[k] for k in np.unique(owner[(keys == key) & (needs > 2)])]
    return texts[:n]


@pytest.mark.parametrize("files", [1, 2])
def test_a_link_whose_fragments_are_all_hot(spark, files):
    """Each fragment that two near copies share is shared by forty other texts,
    half of them in the file of either copy."""
    rng, needs = random.Random(8), np.zeros(1)
    while needs.min() < 3:  # one hot fragment is not enough to tie such sets
        words = made_up_words(rng, 65)
        near = [" ".join(words), " ".join(words[:-1] + ["other"])]
        owner, keys, needs = jaccard_join.fragment_keys(
            *jaccard_join.ngram_sets(pa.array(near), 4), 85)
    both = set(keys[owner == 0]) & set(keys[owner == 1])
    grams = [" ".join(words[k:k + 4]) for k in range(62)]
    alone = {}  # the keys of texts without one of the n-grams tell which fragment held it
    for gram in range(62):
        bare = jaccard_join.ngram_sets(pa.array(near[:1]), 4)[0]
        one = jaccard_join.ngram_sets(pa.array([grams[gram]]), 4)[0]
        left = bare[bare != one[0]]
        kept = set(jaccard_join.fragment_keys(left, np.array([0, len(left)]), 85)[1])
        for key in both - kept:
            alone.setdefault(key, []).append(grams[gram])
    halves = [[(0, near[0])], [(1, near[1])]]
    for key, held in alone.items():
        for n, text in enumerate(holders_of(key, held, rng, 40)):
            halves[n % 2].append((len(halves[0]) * 2 + n % 2 + 2, text))
    rows = spark.sparkContext.parallelize(halves[0] + halves[1], files)
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert len(halves[0]) == len(halves[1]) and frame.rdd.getNumPartitions() == files
    got = {r[0]: r[2:] for r in joined(frame, 4, 85)}
    assert len(alone) > 5 and got[0] == got[1] == (0, 1)
    assert all(found == (doc, 0) for doc, found in got.items() if doc > 1)


def test_hot_fragments_and_split_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", 20)
    rng = random.Random(3)
    rows = []
    for size in (40, 90, 260):
        base = made_up_words(rng, size)
        for _ in range(45):
            words = list(base)
            for _ in range(rng.choice((0, 1, 1, 2))):
                words[rng.randrange(size)] = rng.choice("xyz") * 3
            rows.append((len(rows), " ".join(words)))
    passage = made_up_words(rng, 30)
    rows += [(len(rows) + k, " ".join(passage + made_up_words(rng, rng.choice((3, 6, 40)))))
             for k in range(40)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert joined(frame, 4, 85) == sorted(brute_force(rows, 4, 85))


def test_repeated_and_missing_ids(spark):
    rng = random.Random(4)
    a, b = (" ".join(made_up_words(rng, 60)) for _ in range(2))
    rows = [(5, a), (5, a), (5, b), (9, a + " end"), (3, b + " end"), (4, " "), (4, None)]
    frame = spark.createDataFrame([*rows, (None, a), (None, None)], "doc_id bigint, text string")
    found = jaccard_join.jaccard_components(frame).collect()
    assert len(found) == 9
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id is not None) == [
        (3, 3), (4, 4), (4, 4), (5, 3), (5, 3), (5, 3), (9, 3)]
    assert {(r.component_id, r.n_links) for r in found if r.doc_id is None} == {(None, 0)}
