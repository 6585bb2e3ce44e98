"""Removal of repeated passages against a plain search.  All texts are made up."""

from __future__ import annotations

import os
import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from skyfeed.llm import repeated_passages
from skyfeed.llm.suffix_sorting import common_prefixes, suffix_array


def test_suffix_arrays_equal_sorted_suffixes():
    rng = np.random.default_rng(1)
    for size, letters in [(1, 1), (40, 1), (60, 2), (90, 3), (200, 2), (300, 250), (500, 4)]:
        text = np.append(rng.integers(1, letters + 1, size), 0).astype(np.uint8)
        raw = text.tobytes()
        order = suffix_array(text)
        want = sorted(range(len(raw)), key=lambda k: raw[k:])
        assert order.tolist() == want
        common = common_prefixes(text, order, np.arange(0, len(text), 20), 60)
        for a, b in zip(want, want[1:]):
            n = next(k for k in range(len(raw)) if raw[a + k] != raw[b + k])
            assert common[b] == n or min(common[b], n) >= 40


def test_one_letter_repeated_is_sorted_in_few_passes():
    text = np.append(np.full(300_000, 9), 0).astype(np.uint8)
    began = time.process_time()
    assert (suffix_array(text) == np.arange(300_000, -1, -1)).all()
    assert time.process_time() - began < 5


def plain(rows, length):
    first = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - length + 1 if doc is not None else 0):
            gram = raw[k:k + length]
            first[gram] = min(first.get(gram, doc), doc)
    for doc, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - length + 1 if doc is not None else 0):
            if first[raw[k:k + length]] < doc:
                gone[k:k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield doc, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)


@pytest.mark.parametrize("together", [5000, 3])
def test_removal_equals_a_plain_search(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "ANCHOR_PIECES", together)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 3000)
    rng = random.Random(7)
    prose = ["".join(rng.choices("abcdé ", k=rng.randint(30, 400))) for _ in range(12)]
    rows = [(None, prose[0]), (None, None), (3, ""), (4, None), (5, "x" * 300), (6, "x" * 49),
            (7, "x" * 50 + "y" + "x" * 70), (5, prose[1]), (5, prose[1])]
    for doc in range(10, 90):
        parts = []
        for _ in range(rng.randint(1, 5)):
            text = rng.choice(prose)
            start = rng.randrange(len(text))
            parts.append(text[start:start + rng.choice((20, 49, 50, 51, 90, 400))])
            parts.append("".join(rng.choices("abcdefgh", k=rng.choice((0, 1, 30)))))
        rows.append((doc, "".join(parts)))
    frame = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id bigint, text string, place int")
    found = repeated_passages.remove_repeats(frame.repartition(3))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
    assert sorted(got, key=str) == sorted(plain(rows, 50), key=str)
    assert sum(r[2] for r in got) > 1000
    if together == 3:
        assert repeated_passages.removal_digests(
            repeated_passages.remove_repeats(frame.where("false"))).count() == 0


def test_pieces_of_all_anchors_are_shuffled_once(spark):
    rows = spark.createDataFrame([(k % 3, k % 5, k % 7, k) for k in range(50)],
                                 "anchor bigint, doc bigint, piece bigint, place bigint")
    found = repeated_passages._removable(repeated_passages._shared_anchors(rows))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(anchor") == plan.count("Exchange") == 1


def test_a_phrase_said_again_and_again_gives_few_pieces():
    text = b"0123456789 made up " + b"so so " * 100 + b"it ends here, after all of that and a bit more"
    data = np.frombuffer(text * 2, np.uint8)
    starts, counts, anchors, _ = repeated_passages.pieces(data, np.array([0, len(text), 2 * len(text)]), 50)
    windows = [k for start, n in zip(starts, counts) for k in range(start, start + n)]
    each = len(text) - 49
    assert windows == [*range(each), *range(len(text), len(text) + each)]
    assert counts.max() <= 26 and len(anchors) < 2 * 40


def test_texts_meet_only_the_removed_windows(spark):
    # All that the last step reads lies shuffled on disk together with the texts.
    frame = spark.createDataFrame([(k, "x" * 60 + "y" * k) for k in range(9)], "doc_id bigint, text string")
    found = repeated_passages.remove_repeats(frame)
    assert len({os.path.dirname(path) for path in found.inputFiles()}) == 1
    assert sorted(r.n_removed for r in found.collect())[:2] == [0, 60]


def test_a_shard_needs_little_memory():
    rng = np.random.default_rng(3)
    n = repeated_passages.SHARD_BYTES // 62
    texts = [bytes(t) for t in rng.integers(97, 123, (n, 62), np.uint8)]
    texts[5] = texts[9][10:] + b"0123456789"
    tracemalloc.start()
    found = repeated_passages.earlier_windows(pa.array(texts, pa.binary()), np.arange(n)[::-1], 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Bytes 10 to 61 of text 9 are in text 5, whose document is greater.
    assert np.flatnonzero(found).tolist() == [5] and found[5] == 0b111
    assert peak < 60_000_000
