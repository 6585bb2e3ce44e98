"""Periodic runs against a plain search.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from skyfeed.llm import periodic_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        s = 0
        while s + q < len(words):
            e = s
            while e + q < len(words) and words[e] == words[e + q]:
                e += 1
            if e - s + q >= max(12, 2 * q):
                found.setdefault((s, e + q), q)
            s = e + 1
    return sorted((s, q, e - s) for (s, e), q in found.items())


def made_up_texts():
    rng = random.Random(2)
    for _ in range(150):
        words = []
        while len(words) < rng.choice((5, 40, 150)):
            part = [rng.choice("abcdefghijklmnopqrstuvwxyz"[:rng.choice((2, 3, 26))])
                    for _ in range(rng.randint(1, 30))]
            words += (part * 4)[:rng.randint(1, 4 * len(part))]
        yield " ".join(words)
    yield from ["", None, " \n", "one", "x " * 5000, "\t".join(map(str, range(50))) + "\r\n"]


def test_runs_equal_a_plain_search(spark):
    texts = list(made_up_texts())
    frame = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)],
                                  "doc_id bigint, text string, runs string")
    found = periodic_runs.find_runs(frame)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 5000 else [(0, 1, 5000)]
        assert [(r.start, r.period, r.length) for r in rows[k].runs] == runs
        dropped = {i for s, q, n in runs for i in range(s + q, s + n)}
        assert rows[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    digests = {r.doc_id: r for r in periodic_runs.run_digests(found).collect()}
    assert (digests[154].length, digests[154].period, digests[154].exponent_milli) == (5000, 1, 5000000)
    assert digests[150].n_runs == 0 and digests[150].start is None and digests[150].runs_sha256
    assert periodic_runs.find_runs(frame.where("false")).count() == 0


def test_a_long_periodic_text_is_quick():
    words = np.tile(np.arange(700), 300)
    assert periodic_runs.lag_scan(words).tolist() == [[0, 210000, 700]]
