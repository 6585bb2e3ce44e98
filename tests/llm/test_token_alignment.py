"""Alignment of two tokenizers against the libraries and a plain count.  All texts
are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyfeed.llm import bpe, piece_encoding, tables, token_alignment
from skyfeed.llm.bpe import token_bytes, tokenizer_path
from skyfeed.llm.id_table import IdTable

TEXTS = ["", None, " ", "one", "Grüße an die 🙂 Welt", "a<|endoftext|>b <s> x", "\n\ntwo  spaces ",
         "日本語 テスト ok", "ＦＵＬＬ width ﬁne", "unhappiness is antidisestablishmentarianism, 12345.678",
         "the cat and the dog and the cat", "the cat and the dog and the cat", "é" * 300, "▁ mark",
         "\x00 zero", "wide　space"]


def plain(texts, path_a, path_b):
    a_of, b_of = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a_of.encode_special_tokens = True
    raw_a, rows, counts = token_bytes(path_a), [], Counter()
    for text in texts:
        want = (" " + (text or "")).encode()
        a = a_of.encode(want.decode(), add_special_tokens=False).ids
        b = b_of.encode(text or "")
        bytes_a = [raw_a[i] for i in a]
        bytes_b = [bytes([int(b_of.id_to_piece(i)[3:5], 16)]) if b_of.is_byte(i)
                   else b_of.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != want or b"".join(bytes_b) != want:
            a, b, bytes_a, bytes_b = [], [], [], []
        ends = [set(), set()]
        spans = [[], []]
        for side, parts in enumerate((bytes_a, bytes_b)):
            at = 0
            for part in parts:
                spans[side].append((at, at + len(part)))
                at += len(part)
                ends[side].add(at)
        groups, start = [], 0
        for cut in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(i) for i, (x, _) in zip(ids, sides) if start <= x < cut)
                                   for ids, sides in ((a, spans[0]), (b, spans[1]))))
            start = cut
        links = [(i, j) for i, (x, y) in zip(a, spans[0]) for j, (u, v) in zip(b, spans[1])
                 if x < v and u < y]
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links,
                     hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(n_a, n_b, n_groups, len(links), sum(counts[p] == most[p[1]] for p in links),
             sum(counts[p] for p in links), digest) for n_a, n_b, n_groups, links, digest in rows]


@pytest.mark.parametrize("block", [8_000_000, 60])
def test_alignment_equals_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    assert all(map(os.path.exists, paths))
    frame = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)],
                                  "doc_id bigint, text string, pair int")
    rows = token_alignment.align_documents(frame, *paths).collect()
    want = plain(TEXTS, *paths)
    assert len(rows) == len(TEXTS) and sum(w[3] > 0 for w in want) > 8
    for r in rows:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum,
                r.groups_sha256) == want[r.doc_id], TEXTS[r.doc_id]
    if block == 60:
        assert token_alignment.align_documents(frame.where("false"), *paths).count() == 0


def test_blocks_leave_memory_as_they_are_written(spark, monkeypatch):
    kept = []

    def watched(df, name, **options):
        kept.append(tables.written(df, name, **options))
        return kept[-1]

    monkeypatch.setattr(token_alignment, "written", watched)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 100_000)
    words = " ".join(f"word{k}" for k in range(200_000))
    texts = [(k, words[k * 50_000:][:50_000]) for k in range(32)]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(1)
    monkeypatch.setitem(token_alignment.WRITE_SOON, "parquet.block.size", "100000")
    token_alignment.align_documents(
        frame, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    files = [pq.ParquetFile(path.removeprefix("file:")) for path in kept[0].inputFiles()]
    assert sum(f.metadata.num_rows for f in files) > 10
    assert max(f.metadata.row_group(g).num_rows for f in files for g in range(f.num_row_groups)) < 10


def test_worker_memory_does_not_grow_with_the_texts(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_PARTS", 3_000)
    monkeypatch.setattr(piece_encoding, "MAX_WORDS", 3_000)
    monkeypatch.setattr(bpe.BpeEncoder, "_loaded", {})
    monkeypatch.setattr(piece_encoding.PieceEncoder, "_loaded", {})
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    aligner = token_alignment.Aligner(*paths)
    a_of, b_of = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    for k in range(0, 20_000, 1_000):
        text = " ".join(f"often{i % 50} rare{i}x" for i in range(k, k + 1_000))
        a, b = aligner.sides(pa.array([text]))
        assert a.ids.tolist() == a_of.encode(" " + text, add_special_tokens=False).ids
        assert b.ids.tolist() == b_of.encode(text)
        for encoder in (aligner.encoder_a, aligner.encoder_b):
            assert len(encoder.known.keys) <= 3_000 + 1_100
            assert len(encoder.known.ids) <= 8 * 3_000 + 10_000


def test_full_table_keeps_what_came_again():
    table = IdTable(4)
    for keys in ([1, 2, 3], [2, 4, 5], [6]):
        keys = np.array(keys, np.uint64)
        new = keys[table.missing(keys)]
        table.add(new, np.full(len(new), 2), np.repeat(new, 2) * 10)
    assert table.keys.tolist() == [2, 6]
    ids, sizes = table.find(np.array([2, 6], np.uint64), np.array([1, 0, 1]))
    assert ids.tolist() == [60, 60, 20, 20, 60, 60] and sizes.tolist() == [2, 2, 2]
