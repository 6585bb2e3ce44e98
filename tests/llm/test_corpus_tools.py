"""Corpus tools against plain Python, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyfeed.llm import (
    html_text, jaccard_join, license_scan, packing, quality_ranking, quality_rules,
    token_counts, token_store, vector_dedup)
from skyfeed.llm.bpe import BpeEncoder, tokenizer_path
from skyfeed.llm.html_nodes import decode, features, parse
from skyfeed.llm.piece_encoding import PieceEncoder, decode_documents, encode_documents, encoding_digests

ODD_TEXTS = ["", None, " ", "one", "two words", "\n\n\t", "a \n b", "it's 1.5 € 🙂", "x" * 3000,
             "same text here for all", "same text here for all", "trailing  ", "日本語 テスト"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    base = [prose(rng, n) for n in (30, 80, 300, 2500)]
    texts = list(ODD_TEXTS)
    for text in base:
        words = text.split()
        for _ in range(6):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    # A column named like one of the results must not get in the way.
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, score string").cache()


def empty(docs):
    return docs.where("false")


def test_bpe_ids_are_those_of_the_library():
    encoder = BpeEncoder.of(tokenizer_path("byte_bpe_50k.json"))
    texts = [*ODD_TEXTS, "a<|endoftext|>b"]
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    for k, text in enumerate(texts):
        want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[bounds[k]:bounds[k + 1]].tolist() == want


def test_piece_ids_are_those_of_the_library_and_decode(spark, docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    library, texts = SentencePieceProcessor(model_file=path), [r.text for r in docs.collect()]
    ids, bounds = PieceEncoder.of(path).encode(pa.array(texts, pa.string()))
    for k, text in enumerate(texts):
        assert ids[bounds[k]:bounds[k + 1]].tolist() == library.encode(text or "")
    back = decode_documents(encode_documents(docs, path), path).collect()
    assert {r.doc_id: r.text for r in back} == {k: t or "" for k, t in enumerate(texts)}


def test_a_long_text_without_spaces_has_the_ids_of_the_library():
    from sentencepiece import SentencePieceProcessor

    path, rng = tokenizer_path("piece_bpe_32k.model"), random.Random(1)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(100_000)),
             "".join(rng.choices("abcdeéж漢#. ", k=3000)).replace(" ", "")]
    ids, bounds = PieceEncoder.of(path).encode(pa.array(texts))
    library = SentencePieceProcessor(model_file=path)
    for k, text in enumerate(texts):
        assert ids[bounds[k]:bounds[k + 1]].tolist() == library.encode(text)


def test_encoding_digests_through_spark(spark, docs):
    path = tokenizer_path("piece_bpe_32k.model")
    found = encoding_digests(docs, path)
    assert found.where("round_trip").count() == docs.count()
    assert encoding_digests(empty(docs), path).count() == 0


def test_trie_counts_equal_a_plain_forward_pass():
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b" ab", b"abc", b"bc", b" a", b"cab"]
    counter = token_counts.UnigramCounter(tokens)
    score = dict(zip(tokens, token_counts.zipf_scores(len(tokens))))

    def plain(word: bytes) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(best[end - k][0] + score[word[end - k:end]], -k, best[end - k][1] + 1)
                    for k in range(1, min(4, end) + 1) if word[end - k:end] in score]
            top = max(ways)
            best.append((top[0], top[2]))
        return best[-1][1]

    texts = ["abcab", " abcabab", "", None, "bcbcab", "ab"]
    assert counter.count(pa.array(texts)).tolist() == [plain((t or "").encode()) for t in texts]


def test_jaccard_components_equal_brute_force(docs):
    sets = {}
    for r in docs.collect():
        words = (r.text or "").replace(" ", " ").lower().split(" ")
        words = [w for part in words for w in part.replace("\t", "\n").split("\n") if w]
        sets[r.doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if i != j and a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = min(root[i], root[j])
    for i, a in sets.items():
        links[i] = sum(i != j and bool(a) and 100 * len(a & b) >= 80 * len(a | b)
                       for j, b in sets.items())
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
           for r in jaccard_join.jaccard_components(docs).collect()}
    assert got == {i: (len(a), root[i], links[i]) for i, a in sets.items()}
    assert jaccard_join.jaccard_components(empty(docs)).count() == 0


def test_token_store_round_trip(spark, docs, scratch):
    path = os.path.join(scratch, "store")
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    token_store.write_token_store(docs, path, tokenizer, 2)
    library = Tokenizer.from_file(tokenizer)
    want, start = {}, 0
    for r in docs.orderBy("doc_id").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [2]
        want[r.doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    rows = token_store.read_digests(spark, path).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows} == want
    few = {r.doc_id: len(r.ids) for r in token_store.read_documents(spark, path, [0, 7]).collect()}
    assert few == {0: 1, 7: want[7][1]}


def test_packing_is_gapless_and_tight(docs):
    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), 512).collect()
    held, total = {}, sum(r.length for r in rows)
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in held.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert len(held) <= -(-total // 512) + 2
    assert packing.pack_documents(empty(docs), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + rng.standard_normal(16) * 0.12).tolist(), i % 2) for i in range(160)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, rows[0][1], None),
             (204, [float("nan")] * 16, 0)]
    got = {r.vec_id: r.n_links for r in vector_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    want = dict.fromkeys(got, 0)
    usable = [r for r in rows if r[1] and r[2] is not None and np.isfinite(r[1]).all() and any(r[1])]
    for i, a, x in usable:
        for j, b, y in usable:
            cosine = np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
            want[i] += i != j and x == y and cosine >= 0.93
    assert sum(got.values()) >= 0.9 * sum(want.values()) > 0
    assert all(got[i] <= n for i, n in want.items())


def test_articles_of_unseen_layouts():
    trees, right, total = html_text.article_trees(), 0, 0
    for source, kept in html_text.composed_pages(150, 12345):
        page = parse(source)
        found = decode(page, trees.log_odds(features(page)))
        right, total = right + int((found == kept).sum()), total + len(kept)
    assert right >= 0.95 * total
    page = ('<body><nav><a href="/">Home</a></nav><article><h1>A title</h1><p>Fish &amp; chips,'
            ' all day long.<p>More.</article><div class="comments"><p>First!</p></div></body>')
    assert html_text.main_text(page, trees) == "A title Fish & chips, all day long. More."
    assert html_text.main_text("", trees) == ""


def test_text_after_a_self_closed_icon_stays():
    page = parse('<p>One <svg class="icon"/> two <svg><text>no</text></svg> three.</p><p>Four.</p>')
    assert page.text(np.ones(len(page.nodes), bool)) == "One two three. Four."


def test_licenses(spark):
    rows = [(0, "Text.\nReleased under the MIT License.\nMore."), (1, None), (2, "the MIT building"),
            (3, "licensed under the  APACHE license, version 2.0")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: [m.license for m in r.licenses] for r in found.collect()} == {
        0: ["MIT"], 1: [], 2: [], 3: ["Apache-2.0"]}


def test_licenses_in_wrapped_and_running_text(spark):
    known = dict(license_scan.known_texts())
    filler = prose(random.Random(4), 400)
    header = next(t for name, t in license_scan.NOTICES if name == "GPL-3.0" and "redistribute" in t)
    texts = {
        "MIT": filler + "\n" + textwrap.fill(known["MIT"], 60) + "\n" + filler,
        "ISC": f"{filler} {' '.join(known['ISC'].split())} {filler}",
        "GPL-3.0": f"{filler}\n" + textwrap.indent(textwrap.fill(header, 50), " * ") + f"\n{filler}",
        "BSD-3-Clause": filler + "\n" + textwrap.indent(known["BSD-3-Clause"], "# "),
        "Apache-2.0": f"{filler} Licensed under the permissive Apache License, Version 2.0. {filler}",
        "MPL-2.0": known["MPL-2.0"]}
    rows = [*texts.items(), ("none", filler), ("sentence", f"{filler}. Released under the MIT License.")]
    found = {r.name: {m.license: m.dice for m in r.licenses} for r in license_scan.scan_licenses(
        spark.createDataFrame(rows, "name string, text string")).collect()}
    assert all(name in found[name] for name in texts), found
    assert found["MPL-2.0"]["MPL-2.0"] == found["sentence"]["MIT"] == 1
    assert found["none"] == {}


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(9), []
    for i in range(400):
        good, words = i % 4 > 0, prose(rng, rng.randint(60, 200)).split()
        rows.append((i, " ".join(words if good else [w + "***" for w in words]), int(good)))
    both = spark.createDataFrame(rows, "doc_id bigint, text string, quality int").cache()
    return both.select("doc_id", "text"), both.select("doc_id", "quality")


def test_rules_and_ranking_find_bad_documents(labelled, docs):
    texts, labels = labelled
    rules = quality_rules.learn_quality_rules(texts, labels)
    judged = quality_rules.apply_quality_rules(texts, rules).join(labels, "doc_id")
    assert rules and judged.where("kept != (quality = 1)").count() == 0
    ranking = quality_ranking.learn_ranking(texts, labels)
    scored = quality_ranking.score_documents(texts, ranking).join(labels, "doc_id")
    assert scored.where("predicted != quality").count() <= 4
    odd = quality_ranking.score_documents(docs, ranking)
    assert odd.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality_rules.learn_quality_rules(empty(texts), labels) == []


def test_ranking_learns_from_every_labelled_document(spark):
    texts = spark.range(26_000).selectExpr(
        "id AS doc_id", "concat(repeat('word ', CAST(id % 7 AS int)), id) AS text")
    ranking = quality_ranking.learn_ranking(texts, texts.selectExpr("doc_id", "int(doc_id % 7 > 4) AS quality"))
    taught = texts.where(~quality_ranking.held_out("doc_id")).toArrow().column("text")
    assert len(taught) > 20_000
    assert np.allclose(ranking.mean, quality_ranking.features(taught).mean(0), atol=1e-9)


def test_text_statistics(spark):
    text = "a b c d a b c\nx\n \nx\n\nq|*"
    stats = quality_rules.with_statistics(
        spark.createDataFrame([(text,), (None,)], "text string")).select("stats.*").collect()
    assert tuple(stats[0])[:5] == (10, 12, 2, 1, 6)
    assert tuple(stats[1])[:5] == (0, 0, 0, 0, 0)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(6)
    a, b, c = (prose(rng, 200) for _ in range(3))
    rows = [(7, a), (7, a), (3, a + " end"), (None, b), (None, b), (None, c), (5, c), (9, " "), (9, " "),
            (10, None), (None, None)]
    kept = corpus_pipeline.drop_near_duplicates(
        spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, a + " end"), (None, b), (5, c), (9, " "), (10, None), (None, None)], key=str)


@pytest.mark.parametrize("inner", [
    "<p>Only one.</p>", "<p>Un.<p>Two, not closed.<p>Three", "<h1>Title</h1><p>Short.</p>",
    "<h1>Title</h1><p><b>Bold and long, " + "word " * 90 + "<br><p>Un.</p><p>Last</p>",
    "<h2>Part</h2><ul><li>one<li>two</ul><p>x</p>"])
def test_every_plain_paragraph_of_an_article_stays(inner):
    around = ('<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy this.</div>'
              '<article>{}<p class="ad">An offer</p></article><aside><p>Elsewhere</p></aside>'
              '<footer>(c) us</footer>')
    trees = html_text.article_trees()
    want = " ".join(re.sub(r"<[^>]*>", " ", inner).split())
    assert html_text.main_text(around.format(inner), trees) == want


def test_articles_through_spark(spark):
    rows = [(1, "<article><p>A &amp; b</p></article>", "own"), (1, None, "own"), (None, "", "own")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    found = html_text.extract_text(pages)
    assert sorted((r.text, r.n_chars) for r in found.collect()) == [("", 0), ("", 0), ("A & b", 5)]
    assert html_text.extract_text(empty(pages)).count() == 0
