"""Named corpus jobs: ``(spark, tables_dir) -> DataFrame`` over whole tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding, label) and
``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfeed.llm import (
    html_text, jaccard_join, license_scan, packing, piece_encoding, quality_ranking,
    quality_rules, repeated_passages, token_alignment, token_counts, token_store, vector_dedup)
from skyfeed.llm.bpe import tokenizer_path
from skyfeed.llm.tables import read
from skyfeed.session import new_run_dir

BPE_FILE, END_ID = "byte_bpe_50k.json", 2


def write_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents and read them back as one digest
    row for each document."""
    path = new_run_dir(spark, "token-store")
    token_store.write_token_store(read(spark, tables_dir, "documents"), path,
                                  tokenizer_path(BPE_FILE), END_ID)
    return token_store.read_digests(spark, path)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"),
                                  tokenizer_path(BPE_FILE), 1024, END_ID)


def near_duplicate_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link documents that share 85 hundredths of their four-word n-grams."""
    return jaccard_join.jaccard_components(read(spark, tables_dir, "documents"), 4, 85)


def filter_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of all documents and whether the quality rules keep them."""
    docs = read(spark, tables_dir, "documents")
    rules = quality_rules.learn_quality_rules(docs, read(spark, tables_dir, "labels"))
    return quality_rules.apply_quality_rules(docs, rules).select(
        "doc_id", *[f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words")], "base_failed", "kept", "rule")


def rank_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from labelled pairs."""
    docs = read(spark, tables_dir, "documents")
    ranking = quality_ranking.learn_ranking(docs, read(spark, tables_dir, "labels"))
    return quality_ranking.score_documents(docs.select("doc_id", "text"), ranking).select(
        "doc_id", quality_ranking.held_out("doc_id").alias("held_out"), "score", "predicted")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return vector_dedup.near_vectors(read(spark, tables_dir, "embeddings"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", "n_chars")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents").select("doc_id", "text"),
                                     tokenizer_path("byte_bpe_50k.tiktoken"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a check."""
    return piece_encoding.encoding_digests(read(spark, tables_dir, "documents"),
                                           tokenizer_path("piece_bpe_32k.model"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_scan.scan_licenses(read(spark, tables_dir, "documents")).select(
        "doc_id", "licenses")


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.align_documents(
        read(spark, tables_dir, "documents"), tokenizer_path(BPE_FILE),
        tokenizer_path("piece_bpe_32k.model"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeated_passages.removal_digests(
        repeated_passages.remove_repeats(read(spark, tables_dir, "documents")))
