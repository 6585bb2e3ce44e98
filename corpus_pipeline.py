"""Corpus pipeline: from raw documents to packed training sequences.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame``.  All but
the last return the documents they keep, with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfeed.llm import jaccard_join, packing, quality_ranking, quality_rules
from skyfeed.llm.bpe import tokenizer_path
from skyfeed.llm.jobs import BPE_FILE, END_ID
from skyfeed.llm.tables import read, with_row_keys, written


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep.  The rules are learned from the
    labelled documents of ``tables_dir``."""
    rules = quality_rules.learn_quality_rules(read(spark, tables_dir, "documents"),
                                              read(spark, tables_dir, "labels"))
    return quality_rules.apply_quality_rules(docs, rules).where("kept").select(*docs.columns)


def keep_by_ranking(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality ranking puts above its threshold."""
    ranking = quality_ranking.learn_ranking(read(spark, tables_dir, "documents"),
                                            read(spark, tables_dir, "labels"))
    return (quality_ranking.score_documents(docs, ranking).where("predicted = 1")
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the least id, of each group of near duplicates.

    Rows are told apart by keys of their own, so repeated rows and rows without
    an id are compared like all others.  Blank texts are near nothing; of these
    only rows with the same id are repeats."""
    keyed = with_row_keys(docs, "keyed")
    groups = jaccard_join.jaccard_components(keyed, id_col="row_key").select(
        F.col("doc_id").alias("row_key"), "component_id", "n_shingles")
    repeat = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    kept = (groups.join(keyed.select("row_key", "doc_id"), "row_key")
            .groupBy(F.when(~repeat, F.col("component_id")).alias("component"),
                     F.when(repeat, F.col("doc_id")).alias("blank_id"))
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
            .select("first.row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_path(BPE_FILE), 1024, END_ID)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_ranking),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and
    read back before the next one starts."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
