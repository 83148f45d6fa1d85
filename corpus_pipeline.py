"""Corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir) and works on what the stage before it kept; the
result of each is written as Parquet and read again. All stages but the last return documents with
all of their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import jaccard_join, language_mixture, packing, passages, quality_rules
from millrace.llm.tables import saved

LEAST_LANGUAGE_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers in their language and source."""
    kept = quality_rules.judge(docs).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are mostly in one language; those without letters or of mixed scraps go."""
    found = language_mixture.identify(docs, language_mixture.fit(docs))
    kept = found.filter((F.col("lang_pred") != language_mixture.UNKNOWN)
                        & (F.col("score") >= LEAST_LANGUAGE_SHARE)).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    groups = jaccard_join.join_similar(docs, n=5, percent=80, count_links=False)
    kept = groups.filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the passages that an earlier document has as well."""
    return passages.remove_passages(docs, passages.repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents and their places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_language),
    ("near-duplicate documents", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
