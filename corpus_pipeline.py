"""Prepare a text corpus for training: filter, deduplicate, redact and pack its documents.

``run(spark, folder)`` applies the stages in order to the table ``documents``. Each
stage is written as a table before the next one reads it, so a lost executor or a
stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.llm import language_id, ngram_join, quality_rules, secret_scan, sequence_packing
from arrears.session import read_table, table_path, write_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language, and name the language where it is missing."""
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of like ones."""
    return ngram_join.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens with their place in training sequences, each of which holds one language."""
    return sequence_packing.pack_documents(docs, apart="lang")


STAGES = [
    ("quality rules", filter_quality),
    ("language", filter_language),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the corpus in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), table_path(spark, name.replace(" ", "-")))
    return docs
