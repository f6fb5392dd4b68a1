"""From raw documents to encoded training text, in stages that are each written before the next.

Quality rules reject poor documents, exact and near copies are reduced to one document each, the
sources are mixed to their target weights, and the mix is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from resale_analytics.llm.exact_dedup import drop_exact_duplicates
from resale_analytics.llm.mixing import mix
from resale_analytics.llm.near_duplicates import drop_near_duplicates
from resale_analytics.llm.piece_codec import MODEL_FILE, encode_documents
from resale_analytics.llm.quality_rules import keep_good
from resale_analytics.llm.tables import read_table, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of similar texts."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mix(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix with the piece ids of each text."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
