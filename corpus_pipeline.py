"""From raw documents to token ids of clean, distinct training text.

Each stage takes the documents that the stage before it kept, written as
Parquet, and returns those that it keeps, with all their columns.  The last
stage returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidymail.llm import byte_bpe, decontamination, exact_dedup, near_duplicates, quality
from tidymail.llm.tables import load, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds unlikely."""
    return quality.drop_poor(docs, quality.trusted_documents(spark, tables_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those with exactly the same text."""
    return exact_dedup.drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_similar(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that copy passages of the benchmark."""
    return decontamination.drop_contaminated(docs, load(spark, tables_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; the text that the ids decode to comes along."""
    return byte_bpe.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality", keep_good), ("exact copies", keep_distinct), ("near duplicates", keep_dissimilar),
          ("benchmark passages", keep_uncontaminated), ("token ids", to_tokens)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``tables_dir``; token ids of what remains."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
