"""From raw documents to a training corpus: five stages, each reading what the one before kept.

1. language: documents without a clear language go.
2. near_copies: one document of each group of near copies stays.
3. leaks: documents that repeat a benchmark item go.
4. mixing: sources are repeated or thinned to their target weights.
5. sharding: every row gets the shard it is written to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm import language_id, leaks, mixing, near_copies, sharding
from candlewick.llm.staging import stage
from candlewick.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 24
COPY_PERCENT = 80  # shared shingles from which documents count as near copies


def language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Reject documents whose language a classifier trained on the labelled ones can't tell."""
    return language_id.in_known_language(docs, language_id.train(docs))


def copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs, similarity_percent=COPY_PERCENT)


def decontaminate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove documents that repeat an item of the ``benchmark`` table."""
    return leaks.without_leaks(docs, read_table(spark, tables, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat documents so that their sources reach their target weights."""
    return mixing.mix(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add each row's shard."""
    return sharding.with_shard(docs, SHARDS)


STAGES = [
    ("language", language),
    ("near_copies", copies),
    ("leaks", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_table(spark, tables, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables), name)
    return docs
