"""From raw documents to a sharded training corpus.

Each stage takes (spark, docs, folder) and works on all that its predecessor
kept. Its result is written as Parquet and read again, so a lost executor never
costs more than one stage. `folder` holds the tables `documents` and
`benchmark`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotlens.llm import decontaminate, language_codes, ring_shards, simhash_trie, source_mix
from slotlens.llm.storage import stored

SHARDS = 24


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents in a language that is clear."""
    return language_codes.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash_trie.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that each source has its share of the words."""
    return source_mix.take_mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the shard of each row and its place there."""
    return ring_shards.ring_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline/" + name.lower().replace(" ", "-"))
    return docs
