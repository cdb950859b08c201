"""Jobs over a folder of tables: each takes (spark, folder) and returns its result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slotlens.llm import (
    decontaminate,
    fill_middle,
    filter_audit,
    fuzzy_lines,
    language_codes,
    licenses,
    quality_rules,
    ring_shards,
    simhash_trie,
    source_mix,
    token_files,
    warc,
    window_packing,
)

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures, the votes of the quality rules and the verdict."""
    return quality_rules.judge_documents(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back: length, digest and kind of each record."""
    return warc.archived_pages(_table(spark, folder, "pages"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return source_mix.mix_documents(_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the token files written for all. TOKENIZER_DIR names the tokenizers' folder."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.token_file_index(_table(spark, folder, "documents"), tokenizer)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there."""
    return ring_shards.shard_documents(_table(spark, folder, "documents"), SHARDS)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages that each document holds."""
    return decontaminate.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document with the first line of its group of near copies."""
    return fuzzy_lines.line_groups(_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licenses.license_labels(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near duplicates."""
    return simhash_trie.document_components(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from a model learnt on four fifths of them."""
    return language_codes.document_languages(_table(spark, folder, "documents"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document rearranged for fill-in-the-middle training, as digests."""
    return fill_middle.rearranged_documents(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences. TOKENIZER_DIR names the tokenizers' folder."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return window_packing.packed_pieces(_table(spark, folder, "documents"), ranks)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order, per source."""
    return filter_audit.document_filter_audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
