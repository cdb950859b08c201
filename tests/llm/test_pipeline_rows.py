"""Stages that filter or repeat documents return their rows unchanged, whatever the columns are called."""

from __future__ import annotations

import gzip
import io

import pytest
from pyspark.sql import functions as F

from slotlens.llm import decontaminate, language_codes, ring_shards, simhash_trie, source_mix, storage, warc
from tests.llm.test_corpus_operators import sentence

# Names that the operators use for columns of their own.
CLASHING = ("score", "ambiguous", "lang_pred", "n_words", "hits", "text_mark", "mark", "row", "size", "copies", "root", "print")


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up languages: letters of one half of the alphabet each. Every tenth document repeats another one.
    def text(i: int) -> str:
        own = sentence(i - i % 10 // 9, 40)
        return own.translate(str.maketrans("abcdefghijklm", "nopqrstuvwxyz")) if i % 2 else own
    rows = [(i, text(i), ["xa", "xb"][i % 2], "web") for i in range(200)] + [(None, None, None, None), (200, "", "xa", "web")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.withColumns({c: F.concat(F.lit(f"{c} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for c in CLASHING})


def test_kept_rows_are_rows_of_the_input(spark, documents):
    benchmark = spark.createDataFrame([("item", sentence(4, 40))], "item_id string, text string")
    given = set(documents.collect())
    stages = {
        "language": (language_codes.keep_identified, 150), "near copies": (simhash_trie.drop_near_duplicates, 150),
        "benchmark": (lambda d: decontaminate.drop_contaminated(d, benchmark), 150), "mix": (source_mix.take_mix, 150)}
    for name, (stage, least) in stages.items():
        kept = stage(documents)
        assert kept.columns == documents.columns, name
        rows = kept.collect()
        assert len(rows) >= least and set(rows) <= given, name
    sharded = ring_shards.ring_shards(documents, "doc_id", 4)
    assert set(sharded.select(*documents.columns).collect()) == given


def test_a_repeated_id_keeps_the_same_row_each_time(spark):
    rows = [(1, "same text", source) for source in "abcdefgh"]
    kept = {simhash_trie.drop_near_duplicates(spark.createDataFrame(order, "doc_id long, text string, source string").repartition(n)).first()
            for n, order in ((1, rows), (3, rows[::-1]), (8, rows))}
    assert len(kept) == 1


def test_items_with_an_empty_id_count_and_those_without_do_not(spark):
    passage = sentence(8, 12)
    documents = spark.createDataFrame([(1, passage)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("", passage), (None, passage), ("b", passage)], "item_id string, text string")
    row = decontaminate.benchmark_overlap(documents, benchmark).select("n_hit", "n_items", "items_sha256", F.sha2(F.lit(",b"), 256)).first()
    assert row[:2] == (12, 2) and row[2] == row[3]
    alone = decontaminate.benchmark_overlap(documents, benchmark.where("item_id is null")).first()
    assert (alone.n_hit, alone.n_items, alone.contaminated) == (12, 0, True)


def test_names_of_object_stores():
    assert storage.arrow_uri("s3a://bucket/a b") == "s3://bucket/a b" and storage.arrow_uri("hdfs://host/x") == "hdfs://host/x"


def archive(*records: bytes) -> io.BytesIO:
    return io.BytesIO(b"".join(gzip.compress(r) for r in records))


def test_archives_by_other_writers():
    # Made-up records: a revisit without digest, and one that breaks off within its HTTP header.
    revisit = b"WARC/1.0\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    cut_off = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 900\r\n\r\nHTTP/1.1 200 OK\r\nServer: x"
    with gzip.GzipFile(fileobj=archive(revisit, cut_off)) as source:
        first, second = warc.read_records(source, 100)
    assert first[2] == "revisit" and first[-2] is None
    assert second[2] == "response" and second[-1] == b"" and second[6] is True
