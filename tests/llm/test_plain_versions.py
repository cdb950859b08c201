"""Corpus jobs against short plain-Python versions of what they return, on the smallest tables and a few odd rows."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from slotlens.llm import decontaminate, licenses, quality_rules, ring_shards, simhash_trie, source_mix, warc
from tests.conftest import scale_dir

SPACE_WORD = r"[^\x20\x09-\x0D]+"
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Made-up texts: no words, repeated lines and words, characters of several bytes, licence names.
ODD = [None, "", " \n\t", "a a a a", "x\nx\n \n \nx", "é # ß y\x1fz", "MIT License and mit-license. GNU General\nPublic license", "Apache License Apache license",
       "one two three one two three", "A" * 20_000]


@pytest.fixture(scope="module")
def documents(spark):
    table = spark.read.parquet(f"{scale_dir('sf0.001')}/documents.parquet").select("doc_id", "text", "source")
    return table.unionByName(spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(ODD)], table.schema)).persist()


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


def plain_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_measures_of_text_quality(documents, texts):
    found = {r.doc_id: r for r in quality_rules.judge_documents(documents).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, lines = re.findall(SPACE_WORD, text), text.split("\n")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        doubled = sum(bool(re.search(SPACE_WORD, line)) and line in lines[:i] for i, line in enumerate(lines))
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubled, len(repeated)), doc_id
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_benchmark_passages(spark, documents, texts):
    benchmark = spark.read.parquet(f"{scale_dir('sf0.001')}/benchmark.parquet").select("item_id", "text")
    windows = defaultdict(set)
    for item in benchmark.collect():
        words = re.findall(PLAIN_WORD, plain_lower(item.text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(item.item_id)
    lengths = {len(w) for w in windows}
    rows = decontaminate.benchmark_overlap(documents, benchmark).collect()
    for r in rows:
        words = re.findall(PLAIN_WORD, plain_lower(texts[r.doc_id]))
        hits = [(i, n, windows[tuple(words[i:i + n])]) for n in lengths for i in range(len(words) - n + 1) if tuple(words[i:i + n]) in windows]
        items = sorted({str(item) for _, _, some in hits for item in some})
        assert tuple(r)[1:] == (len(words), len({i + k for i, n, _ in hits for k in range(n)}), len(items),
                                hashlib.sha256(",".join(items).encode()).hexdigest(), bool(hits)), r.doc_id
    assert any(r.contaminated for r in rows)


def test_names_of_licences(documents, texts):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in licenses.license_labels(documents).collect():
        words = re.findall(PLAIN_WORD, plain_lower(texts[r.doc_id]))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(phrase)]) == phrase]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))), r.doc_id
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_near_duplicate_groups(documents, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = re.findall(SPACE_WORD, plain_lower(text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    lowest = {doc_id: doc_id for doc_id in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            best = min(lowest[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed, lowest[a] = changed or best < lowest[a], best
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_trie.document_components(documents).collect()}
    assert found == {doc_id: (f"{prints[doc_id]:016x}", lowest[doc_id]) for doc_id in texts}


def test_shards_have_equal_counts_and_gapless_places(documents, texts):
    shards = defaultdict(list)
    for r in ring_shards.shard_documents(documents, 24).collect():
        data = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
        shards[r.shard].append(r.slot)
    assert sorted(shards) == list(range(24)) and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_few_rows_move_when_a_shard_is_added(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = [ring_shards.ring_shards(rows, "doc_id", n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (24, 25)]
    assert before.join(after, "doc_id").where("s24 <> s25").count() < 20_000 * 0.08  # a 25th must move


def test_targets_of_the_mix(documents, texts):
    sizes, source_of = defaultdict(int), {r.doc_id: r.source for r in documents.collect()}
    for doc_id, text in texts.items():
        sizes[source_of[doc_id]] += len(re.findall(SPACE_WORD, text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: (3, 1, 2)[i % 3] for i, source in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        for s in full or free:
            target[s] = 2.0 * sizes[s] if full else level * weight[s]
        left, free = left - sum(target[s] for s in full), free - full if full else set()
    taken, shortest = defaultdict(int), 60
    for r in source_mix.mix_documents(documents).collect():
        source = source_of[r.doc_id]
        assert (r["size"], r.source_size) == (len(re.findall(SPACE_WORD, texts[r.doc_id])), sizes[source])
        assert r.target == pytest.approx(target[source]) and r.taken in (0, r["size"], 2 * r["size"])
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= shortest for s in order)


def test_archived_pages(spark):
    pages = spark.read.parquet(f"{scale_dir('sf0.001')}/pages.parquet").select("page_id", "url", "html")
    pages = pages.unionByName(spark.createDataFrame([(-1, None, None), (-2, "u", ""), (-3, "u", "é")], pages.schema))
    payloads = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    first = {}
    for page_id in sorted(payloads):
        first.setdefault(payloads[page_id], page_id)
    expected = {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == i else "revisit",
                    None if first[p] == i else first[p]) for i, p in payloads.items()}
    assert {r.page_id: tuple(r)[1:5] for r in warc.archived_pages(pages).collect()} == expected
