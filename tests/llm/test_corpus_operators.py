"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from slotlens.llm import (
    components,
    decontaminate,
    fuzzy_lines,
    language_codes,
    licenses,
    quality_rules,
    ring_shards,
    simhash_trie,
    source_mix,
    token_files,
    warc,
)

WORDS = "river stone window garden letter music winter bridge orange silver forest candle mirror pocket island".split()


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(90)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Nulls in every column, empty and very long texts, copies, near copies, a repeated row and a clashing column."""
    long = sentence(1, 400)
    rows = [(1, long, "en", "a", 7), (2, long, "en", "a", 7), (3, long + " end", "en", None, 7), (4, None, None, "b", 7),
            (5, "", "en", "b", 7), (6, " \n\t ", "en", "b", 7), (7, "One.", "en", "c", 7), (8, sentence(2, 60), None, "c", 7),
            (8, sentence(2, 60), None, "c", 7), (9, "né à Paris\n" * 3, "fr", "c", 7), (None, sentence(3, 30), "en", "c", None),
            (10, sentence(4, 30_000), "en", "c", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")


def test_every_operator_takes_odd_rows_and_an_empty_table(spark, documents):
    benchmark = spark.createDataFrame([(1, sentence(2, 60)), (None, "x y"), (2, None), (3, "")], "item_id long, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    jobs = [quality_rules.judge_documents, source_mix.mix_documents, ring_shards_of,
            lambda d: decontaminate.benchmark_overlap(d, benchmark), licenses.license_labels,
            simhash_trie.document_components, language_codes.document_languages,
            lambda d: token_files.token_file_index(d, tokenizer)]
    for job in jobs:
        assert job(documents).count() == documents.count()
        assert job(documents.limit(0)).count() == 0
    assert fuzzy_lines.line_groups(documents).where("not kept and group_doc is null").count() == 0
    assert fuzzy_lines.line_groups(documents.limit(0)).count() == 0


def ring_shards_of(documents):
    return ring_shards.shard_documents(documents, 3)


def test_shards_differ_by_one_row_and_few_rows_move(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    sizes = [r["count"] for r in ring_shards.ring_shards(rows, "doc_id", 7).groupBy("shard").count().collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) == 1
    few = ring_shards.ring_shards(rows, "doc_id", 10, slack=0.25).select("doc_id", F.col("shard").alias("before"))
    more = ring_shards.ring_shards(rows, "doc_id", 11, slack=0.25)
    assert few.join(more, "doc_id").where("shard <> before").count() < 5000 * 0.3


def test_sources_come_near_their_targets_within_the_cap(spark):
    rows = [(i, f"s{i % 4}", random.Random(i).randrange(1, 300)) for i in range(800)]
    mixed = source_mix.mixed_copies(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert mixed["copies"].between(0, 2).all()
    taken = (mixed["copies"] * mixed["size"]).groupby(mixed["source"]).sum()
    assert (abs(taken - mixed.groupby("source")["target"].first()) <= 30).all()


def test_ranks_survive_the_coding():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1] * 3, np.uint32)
    for n in range(len(values)):
        assert (token_files.decode_ranks(*token_files.encode_ranks(values[:n]), n) == values[:n]).all()


def test_token_files_give_back_the_tokenizers_ids(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = token_files.load_tokenizer(path)
    own = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in documents.collect()}
    start = 0
    for r in token_files.token_file_index(documents, path).orderBy("start").collect():
        assert (r.start, r.n_tokens) == (start, len(own[r.doc_id]))
        assert r.ids_crc32 == zlib.crc32(np.array(own[r.doc_id], "<u4").tobytes())
        start += r.n_tokens


def test_archives_give_back_payloads_in_chunks(spark, tmp_path):
    rows = [(3, "http://a/b c", "x" * 5000), (1, None, "x" * 5000), (2, "u", None), (4, "u", "WARC/1.0\r\n\r\né"), (5, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path))
    chunks = warc.read_chunks(archives, chunk_bytes=1000).orderBy("page_id", "chunk").collect()
    payloads = {i: b"".join(bytes(c.data) for c in chunks if c.page_id == i) for i in range(1, 6)}
    assert payloads == {1: b"x" * 5000, 2: b"", 3: b"", 4: "WARC/1.0\r\n\r\né".encode(), 5: b""}
    last = {c.page_id: (c.record_type, c.refers_to, c.payload_bytes) for c in chunks if c.is_last}
    assert last[3] == ("revisit", 1, 5000) and last[5] == ("revisit", 2, 0) and last[1] == ("response", None, 5000)


def test_trie_join_links_what_brute_force_links():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 5, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (60, 3)).astype(np.uint64), axis=1) for _ in centres]
    prints = np.unique(np.concatenate([draw.integers(0, 1 << 63, 300, dtype=np.uint64),
                                       *[c ^ f for c, f in zip(centres, flips, strict=True)]]))
    found = np.arange(len(prints))
    for turn, limit in ((0, 2), (32, 1)):
        turned = simhash_trie.turned(prints, turn)
        order = np.argsort(turned)
        found = simhash_trie.merge_groups(found, order, order[simhash_trie.trie_groups(turned[order], 0, 4, limit)])
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    assert (found == simhash_trie.merge_groups(np.arange(len(prints)), a, b)).all()


def test_groups_do_not_depend_on_how_fingerprints_are_cut_into_blocks(spark, monkeypatch):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 1 << 63, 40, dtype=np.uint64) << np.uint64(1)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (40, 6, 2)).astype(np.uint64), axis=2)
    prints = np.unique(np.append(centres[:, None] ^ flips, np.uint64(0)))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    expected = simhash_trie.merge_groups(np.arange(len(prints)), a, b)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    for block in (4, 60, 1000):
        monkeypatch.setattr(simhash_trie, "BLOCK", block)
        roots = {r.print: r.root for r in simhash_trie.group_fingerprints(table).collect()}
        found = [roots[int(p)] for p in prints.view(np.int64)]
        assert len(set(zip(found, expected.tolist(), strict=True))) == len(set(found)) == len(set(expected.tolist()))


def test_different_texts_without_ids_or_with_one_id_all_stay(spark):
    texts = [sentence(seed, 200) for seed in range(20, 24)]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[2]), (None, texts[3]), (None, texts[0])]
    kept = simhash_trie.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted(zip((0, 0, 1, 1), texts, strict=True))


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    roots = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {201: 200, 202: 200}


def test_language_model_on_held_out_texts(spark):
    # Made-up languages: each has its own syllables.
    syllables = {"xa": ["ka", "ru", "to"], "xb": ["schi", "gen", "ver"], "xc": ["eau", "oui", "que"]}
    rows = [(i, " ".join("".join(random.Random(i * 99 + w).choices(s, k=3)) for w in range(12)), lang)
            for i in range(300) for lang, s in [list(syllables.items())[i % 3]]]
    result = language_codes.document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).toPandas()
    held = result[result["held_out"]]
    assert len(held) > 30 and (held["lang_pred"] == [["xa", "xb", "xc"][i % 3] for i in held["doc_id"]]).mean() > 0.95


def test_notices_and_names_of_licences(spark):
    rows = [(1, "see the MIT License, or the mit-license"), (2, "# " + licenses.NOTICES[3][1].replace(" ", "\n# ")), (3, "permission")]
    found = {r.doc_id: (r.n_base, r.base_labels, r.labels) for r in
             licenses.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (2, "mit", "mit"), 2: (0, "", "bsd"), 3: (0, "", "")}


def test_near_lines_keep_their_first_occurrence(spark):
    line = sentence(9, 80)
    rows = [(1, "Short one\n" + line), (2, line.upper() + "!\nother words here"), (3, line + " x")]
    kept = {(r.doc_id, r.line_no): r.kept for r in
            fuzzy_lines.line_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept[1, 0] and kept[1, 1] and kept[2, 1] and not kept[2, 0] and not kept[3, 0]


def test_line_keys_come_from_the_lowest_hashes_of_word_pairs(spark):
    lines = ["one", "one two", "two one", sentence(3, 700), "wörter über straße"]
    table = fuzzy_lines.document_lines(spark.createDataFrame([(1, "\n".join(lines * 2))], "doc_id long, text string"))
    found = {r.print: r["keys"] for r in fuzzy_lines.with_keys(table).collect()}

    def chained(*parts):
        seed = 42
        for p in parts:
            seed = xxhash.xxh64_intdigest(p if isinstance(p, bytes) else (p & (1 << size(p)) - 1).to_bytes(size(p) // 8, "little"), seed)
        return seed - (seed >> 63 << 64)

    def size(number):
        return 32 if 0 <= number < 1000 else 64  # Spark hashes int literals in four bytes

    assert len(found) == len(lines)
    for line in lines:
        words = [b"", *line.encode().split(), b""]
        pairs = [chained(a, b) for a, b in zip(words, words[1:], strict=False)]
        low = [min(chained(p, n) for p in pairs) for n in range(18)]
        threes = [low[n:n + 3] for n in range(0, 18, 3)] + [low[n::6] for n in range(6)]
        keys = [chained(n, *three) for n, three in enumerate(threes)]
        if len(words) - 2 <= fuzzy_lines.SHORT_WORDS:
            keys += [chained(12 + n, *three[:2]) for n, three in enumerate(threes)]
        assert found[chained(hashlib.md5(line.encode()).digest())] == keys


def edit_distance(a: str, b: str) -> int:
    row = np.arange(len(b) + 1)
    other = np.array([ord(c) for c in b])
    for i, c in enumerate(a, 1):
        best = np.concatenate([[i], np.minimum(row[1:] + 1, row[:-1] + (other != ord(c)))])
        row = np.minimum.accumulate(best - np.arange(len(best))) + np.arange(len(best))
    return int(row[-1])


def test_lines_of_all_lengths_find_their_near_copies(spark):
    # Made-up lines, each with a copy in which one word has an added letter and, from 12 words on, another word is replaced.
    rows, pairs = [], 400
    for n in range(pairs):
        words = sentence(1000 + n, 5 + n % 56).split()
        copy = list(words)
        copy[n % len(copy)] += "x"
        if len(copy) >= 12:
            copy[n * 7 % len(copy)] = "changed"
        line, near = " ".join(words), " ".join(copy)
        assert edit_distance(line, near) <= 0.2 * max(len(line), len(near))
        rows += [(2 * n, line), (2 * n + 1, near)]
    groups = {r.doc_id: r.group_doc for r in
              fuzzy_lines.line_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(groups[2 * n] == 2 * n for n in range(pairs))
    found = sum(groups[2 * n + 1] == 2 * n for n in range(pairs)) / pairs
    assert found >= 0.98, found


def test_many_variants_of_one_line_form_one_group(spark):
    words = sentence(5, 300).split()
    variants = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(40)]
    rows = [(i, v) for i, v in enumerate(variants)] + [(100, sentence(6, 300)), (None, None), (101, "")]
    result = fuzzy_lines.line_groups(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert all(edit_distance(variants[0], v) <= 0.2 * len(v) for v in variants)
    assert dict(zip(result["doc_id"], result["group_doc"], strict=True)) == dict.fromkeys(range(40), 0) | {100: 100}


def test_long_lines_are_compared_word_by_word(spark):
    words = sentence(7, 5000).split()
    near = [w for i, w in enumerate(words) if i % 12] + ["ending"]
    far = [w if i % 3 else f"{w}x" for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))]
    lines = spark.createDataFrame(rows, "id int, line string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a int, b int")
    assert [tuple(r) for r in fuzzy_lines.similar(pairs, lines).collect()] == [(1, 2)]
