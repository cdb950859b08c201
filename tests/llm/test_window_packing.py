"""Packed sequences hold every token once, are full, and keep most documents whole."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from slotlens.llm import window_packing as packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: null, empty, of many lengths, equal ones, one of many sequences, and the end-of-text token as text."""
    draw = random.Random(4)
    texts = [None, "", " ", "<|endoftext|> inside", "über\n\n  straße 12345 🙂!!", "word " * 30_000, *["same " * 1500] * 40,
             *[" ".join(draw.choice("river stone Window 42 garden,".split()) for _ in range(draw.randrange(1, 900))) for _ in range(300)]]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "no id", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int")


def test_closest_fill_is_the_best_of_all_choices():
    draw = random.Random(1)
    for _ in range(300):
        pieces = [draw.randrange(1, 30) for _ in range(draw.randrange(0, 9))]
        room = draw.randrange(1, 60)
        used = packing.closest_fill({n: pieces.count(n) for n in set(pieces)}, room)
        best = max(sum(c) for k in range(len(pieces) + 1) for c in combinations(pieces, k) if sum(c) <= room)
        assert sum(n * count for n, count in used.items()) == best
        assert all(count <= pieces.count(n) for n, count in used.items())


def test_ids_equal_those_of_the_tokenizers_library(tokenizer):
    encoding = packing.load_encoding(RANKS)
    # Every character up to U+FFFF, between letters, after a digit and after a space.
    texts = [" ".join(f"a{chr(c)}b 1{chr(c)} {chr(c)}" for c in range(i, i + 64)) for i in range(0, 0x10000, 64) if not 0xD800 <= i < 0xE000]
    texts += ["<|endoftext|>", "a<|endoftext|> b", " " * 5000, "a" * 5000, "don't DON'T", ""]
    assert [packing.encode(encoding, t) for t in texts] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("block", [1 << 22, 3000])
def test_every_token_lies_in_one_place_of_a_full_sequence(documents, tokenizer, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block)
    pieces = packing.pack_documents(documents, RANKS).toPandas()
    own = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in documents.collect()}
    pieces["key"] = pieces["doc_id"].astype(object).where(pieces["doc_id"].notna(), None)
    found = 0
    for key, group in pieces.sort_values("start").groupby("key", dropna=False):
        ids = own[None if key != key or key is None else int(key)]
        assert np.frombuffer(b"".join(group["ids"]), "<u4").tolist() == ids
        assert (group["start"] == group["length"].cumsum() - group["length"]).all() and (group["doc_tokens"] == len(ids)).all()
        found += 1
    assert found == len(own)
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert (group["offset"] == group["length"].cumsum() - group["length"]).all()
        total = int(group["length"].sum())
        assert total <= 2048 and total & total - 1 == 0  # no padding


def test_few_documents_are_cut_where_there_is_a_choice():
    draw, packer = random.Random(1), packing.Packer(2048)
    lengths = [draw.randrange(1, 900) for _ in range(3000)]
    for i, length in enumerate(lengths):
        packer.add((i, 0, length))
    sequences = [*packer.full_sequences(), *packer.last_sequences()]
    assert sum(map(len, sequences)) - len(lengths) <= 10


def test_checksums_and_an_empty_table(documents):
    some = documents.where("doc_id in (0, 1, 4)")
    ids = {r.doc_id: bytes(r.ids) for r in packing.pack_documents(some.coalesce(1), RANKS).where("doc_tokens = 1").collect()}
    sums = {r.doc_id: r.ids_crc32 for r in packing.packed_pieces(some.coalesce(1), RANKS).where("doc_tokens = 1").collect()}
    assert sums == {doc: zlib.crc32(data) for doc, data in ids.items()} == dict.fromkeys((0, 1), zlib.crc32(b"\1\0\0\0"))
    assert packing.packed_pieces(documents.limit(0), RANKS).count() == 0
