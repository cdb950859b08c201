"""Words encoded many at a time get the ids that the tokenizer gives them alone."""

from __future__ import annotations

import os

import pytest

from slotlens.llm import token_files


@pytest.fixture(scope="module")
def encoder():
    return token_files.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "<u2")


def test_every_character(encoder):
    words = [w for c in range(0x10000) if not 0xD800 <= c < 0xE000 and not chr(c).isspace() for w in (f"a{chr(c)}b", f"1{chr(c)}", f"X{chr(c)}\u0301")]
    assert encoder.quick is not None
    assert list(encoder.encode_words(words)) == encoder.encode(words)


def test_odd_words(encoder):
    words = ["don't", "IT'S", "x.", "...", "ΟΔΟΣ", "<|endoftext|>", "a<|startoftext|>b", "<|", "a<b", "🙂", "", "\x01", "a" * 3000]
    assert list(encoder.encode_words(words)) == encoder.encode(words) and list(encoder.encode_words([])) == []
    texts = ["a\x01b \x01 c", "\x01", "plain words.", "", "Ünï\tcode\n\n(x)"]
    assert list(encoder.encode_texts([t.encode() for t in texts])) == encoder.encode(texts)
