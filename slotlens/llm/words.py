"""Splitting text into words on its UTF-8 bytes, at the speed of bytes methods.

Two definitions are used. Space-separated words end at ASCII white space only.
Plain words consist of ASCII letters, digits and all non-ASCII characters, with
A-Z lower-cased; every other ASCII character separates them. Both separate at
ASCII characters only, and no byte of a multi-byte UTF-8 character is ASCII, so
working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

import numpy as np

SPACE_WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

PLAIN = bytes(
    c + 32 if 65 <= c <= 90
    else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128
    else 32
    for c in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def plain_word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets in `text` at which each plain word starts and ends."""
    inside = np.frombuffer(text.translate(PLAIN), np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]
