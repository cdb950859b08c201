"""Packing documents into training sequences of equal length with as few cuts as possible and no padding.

Documents longer than a sequence fill whole sequences first. What remains of
them, and all shorter documents, are packed by minimum bin slack: each sequence
takes the longest remaining piece and then the choice of further pieces that
comes closest to filling it. That choice is a subset-sum problem over the
lengths in stock, solved exactly with one integer as a set of reachable sums.
Only where no choice fills the sequence is a piece cut to top it up.

Every task packs the documents it reads, a block at a time, so nothing is
shuffled and memory stays bounded. What a block leaves over, less than one
sequence, goes to the next one. The last of a task, shorter than a sequence, is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_ID = 1
BLOCK_TOKENS = 1 << 22

# How a byte-level BPE of this kind splits a text before it looks up tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

Piece = tuple[int, int, int]
"""Document, first token and length."""


@cache
def load_encoding(ranks_path: str):
    """The byte-level BPE whose tokens a file lists in base64, each with its rank. The end-of-text token follows them."""
    import tiktoken
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(encoding, text: str) -> list[int]:
    return encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)


def closest_fill(stock: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length come closest to `room` together without exceeding it; `stock` counts those there are.

    Bit n of `reachable` says whether some choice has the sum n. Lengths are
    added in runs of 1, 2, 4, ... pieces. Walking the steps backwards shows
    which runs a sum needs.
    """
    reachable, steps, wanted = 1, [], 1 << room
    within = (wanted << 1) - 1
    for length in sorted((n for n in stock if n <= room), reverse=True):
        left, run = min(stock[length], room // length), 1
        while left and not reachable & wanted:
            run = min(run, left)
            steps.append((length, run, reachable))
            reachable |= reachable << length * run & within
            left, run = left - run, run * 2
        if reachable & wanted:
            break
    total, used = reachable.bit_length() - 1, defaultdict(int)
    for length, run, before in reversed(steps):
        if not before >> total & 1:
            used[length] += run
            total -= length * run
    return used


class Packer:
    """Packs pieces into sequences of `size` tokens. Each sequence is a list of pieces."""

    def __init__(self, size: int):
        self.size, self.tokens = size, 0
        self.pieces: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        self.pieces.setdefault(piece[2], []).append(piece)
        self.tokens += piece[2]

    def take(self, length: int) -> Piece:
        pieces = self.pieces[length]
        piece = pieces.pop()
        if not pieces:
            del self.pieces[length]
        self.tokens -= length
        return piece

    def cut(self, length: int, tokens: int) -> Piece:
        """The first `tokens` tokens of a piece; the rest goes back."""
        document, start, _ = self.take(length)
        self.add((document, start + tokens, length - tokens))
        return document, start, tokens

    def full_sequences(self) -> Iterator[list[Piece]]:
        """Takes pieces as long as they fill sequences."""
        while self.tokens >= self.size:
            longest = max(self.pieces)
            if longest >= self.size:
                yield [self.take(longest) if longest == self.size else self.cut(longest, self.size)]
                continue
            stock = {length: len(pieces) for length, pieces in self.pieces.items()}
            stock[longest] -= 1
            used = closest_fill(stock, self.size - longest)
            used[longest] += 1
            room = self.size - sum(length * n for length, n in used.items())
            for _ in range(min(len(self.pieces[length]) // n for length, n in used.items() if n) if not room else 1):
                yield [self.take(length) for length, n in used.items() for _ in range(n)] + (
                    [self.cut(max(self.pieces), room)] if room else [])

    def last_sequences(self) -> Iterator[list[Piece]]:
        """What is left, less than a full sequence, in sequences whose lengths are powers of two."""
        while self.tokens:
            room, pieces = 1 << self.tokens.bit_length() - 1, []
            while room:
                longest = max(self.pieces)
                pieces.append(self.take(longest) if longest <= room else self.cut(longest, room))
                room -= pieces[-1][2]
            yield pieces


def pack_documents(documents: DataFrame, ranks_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ids holds the piece's token ids as packed 32-bit integers; start counts the
    ids of its document before it, offset those of its sequence. Every
    document ends with `end_id`, so a null or empty text gives one piece of one
    token. Repeated rows are packed separately. Sequences are `size` tokens
    long, or a smaller power of two. Other columns are ignored.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = load_encoding(ranks_path), Packer(size)
        sequence = TaskContext.get().partitionId() << 40
        held: dict[int, tuple[object, np.ndarray]] = {}  # doc_id and ids of the documents not yet packed

        def rows(sequences: Iterator[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in range(7)]
            for pieces in sequences:
                offset = 0
                for document, start, length in pieces:
                    doc_id, ids = held[document]
                    for column, value in zip(columns, (doc_id, start, length, ids[start:start + length].tobytes(), len(ids),
                                                       sequence, offset), strict=True):
                        column.append(value)
                    offset += length
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)],
                                              schema=schema)

        number, waiting = 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = np.array([*encode(encoding, text.as_py() or ""), end_id], "<u4")
                held[number] = doc_id.as_py(), ids
                packer.add((number, 0, len(ids)))
                number, waiting = number + 1, waiting + len(ids)
                if waiting >= BLOCK_TOKENS:
                    yield rows(packer.full_sequences())
                    rest = {document for pieces in packer.pieces.values() for document, _, _ in pieces}
                    held, waiting = {document: held[document] for document in rest}, 0
        yield rows(packer.full_sequences())
        yield rows(packer.last_sequences())

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Where each piece of each document lies; ids_crc32 is the checksum of its ids as 32-bit integers."""
    return pack_documents(documents, ranks_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
