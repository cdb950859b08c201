"""Token ids in binary files: frequent tokens in one byte, rare ones in up to four.

Ids are replaced by their rank in the whole corpus, most frequent first. Each
rank takes as many bytes as it needs. The lengths, two bits each, are kept
apart in control bytes, so a reader finds all values at once by table lookup
instead of walking through the bytes.

A folder holds `ranks.bin` (the id of each rank as 32-bit integers) and files
of documents in ascending order of doc_id. A file is a run of blocks: a header
of five 64-bit integers (documents, ids, bytes of control, bytes of data,
whether any doc_id is null), the ids and lengths of its documents as 64-bit
integers, a byte per document that is 1 where the doc_id is null, the control
bytes and the data bytes. All integers are little-endian.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotlens.llm.storage import filesystem, new_file, stored
from slotlens.sources.workspace import output_folder

END_ID = 2
CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 1_000
TEXTS_AT_ONCE = 100
# Stands between words that are encoded together. Its token occurs in no other word.
SEPARATOR = "\x01"
# Ends a word for the quick encoding. In lower-case text it occurs nowhere else.
WORD_END = "A"
# Characters that all Unicode versions since 2007 class alike, and no special tokens.
SAFE_WORDS = regex.compile(r"(?:[\x02-;=-\u0523]|<(?!\|))*")
IDS_PER_BLOCK = 1 << 20
BYTES_PER_PARTITION = 64 << 20

# For each control byte, the lengths of the four values it describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit values."""
    ranks = ranks.astype("<u4")
    longer = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = longer
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= longer[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    windows = np.ndarray(len(data), "<u4", data + b"\0\0\0", strides=(1,))  # the four bytes from each place on
    return windows[starts] & MASKS[lengths]


@cache
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def splits_words(description: str) -> bool:
    """Whether a tokenizer drops white space and splits letters from punctuation, so that words can be encoded alone."""
    first = ((json.loads(description).get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    kept = first.get("pattern", {}).get("Regex", "")
    punctuation = r"[^\s\p{L}\p{N}]+"
    return first.get("behavior") == "Removed" and punctuation in kept and r"\s" not in kept.replace(punctuation, "")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class QuickWords:
    """The BPE of a lower-casing tokenizer with marked word ends, run by the faster tiktoken library.

    That library knows no word ends, so each word gets a letter for it that
    lower-case text cannot hold.
    """

    def __init__(self, description: dict):
        import tiktoken
        self.pattern = regex.compile(description["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        suffix, byte_of = description["model"]["end_of_word_suffix"], byte_characters()
        ranks = {bytes(byte_of[c] for c in token.removesuffix(suffix)) + WORD_END.encode() * token.endswith(suffix): rank
                 for token, rank in description["model"]["vocab"].items()}
        self.encoding = tiktoken.Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def fits(description: dict) -> bool:
        steps = [step["type"] for step in (description.get("normalizer") or {}).get("normalizers", [])]
        return steps == ["NFC", "Replace", "Lowercase"] and bool(description["model"].get("end_of_word_suffix"))

    def encode(self, line: str) -> list[int]:
        # Python alone lower-cases a sigma by its place in the word.
        lower = (line if line.isascii() else unicodedata.normalize("NFC", line).replace("Σ", "σ")).lower()
        return self.encoding.encode_ordinary("".join(f"{piece}{WORD_END} " for piece in self.pattern.findall(lower)))


class TextEncoder:
    """Ids of texts as bytes. Where the tokenizer allows it, each distinct word is encoded only once."""

    def __init__(self, path: str, kind: str):
        self.tokenizer, self.kind = load_tokenizer(path), kind
        description = self.tokenizer.to_str()
        self.by_word = splits_words(description)
        self.quick = QuickWords(json.loads(description)) if self.by_word and QuickWords.fits(json.loads(description)) else None
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for i in range(0, len(texts), WORDS_AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + WORDS_AT_ONCE], add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The same as `encode` for words without white space, as one text for many words where that gives the same ids."""
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = words[i:i + WORDS_AT_ONCE]
            if self.quick is None:
                yield from self.encode(some)
            elif SAFE_WORDS.fullmatch("".join(some)):
                yield from self.encode_together(some)
            else:
                safe = [SAFE_WORDS.fullmatch(w) is not None for w in some]
                together = self.encode_together([w for w, quick in zip(some, safe, strict=True) if quick])
                alone = iter(self.encode([w for w, quick in zip(some, safe, strict=True) if not quick]))
                yield from (next(together if quick else alone) for quick in safe)

    def encode_together(self, words: list[str]) -> Iterator[bytes]:
        ids = np.array(self.quick.encode("".join([f"{w} {SEPARATOR} " for w in words])), self.kind)
        ends = np.flatnonzero(ids == self.quick.encode(SEPARATOR)[0]) * ids.itemsize
        data, start = ids.tobytes(), 0
        for end in ends.tolist():
            yield data[start:end]
            start = end + ids.itemsize

    def encode_texts(self, texts: list[bytes]) -> Iterator[bytes]:
        if not self.by_word:
            yield from self.encode([t.decode() for t in texts])
            return
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            split = [text.split() for text in texts[i:i + TEXTS_AT_ONCE]]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            new = list(set().union(*split).difference(self.known))
            self.known.update(zip(new, self.encode_words([w.decode() for w in new]), strict=True))
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))


@cache
def text_encoder(path: str, kind: str) -> TextEncoder:
    """One per worker process, so that tasks share the words already encoded."""
    return TextEncoder(path, kind)


def id_kind(tokenizer_path: str) -> str:
    """The narrowest integer that holds every id."""
    return "<u2" if load_tokenizer(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"


def tokenized(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(doc_id, ids): the ids of each whole text and `end_id`, as packed integers. A null text is empty."""
    kind = id_kind(tokenizer_path)
    end = np.array([end_id], kind).tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, kind)
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x + end for x in encoder.encode_texts(texts)], pa.binary())],
                ["doc_id", "ids"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(encode, "doc_id long, ids binary"))


def ids_by_frequency(tokens: DataFrame, kind: str) -> np.ndarray:
    """Every id that occurs, most frequent first; as many as the vocabulary at most."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.bincount(np.frombuffer(ids.as_buffer(), kind))
                if len(own) > len(total):
                    total, own = own, total
                total[:len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return rows.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.int64).astype("<u4")


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Writes all documents to `folder` and returns its list of files: path, part (their order), documents, ids.

    Repeated ids stay, in the order of their token ids. Null ids come first.
    """
    kind = id_kind(tokenizer_path)
    tokens = stored(tokenized(documents, tokenizer_path, end_id), "token-ids")
    by_rank = ids_by_frequency(tokens, kind)
    where, base = filesystem(folder)
    where.create_dir(base, recursive=True)
    with where.open_output_stream(f"{base}/ranks.bin") as out:
        out.write(by_rank.tobytes())
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    shared = documents.sparkSession.sparkContext.broadcast(rank_of)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, documents, written = new_file(folder, "tokens", ".bin"), 0, 0
        where, inner = filesystem(path)
        with where.open_output_stream(inner) as out:
            for ids, texts in blocks(batches, kind):
                ranks = shared.value[np.frombuffer(b"".join(texts), kind)]
                control, data = encode_ranks(ranks)
                missing = np.array([i is None for i in ids], np.uint8)
                for part in (np.array([len(ids), len(ranks), len(control), len(data), missing.any()], "<i8"),
                             np.array([i or 0 for i in ids], "<i8"),
                             np.array([len(t) // np.dtype(kind).itemsize for t in texts], "<i8"), missing):
                    out.write(part.tobytes())
                out.write(control)
                out.write(data)
                documents, written = documents + len(ids), written + len(ranks)
        yield pa.RecordBatch.from_arrays(
            [pa.array([path]), pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([documents]), pa.array([written])],
            ["path", "part", "documents", "ids"])

    size = tokens.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    ordered = (tokens.repartitionByRange(size // BYTES_PER_PARTITION + 1, F.col("doc_id").asc_nulls_first())
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "ids"))
    return stored(ordered.mapInArrow(write, "path string, part long, documents long, ids long"), "token-file-list")


def blocks(batches: Iterable[pa.RecordBatch], kind: str) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Documents in runs of about IDS_PER_BLOCK ids."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= IDS_PER_BLOCK * np.dtype(kind).itemsize:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def read_token_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): each document of the files, with its ids as packed 32-bit integers.

    start counts the ids of all documents before it. `files` is the list that
    write_token_files returned.
    """
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    listed = files.select("path", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, base = filesystem(folder)
        with where.open_input_stream(f"{base}/ranks.bin") as source:
            by_rank = np.frombuffer(source.read(), "<u4")
        for batch in batches:
            for path, start in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                where, inner = filesystem(path)
                with where.open_input_stream(inner) as source:
                    while head := source.read(40):
                        n, count, control, data, _ = np.frombuffer(head, "<i8").tolist()
                        doc_ids = np.frombuffer(source.read(8 * n), "<i8")
                        lengths = np.frombuffer(source.read(8 * n), "<i8")
                        missing = np.frombuffer(source.read(n), np.uint8) == 1
                        ids = by_rank[decode_ranks(source.read(control), source.read(data), count)]
                        ends = np.cumsum(lengths)
                        packed = pa.Array.from_buffers(pa.binary(), n, [
                            None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, mask=missing), pa.array(start + ends - lengths), pa.array(lengths), packed],
                            ["doc_id", "start", "n_tokens", "ids"])
                        start += count

    return (listed.repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_index(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Writes token files for all documents, reads them back and returns where each document lies in them.

    ids_crc32 is the checksum of a document's ids as 32-bit integers.
    """
    spark = documents.sparkSession
    folder = output_folder(spark, "llm/token-files", fresh=True)
    files = write_token_files(documents, tokenizer_path, folder)
    return read_token_files(spark, files, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
