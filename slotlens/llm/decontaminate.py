"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Every benchmark text is lower-cased, split into plain words and cut into
windows of consecutive words. The automaton over all windows reads each
document once, whatever the number of windows, and reports every place where
one ends. Positions in the normalised text lead back to words and to byte
offsets in the original.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.llm.storage import stored
from slotlens.llm.words import plain_word_spans, plain_words

WINDOW_WORDS = 10
# An automaton takes some 50 bytes a letter; this keeps one below about 200 MB.
LETTERS_PER_AUTOMATON = 4_000_000

HITS = "array<struct<item_id:string,first_word:long,end_word:long,start_byte:long,end_byte:long>>"


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """(item_id, window): each item's windows as words joined by spaces, items without words left out.

    An item shorter than a window is one window as a whole.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, windows = [], []
            for item, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                words = plain_words(text)
                for i in range(max(1, len(words) - window_words + 1) if words else 0):
                    ids.append(item)
                    windows.append(b" ".join(words[i:i + window_words]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(windows, pa.binary())],
                                             ["item_id", "window"])

    texts = benchmark.where("text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    return texts.mapInArrow(cut, "item_id string, window binary").distinct()


def build_automaton(windows: Iterable[tuple[bytes, list[str | None]]]) -> ahocorasick.Automaton:
    """The automaton holds each window with a space on either side, so that it matches whole words only.

    It works on bytes, written as the characters of the same number.
    """
    automaton = ahocorasick.Automaton()
    for window, items in windows:
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, items))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def find_windows(automaton: ahocorasick.Automaton, text: bytes) -> tuple[int, list[tuple[int, int, list[str | None]]]]:
    """The number of words in `text` and (first word, end word, items) of every window that occurs in it."""
    words = plain_words(text)
    if not words or not len(automaton):
        return len(words), []
    line = b" " + b" ".join(words) + b" "
    found = list(automaton.iter(line.decode("latin-1")))
    if not found:
        return len(words), []
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in found])
    return len(words), [(int(e) - n, int(e), items) for e, (_, (n, items)) in zip(ends, found, strict=True)]


def mark_benchmark_passages(documents: DataFrame, benchmark: DataFrame,
                            window_words: int = WINDOW_WORDS,
                            letters_per_automaton: int = LETTERS_PER_AUTOMATON) -> DataFrame:
    """`documents` with the added columns `n_words` (long) and `hits`.

    hits holds one entry for each place where a window of an item occurs, with
    the item, the span of words and the span of bytes in the original text. A
    null text has no words. Items with a null id are found like others. Items
    that share a window are all named. Columns named like the added ones are
    replaced.

    A benchmark too large for one automaton is dealt out by a hash of the
    windows to several; the documents are then read once for each of them.
    """
    columns = [c for c in documents.columns if c.lower() not in ("n_words", "hits")]
    return marked_rows(documents, columns, benchmark, window_words, letters_per_automaton).select("row.*", "n_words", "hits")


def marked_rows(documents: DataFrame, columns: list[str], benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                letters_per_automaton: int = LETTERS_PER_AUTOMATON) -> DataFrame:
    """(row, n_words, hits), where row holds `columns` of each document."""
    windows = stored(item_windows(benchmark, window_words), "benchmark-windows")
    letters = windows.agg(F.sum(F.octet_length("window"))).first()[0] or 0
    parts = letters // letters_per_automaton + 1
    spark = documents.sparkSession
    marked = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("text").cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast(HITS).alias("hits"))
    schema = marked.schema

    def scan(automaton_file):
        def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = pickle.loads(automaton_file.value)
            for batch in batches:
                n_words, hits = [], []
                for text, before in zip(batch.column("text"), batch.column("hits"), strict=True):
                    text = text.as_py() or b""
                    n, found = find_windows(automaton, text)
                    n_words.append(n)
                    here = before.as_py()
                    if found:
                        starts, ends = plain_word_spans(text)
                        here += [{"item_id": item, "first_word": a, "end_word": b, "start_byte": starts[a],
                                  "end_byte": ends[b - 1]} for a, b, items in found for item in items]
                    hits.append(here)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("text"), pa.array(n_words, pa.int64()),
                     pa.array(hits, batch.schema.field("hits").type)], names=batch.schema.names)
        return read

    for part in range(parts):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        patterns = own.groupBy("window").agg(F.sort_array(F.collect_list(F.struct("item_id"))).alias("items")).collect()
        automaton = build_automaton((bytes(p.window), [item.item_id for item in p["items"]]) for p in patterns)
        marked = marked.mapInArrow(scan(spark.sparkContext.broadcast(pickle.dumps(automaton))), schema)
        if part + 1 < parts:
            marked = stored(marked, "benchmark-hits")
    return marked.select("row", "n_words", "hits")


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, those inside any benchmark window, and the items found.

    Items with a null id count towards n_hit but are not listed.
    """
    marked = mark_benchmark_passages(documents.select("doc_id", "text"), benchmark)
    covered = F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.sequence(h.first_word, h.end_word - 1))))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("hits", lambda h: h.item_id), lambda i: i.isNotNull())))
    return (marked.select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs."""
    return marked_rows(documents, documents.columns, benchmark).where(F.size("hits") == 0).select("row.*")
