"""How document filters interact: what each removes after which others, and its fair share of all removals.

Filters that run one after another hide each other's work. For every set of
filters (a coalition) the audit counts the documents that at least one of them
fails. Differences between coalitions give each step of every order. The fair
share, a filter's removals averaged over all orders (its Shapley value), comes
from the potential of the game by Hart and Mas-Colell: the potential of all
filters minus that of all others.

Documents are counted once by the set of filters they fail. All further work is
on these counts, at most 2^filters a part, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.llm.storage import stored

# What makes a document fail: under 200 words; fewer distinct words than half of
# all; over 2% capital letters; a symbol; a text that an earlier document has.
FILTERS = "ABCDE"
LEAST_WORDS = 200
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
CONTINUATION = bytes(range(0x80, 0xC0))  # all but the first byte of a character in UTF-8
PARTS_AT_ONCE = 200


def text_failures(text: bytes) -> int:
    """Bits 0 to 3: whether a UTF-8 text fails filters A to D."""
    words = text.split()
    characters = len(text.translate(None, CONTINUATION))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 2 * characters) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def document_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, toxic) for each document: its source, the filters it fails as bits, and its labels.

    A null text is empty, a null source an empty string. Of documents with the
    same text all but those with the lowest doc_id fail filter E; a document
    without doc_id comes after all others. Several labels of one doc_id count as one that
    is good, or toxic, if any of them is.
    """
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array([text_failures(t) for t in texts], pa.int32()),
                 pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())],
                ["doc_id", "part", "failed", "print"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
                             F.col("text").cast("binary").alias("text"))
    judged = stored(texts.mapInArrow(judge, "doc_id long, part string, failed int, print binary"), "text-failures")
    firsts = judged.groupBy("print").agg(F.min("doc_id").alias("first")).withColumnRenamed("print", "first_print")
    is_first = (F.col("print") == F.col("first_print")) & F.col("doc_id").eqNullSafe(F.col("first"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copies = F.when(F.col("first_print").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return judged.join(firsts, is_first, "left").join(known, "doc_id", "left").select(
        "part", F.col("failed").bitwiseOR(copies).alias("failed"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])


def coalition_counts(counts: np.ndarray) -> np.ndarray:
    """From documents by failed filters (last axis) to documents that fail at least one filter of each coalition."""
    sets = np.arange(counts.shape[-1])
    return counts @ (sets[:, None] & sets != 0).astype(np.int64)


def shares_over_all_orders(removed: np.ndarray) -> np.ndarray:
    """Each filter's removals summed over all orders, from the removals of each coalition (last axis).

    Potentials are kept multiplied by the number of orders, which makes them whole numbers.
    """
    filters = removed.shape[-1].bit_length() - 1
    potential = np.zeros_like(removed)
    for coalition in range(1, removed.shape[-1]):
        without = [coalition ^ 1 << i for i in range(filters) if coalition >> i & 1]
        potential[..., coalition] = (factorial(filters) * removed[..., coalition] + potential[..., without].sum(axis=-1)) // len(without)
    everything = removed.shape[-1] - 1
    return np.stack([potential[..., everything] - potential[..., everything ^ 1 << i] for i in range(filters)], axis=-1)


def audit_filters(failures: DataFrame, names: Sequence[str], outcomes: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of the filters and step of that order.

    `failures` has a row per document: `part`; `failed`, where bit i says that
    it fails the filter `names[i]`; and a boolean column for each of `outcomes`.
    At each step: kept documents, those removed, those that fail this filter
    but were removed earlier (redundant), those that fail this filter alone
    (unique_fails), removed documents with each outcome (`<outcome>_lost`), and
    shapley, the filter's removals summed over all orders.
    """
    counted = failures.groupBy("part", "failed").agg(
        F.count("*").alias("rows"), *[F.count_if(outcome).alias(outcome) for outcome in outcomes])
    by_part = counted.groupBy("part").agg(F.collect_list(F.struct(
        "failed", F.array("rows", *outcomes).alias("rows"))).alias("counts"))  # a row per set of filters
    orders = np.array(list(permutations(range(len(names)))))
    before = np.cumsum(1 << orders, axis=1) - (1 << orders)
    after, own, everything = before | 1 << orders, 1 << orders, (1 << len(names)) - 1
    labels = pa.array(np.repeat(["".join(names[i] for i in order) for order in orders], len(names)))
    measures = ("kept", "removed", "redundant", "unique_fails", *[f"{outcome}_lost" for outcome in outcomes], "shapley")

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, PARTS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, PARTS_AT_ONCE)):
            counts = np.zeros((batch.num_rows, 1 + len(outcomes), everything + 1), np.int64)
            for part, entries in enumerate(batch.column("counts").to_pylist()):
                for entry in entries:
                    counts[part, :, entry["failed"]] = entry["rows"]
            caught = coalition_counts(counts)
            removed = caught[:, :, after] - caught[:, :, before]
            rows, every = caught[:, 0], counts[:, 0].sum(axis=-1)[:, None, None]
            columns = [every - rows[:, after], removed[:, 0], rows[:, own] - removed[:, 0],
                       rows[:, everything, None, None] - rows[:, everything ^ own],
                       *[removed[:, 1 + i] for i in range(len(outcomes))], shares_over_all_orders(rows)[:, orders]]
            steps = np.tile(np.arange(1, len(names) + 1, dtype=np.int32), batch.num_rows * len(orders))
            yield pa.RecordBatch.from_arrays(
                [batch.column("part").take(pa.array(np.repeat(np.arange(batch.num_rows), orders.size))),
                 pa.concat_arrays([labels] * batch.num_rows), pa.array(steps), *[pa.array(c.ravel()) for c in columns]],
                ["part", "filter_order", "step", *measures])

    return by_part.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in measures))


def document_filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the five document filters for each source."""
    return audit_filters(document_failures(documents, labels), FILTERS, ("good", "toxic"))
