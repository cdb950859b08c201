"""Near-duplicate documents by SimHash and a self-join of the fingerprints' binary trie.

The distinct fingerprints, sorted, form a binary trie: a node is the range that
shares a prefix. The join walks pairs of nodes down the trie together, counts
the bits in which their prefixes differ, and drops a pair once it exceeds the
budget. Near the root a full budget prunes little. So the join walks two tries,
one beginning with the upper half of the bits and one with the lower half: two
fingerprints that differ in k bits differ in at most k/2 bits of one half, and
each walk allows only that many in its first half.

Subtrees are blocks of bounded size, and each pair of blocks is one task. A
task keeps groups, not links: once two subtrees lie in one group, the pair is
dropped. So a large group of near copies costs no list of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlens.llm.components import connected_components
from slotlens.llm.storage import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BITS = 64
HALF = BITS // 2
BLOCK = 1 << 15
MOST_BLOCKS = 4096
PAIRS_AT_ONCE = 1 << 18
SHINGLES_AT_ONCE = 1 << 16

# Counting how often each value of each of the eight hash bytes occurs is faster than counting bits.
BYTE_PLACE = np.arange(BITS // 8, dtype=np.uint16) << 8
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit by bit the majority among the hashes of all shingles; 0 without words.

    Words are separated by white space and lower-cased in A-Z. A text shorter
    than a shingle is one shingle.
    """
    line = b" ".join(text.lower().split())
    if not line:
        return 0
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
    starts, ends = [0, *(s + 1 for s in spaces)], [*spaces, len(line)]
    ends = ends[shingle_words - 1:] or ends[-1:]
    bytes_seen, digest = np.zeros((BITS // 8) << 8, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = [digest(line[a:b], SEED) for a, b in zip(starts[i:i + SHINGLES_AT_ONCE], ends[i:i + SHINGLES_AT_ONCE])]
        values = np.array(hashes, np.uint64).astype(">u8").view(np.uint8).reshape(-1, BITS // 8)
        bytes_seen += np.bincount((values + BYTE_PLACE).ravel(), minlength=len(bytes_seen))
    ones = bytes_seen.reshape(-1, 256) @ BITS_OF_BYTE
    return int.from_bytes(np.packbits(ones.ravel() * 2 > len(ends)).tobytes(), "big")


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`documents` without its text, with the fingerprint as a signed long `print`."""
    columns = [c for c in documents.columns if c.lower() not in ("text", "print")]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                            F.col("text").cast("binary").alias("text"))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(prints.view(np.int64))], ["row", "print"])

    return rows.mapInArrow(add, rows.select("row").schema.add("print", "long")).select("row.*", "print")


def merge_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unites the groups of a[i] and b[i] for all i. group[x] is the lowest member of x's group."""
    while True:
        ga, gb = group[a], group[b]
        apart = ga != gb
        if not apart.any():
            return group
        a, b, ga, gb = a[apart], b[apart], ga[apart], gb[apart]
        np.minimum.at(group, np.maximum(ga, gb), np.minimum(ga, gb))
        while (up := group[group]).tobytes() != group.tobytes():
            group = up


def trie_groups(prints: np.ndarray, second: int, max_bits: int, half_bits: int) -> np.ndarray:
    """Groups of linked fingerprints, as the index of each group's first member.

    `prints` is a sorted block, or two sorted blocks one after the other, of
    which the second begins at `second` (0: a single block, joined with itself).
    """
    group = np.arange(len(prints))
    zeros: dict[int, np.ndarray] = {}

    def middle(low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
        """Where the ranges' second halves begin, in which the bit is set."""
        if bit not in zeros:
            is_zero = (prints >> np.uint64(BITS - 1 - bit)) & np.uint64(1) == 0
            zeros[bit] = np.concatenate([[0], np.cumsum(is_zero)])
        return low + zeros[bit][high] - zeros[bit][low]

    root = [0, len(prints), 0, len(prints), 0] if not second else [0, second, second, len(prints), 0]
    waiting = [(0, np.array([root]).T)]
    changes = np.arange(len(prints))
    while waiting:
        bit, pairs = waiting.pop()
        a0, a2, b0, b2, differ = pairs
        together = ((group[a0] == group[b0]) & (changes[a2 - 1] == changes[a0]) & (changes[b2 - 1] == changes[b0]))
        pairs = pairs[:, ~together]
        a0, a2, b0, b2, differ = pairs
        few = ((a2 - a0) * (b2 - b0) <= 16) | (bit == BITS)
        if few.any():
            f0, f2, g0, g2, _ = pairs[:, few]
            wide, number = g2 - g0, (f2 - f0) * (g2 - g0)
            at = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            x = np.repeat(f0, number) + at // np.repeat(wide, number)
            y = np.repeat(g0, number) + at % np.repeat(wide, number)
            near = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
            if near.any():
                group = merge_groups(group, x[near], y[near])
                changes = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
            a0, a2, b0, b2, differ = pairs = pairs[:, ~few]
        if not pairs.size:
            continue
        a1, b1 = middle(a0, a2, bit), middle(b0, b2, bit)
        other = (a0 != b0) | (a2 != b2)  # a node with itself has one mixed pair of children, not two
        below = np.concatenate([
            np.array([a0, a1, b1, b2, differ + 1]), np.array([a1, a2, b0, b1, differ + 1])[:, other],
            np.array([a0, a1, b0, b1, differ]), np.array([a1, a2, b1, b2, differ])], axis=1)
        within = below[4] <= (half_bits if bit < HALF else max_bits)
        below = below[:, within & (below[1] > below[0]) & (below[3] > below[2])]
        waiting += [(bit + 1, below[:, i:i + PAIRS_AT_ONCE]) for i in range(0, below.shape[1], PAIRS_AT_ONCE)]
    return group


def subtrees(prints: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Cuts sorted distinct fingerprints at the highest bit in which they differ until none exceeds `most`."""
    if len(prints) <= most:
        if len(prints):
            yield prints
        return
    top = int(prints[0] ^ prints[-1]).bit_length() - 1
    cut = int(np.searchsorted(prints, prints[-1] >> np.uint64(top) << np.uint64(top)))
    yield from subtrees(prints[:cut], most)
    yield from subtrees(prints[cut:], most)


def fill_subtrees(first: np.ndarray, last: np.ndarray, counts: np.ndarray, most: int,
                  low: int = 0, high: int | None = None) -> Iterator[tuple[int, int]]:
    """Runs (low, high) of sorted blocks that lie in one subtree and hold `most` fingerprints together, or a single block.

    How many blocks are joined with each other thus depends on the number of
    fingerprints alone, however many partitions Spark dealt them to.
    """
    high = len(first) if high is None else high
    if high - low <= 1 or counts[low:high].sum() <= most:
        if high > low:
            yield low, high
        return
    top = int(first[low] ^ last[high - 1]).bit_length() - 1
    cut = low + int(np.searchsorted(first[low:high], last[high - 1] >> np.uint64(top) << np.uint64(top)))
    cut = min(cut, high - 1)  # the last block may lie on both sides
    yield from fill_subtrees(first, last, counts, most, low, cut)
    yield from fill_subtrees(first, last, counts, most, cut, high)


def turned(prints: np.ndarray, by: int) -> np.ndarray:
    """The same fingerprints with their bits rotated."""
    return prints << np.uint64(by) | prints >> np.uint64(BITS - by) if by else prints


def near_blocks(first: np.ndarray, last: np.ndarray, half_bits: int) -> Iterator[tuple[int, int]]:
    """Pairs of blocks whose common prefixes leave room for a link; blocks are given by their ends."""
    free = np.array([int(x).bit_length() for x in first ^ last])
    for i in range(len(first)):
        open_bits = np.maximum(np.maximum(free[i], free[i:]), HALF)
        apart = (first[i] ^ first[i:]) >> np.minimum(open_bits, BITS - 1).astype(np.uint64)
        apart[open_bits == BITS] = 0
        for j in np.flatnonzero(np.bitwise_count(apart) <= half_bits):
            yield i, i + int(j)


def trie_links(prints: DataFrame, count: int, turn: int, max_bits: int, half_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `max_bits` whose first half, after turning, is near too."""
    size = max(BLOCK, count // MOST_BLOCKS)
    order = (F.shiftleft("print", turn).bitwiseOR(F.shiftrightunsigned("print", BITS - turn)) if turn else F.col("print"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        blocks = list(subtrees(np.sort(turned(np.concatenate(own), turn)), size)) if own else []
        for b in blocks:
            yield pa.RecordBatch.from_arrays([pa.array([b[0]]).view(pa.int64()), pa.array([b[-1]]).view(pa.int64()),
                                              pa.array([b.tobytes()], pa.binary())], ["first", "last", "prints"])

    blocks = stored(prints.repartitionByRange(count // (4 * size) + 1, order)
                    .mapInArrow(pack, "first long, last long, prints binary"), "trie-blocks")
    ends = blocks.select("first", "last", F.octet_length("prints").cast("long")).toPandas().to_numpy(np.int64)
    ends = ends.view(np.uint64)  # a few times MOST_BLOCKS, or a row per partition
    ends = ends[np.argsort(ends[:, 0])]
    runs = np.array(list(fill_subtrees(ends[:, 0], ends[:, 1], ends[:, 2] // 8, size)), np.int64).reshape(-1, 2)
    first, last = ends[runs[:, 0], 0], ends[runs[:, 1] - 1, 1]
    own_run = np.repeat(first, runs[:, 1] - runs[:, 0])
    leads = prints.sparkSession.createDataFrame(
        list(zip(ends[:, 0].astype(np.int64).tolist(), own_run.astype(np.int64).tolist(), strict=True)), "first long, lead long")
    blocks = stored(blocks.join(leads, "first").groupBy(F.col("lead").alias("first"))
                    .agg(F.collect_list("prints").alias("prints")), "trie-blocks")
    starts = first.astype(np.int64).tolist()
    pairs = [(starts[i], starts[j]) for i, j in near_blocks(first, last, half_bits)]
    schema = "first long, other long"
    tasks = (prints.sparkSession.createDataFrame(pairs, schema)
             .join(blocks.select("first", F.col("prints").alias("a")), "first")
             .join(blocks.select(F.col("first").alias("other"), F.col("prints").alias("b")), "other")
             .select(F.when(F.col("first") != F.col("other"), F.col("a")).alias("a"), "b")
             .repartition(max(1, len(pairs))))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("a"), batch.column("b"), strict=True):
                a, b = (np.sort(np.frombuffer(b"".join(x.as_py() or []), np.uint64)) for x in (a, b))
                own = np.concatenate([a, b])
                group = trie_groups(own, len(a), max_bits, half_bits)
                tied = np.flatnonzero(group != np.arange(len(own)))
                back = turned(own, BITS - turn if turn else 0).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(back[tied]), pa.array(back[group[tied]])], ["a", "b"])

    return tasks.mapInArrow(link, "a long, b long")


def group_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(print, root): each distinct fingerprint with its group's, for all that chains of near fingerprints connect."""
    count = prints.count()
    first, second = max_bits // 2, max_bits - max_bits // 2 - 1
    links = trie_links(prints, count, 0, max_bits, first)
    if second >= 0:
        links = links.unionByName(trie_links(prints, count, HALF, max_bits, second))
    roots = connected_components(stored(links, "trie-links")).withColumnRenamed("node", "print")
    return prints.join(roots, "print", "left").select("print", F.coalesce("root", "print").alias("root"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`documents` without its text, with `print`, `root` and `component_id`, the lowest doc_id of the row's group.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay. A group whose ids are all null has a null component_id,
    and groups that share their lowest doc_id share the component_id; only
    `root`, a fingerprint of the group, tells all groups apart.
    """
    rows = stored(with_fingerprints(documents, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = stored(group_fingerprints(prints.select("print"), max_bits), "fingerprint-groups")
    # Stored, so that the join with it can split the fingerprints of a large group over tasks.
    firsts = stored(prints.join(roots, "print").groupBy("root").agg(F.min("first_doc").alias("component_id")), "group-firsts")
    groups = stored(roots.join(firsts, "root"), "document-groups")
    return rows.join(groups, "print")


def document_components(documents: DataFrame) -> DataFrame:
    """One row per document: its fingerprint in hexadecimal digits and the lowest doc_id of its group."""
    return near_duplicates(documents.select("doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group: that with the lowest doc_id, and only one of repeated rows.

    Of rows with the same doc_id in one group, the one with the lowest hash of its columns stays.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    marked = documents.select(F.struct(*columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64(*columns).alias("mark"))
    groups = near_duplicates(marked.select(F.col("id").alias("doc_id"), "mark", F.col("row.text").alias("text")))
    chosen = groups.groupBy("root").agg(
        F.min_by(F.struct("doc_id", "mark"), F.struct(F.col("doc_id").isNull(), "doc_id", "mark")).alias("kept"))
    kept = chosen.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.mark").alias("kept_mark"))
    same = marked["id"].eqNullSafe(kept["kept_id"]) & (marked["mark"] == kept["kept_mark"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["id", "mark"]).select("row.*")
