"""Shards of equal size from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of `ring_slots` slots. A row
hashes to a slot and belongs to the first virtual node at or after it. No shard
takes more than its bound: the rows that a full shard cannot take continue
clockwise to the next virtual node whose shard has room. Most rows therefore
stay with the shard that their key alone would choose, and adding a shard moves
few of them.

The walk round the ring needs only the number of rows per slot, a table whose
size is a parameter and not a function of the data. It yields, for each slot,
which ranks of its rows go to which shard; rows find theirs by a rank within
their slot, so no task ever holds more than a slot's rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlens.llm.storage import stored


def virtual_nodes(shards: int, nodes_per_shard: int, ring_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Ring slots of all virtual nodes, ascending, and the shard that each belongs to.

    A shard's nodes depend on its number alone, so they stay when shards are added.
    """
    def slot(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "little") % ring_slots

    nodes = sorted((slot(s, v), s) for s in range(shards) for v in range(nodes_per_shard))
    return np.array([n[0] for n in nodes]), np.array([n[1] for n in nodes])


def load_bounds(rows: int, shards: int, slack: float) -> list[int]:
    """The most rows each shard may take; without slack they add up to `rows` exactly."""
    if slack == 0:
        return [rows // shards + (s < rows % shards) for s in range(shards)]
    return [int(np.ceil(rows / shards * (1 + slack)))] * shards


def walk_ring(rows_per_slot: dict[int, int], shards: int, nodes_per_shard: int,
              ring_slots: int, slack: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Yields (ring slot, first rank, end rank, shard, position in the shard of the first rank)."""
    node_slots, node_shards = virtual_nodes(shards, nodes_per_shard, ring_slots)
    room = load_bounds(sum(rows_per_slot.values()), shards, slack)
    filled = [0] * shards

    def place(slot: int, rank: int, rows: int, shard: int) -> tuple[int, int, int, int, int]:
        taken = min(rows, room[shard])
        piece = (slot, rank, rank + taken, shard, filled[shard])
        room[shard] -= taken
        filled[shard] += taken
        return piece

    # Own rows come first; what overflows then looks for room clockwise.
    overflow = []
    for slot, rows in sorted(rows_per_slot.items()):
        node = int(np.searchsorted(node_slots, slot)) % len(node_slots)
        piece = place(slot, 0, rows, int(node_shards[node]))
        if piece[2]:
            yield piece
        if piece[2] < rows:
            overflow.append((slot, piece[2], rows, node))
    for slot, rank, rows, node in overflow:
        while rank < rows:
            node = (node + 1) % len(node_slots)
            shard = int(node_shards[node])
            if room[shard]:
                piece = place(slot, rank, rows - rank, shard)
                rank = piece[2]
                yield piece


def ring_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0,
                nodes_per_shard: int = 64, ring_slots: int = 1 << 16) -> DataFrame:
    """`rows` with the added columns `shard` (int) and `slot` (long, gapless from 0 in each shard).

    Without slack, shard sizes differ by one row at most; with slack e, a shard
    takes up to (1 + e) times the mean and fewer rows leave their own shard.
    Rows with a null key are placed by their other values. Repeated rows and
    rows of equal key each count and get slots of their own. Columns named like
    the added ones are replaced. An empty table gives an empty result.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    values = F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in columns])
    placed = rows.select(*[F.col(f"`{c}`").alias(f"v_{i}") for i, c in enumerate(columns)],
                         F.coalesce(F.when(F.col(f"`{key}`").isNotNull(), F.xxhash64(F.col(f"`{key}`"))),
                                    values).alias("position"), values.alias("tie"))
    placed = placed.withColumn("ring_slot", F.pmod("position", F.lit(ring_slots)).cast("int"))
    counts = {r[0]: r[1] for r in placed.groupBy("ring_slot").count().collect()}  # ring_slots rows at most
    pieces = rows.sparkSession.createDataFrame(
        list(walk_ring(counts, shards, nodes_per_shard, ring_slots, slack)),
        "ring_slot int, first long, end long, shard int, base long")
    in_slot = Window.partitionBy("ring_slot").orderBy("position", "tie")
    ranked = placed.withColumn("rank", F.row_number().over(in_slot) - F.lit(1))
    return (ranked.join(F.broadcast(pieces), "ring_slot")  # at most ring_slots + shards * nodes rows
            .where("rank >= first and rank < end")
            .select(*[F.col(f"v_{i}").alias(c) for i, c in enumerate(columns)], "shard",
                    (F.col("base") + F.col("rank") - F.col("first")).alias("slot")))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """One row per document with its size, checksum and place, under the law of equal row counts.

    size: UTF-8 bytes of the text (null: none) plus 8 for its id. text_crc32 is
    that of an empty text for a null. grown_shard is null, because with bounded
    loads a row's shard does not follow from its id alone.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = ring_shards(stored(narrow, "shard-sizes"), "doc_id", shards)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
