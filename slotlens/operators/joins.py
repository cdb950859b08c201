"""Joining facts to a dimension table that is unique on its key, safely at any size.

A dimension small enough is broadcast, after a count of its rows. A larger one is joined by
shuffle, but a key held by a large share of the facts (the shared walk-in
patient record, the telehealth doctor pool) would put all its rows in one
task. Such hot keys are found first: the most frequent keys of the fact side's
key column, counted with map-side combining. A hot key holds `hot_rows` rows or
more, so there are at most as many as the facts have rows, divided by that
number. The rows of a hot key are dealt into shares of about `hot_rows` rows,
each joined by a task of its own; its dimension row is repeated for each share.
The facts are computed and shuffled once. No row is dropped or duplicated: a
fact row is in one share, and a share has one dimension row.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000
HOT_KEY_ROWS = 1_000_000
# Rows of a large table that one task of a join sorts.
TASK_ROWS = 500_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    return df.count() <= rows


def small_tables(frames: dict[str, DataFrame], limits: dict[str, int] | None = None) -> set[str]:
    """Names of the frames with at most `BROADCAST_ROWS` rows, or their own limit, counted in one job."""
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("name"), "rows") for name, df in frames.items()]
    most = limits or {}
    return {r.name for r in reduce(DataFrame.unionAll, counts).collect() if r["rows"] <= most.get(r.name, BROADCAST_ROWS)}


def dealt_by(df: DataFrame, *keys: str, rows: int) -> DataFrame:
    """`df` with the rows of equal `keys` in one partition, in as many partitions as `rows` rows need.

    Spark merges the partitions of its own shuffles by their compressed size, and
    makes no more of them than its setting says. Either way the rows that a task
    has to sort can grow with the table; those dealt here do not.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(max(least, math.ceil(rows / TASK_ROWS)), *keys)


def hot_keys(keys: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The key values held by at least `min_rows` rows of `keys`, with the number of shares to deal their rows into."""
    counts = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= min_rows).select(key, F.ceil(F.col("_rows") / min_rows).alias("_shares"))


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                key_source: DataFrame | None = None, small: bool | None = None,
                broadcast_rows: int = BROADCAST_ROWS, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """`facts` joined to `dim` on `key` (`inner` or `left`); `dim` holds each key once.

    `key_source` is a cheap DataFrame holding the facts' key column (for example
    the key column of the stored table the facts come from); hot keys are
    counted on it. It defaults to `facts` itself. `small` is the answer of an
    earlier row-count check of `dim`; without it, `dim` is checked here.
    """
    if small is None:
        small = has_at_most(dim, broadcast_rows)
    if small:
        return facts.join(F.broadcast(dim), key, how)
    source = (key_source if key_source is not None else facts).select(key)
    hot = F.broadcast(hot_keys(source, key, hot_rows))
    dealt = F.coalesce(F.pmod(F.xxhash64(*facts.columns), F.col("_shares")), F.lit(0))
    dealt_facts = dealt_by(facts.join(hot, key, "left").select(*facts.columns, dealt.alias("_share")), key, "_share",
                           rows=source.count())
    cold_dim = dim.join(hot, key, "left_anti").withColumn("_share", F.lit(0).cast("bigint"))
    hot_dim = (dim.join(hot, key, "left_semi").join(hot, key)
               .withColumn("_share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_shares") - 1))).drop("_shares"))
    return dealt_facts.join(cold_dim.unionByName(hot_dim), [key, "_share"], how).drop("_share")
