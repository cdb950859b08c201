"""Global row numbers and ranks without moving an unbounded number of rows into one task.

A window with no PARTITION BY sorts all its rows in a single task. Instead, the
rows are range-partitioned on the sort order and checkpointed, so each row's
partition is fixed; every partition numbers its own rows, and partition offsets
come from the per-partition counts, one small row per partition. Ranks (ties
share a rank, gaps follow) are row positions of the first row of each distinct
value, computed the same way over the distinct values with their counts as
weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlens.sources.workspace import shared_folder


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def rows_before(df: DataFrame, order: Sequence[Column], weight: Column | None = None,
                name: str = "_before", partitions: int | None = None) -> DataFrame:
    """`df` with `name` = total weight (1 per row by default) of the rows sorted before each row.

    `order` should be a total order; rows equal under it are numbered in an
    arbitrary but fixed order.
    """
    shared_folder(df.sparkSession)
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    placed = (df.withColumn("_w", w)
              .repartitionByRange(_partitions(df, partitions), *order)
              .withColumn("_p", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = placed.groupBy("_p").agg(F.sum("_w").alias("_t"))
    offsets = totals.select("_p", F.coalesce(
        F.sum("_t").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    local = F.sum("_w").over(Window.partitionBy("_p").orderBy(*order)
                             .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("_local", F.coalesce(local, F.lit(0)))
            .join(F.broadcast(offsets), "_p")
            .withColumn(name, F.col("_off") + F.col("_local"))
            .drop("_w", "_p", "_t", "_off", "_local"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str,
                      partitions: int | None = None) -> DataFrame:
    """1..n in `order` (made total by the caller's tie-breakers)."""
    numbered = rows_before(df, order, name="_before", partitions=partitions)
    return numbered.withColumn(name, (F.col("_before") + 1).cast("int")).drop("_before")


def global_rank(df: DataFrame, value: str, descending: bool, name: str,
                partitions: int | None = None) -> DataFrame:
    """SQL RANK() over `value`: 1 + the number of rows with a value ordered before it.

    NULL values sort last and share one rank.
    """
    col = F.col(value)
    order = [col.desc_nulls_last() if descending else col.asc_nulls_last()]
    shared_folder(df.sparkSession)
    df = df.checkpoint(eager=True)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    firsts = rows_before(counts, order, weight=F.col("_n"), name="_before", partitions=partitions)
    ranks = firsts.select(F.col(value).alias("_v"), (F.col("_before") + 1).cast("int").alias(name))
    return (df.join(ranks, df[value].eqNullSafe(ranks["_v"]), "inner").drop("_v"))
