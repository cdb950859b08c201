"""Running totals within groups of any size.

A window over a group sorts all its rows in one task, which fails for a group
that holds a large share of the table, such as the shared record of walk-in
patients. Here the rows are range-partitioned by group and order, so a large
group spreads over as many partitions as it needs. Each partition totals its
own rows. What a group has gathered in earlier partitions is carried over; only
the last group of a partition can go on in the next one, so this takes one row
per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlens.sources.workspace import shared_folder

Total = tuple[Callable[[Column], Column], Column]
"""F.sum, F.min or F.max, and the column it is applied to."""


def _combined(kind: Callable[[Column], Column], carried: Column, own: Column) -> Column:
    if kind is F.sum:
        return F.coalesce(carried, F.lit(0)) + F.coalesce(own, F.lit(0))
    return F.least(carried, own) if kind is F.min else F.greatest(carried, own)


def running_totals(events: DataFrame, key: Sequence[str], order: Sequence[Column], totals: dict[str, Total],
                   partitions: int | None = None) -> DataFrame:
    """`events` with each of `totals` over the rows of the same key up to and including the row itself, in `order`.

    NULL inputs count for nothing. Rows equal in `order` are taken in an
    arbitrary but fixed order, so let it tell apart rows that must not see each
    other. `events` is read twice, once to find the partitions' bounds.
    """
    spark = events.sparkSession
    shared_folder(spark)
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    placed = (events.withColumns({f"_in_{name}": column for name, (_, column) in totals.items()})
              .withColumn("_key", F.struct(*key))
              .repartitionByRange(count, "_key", *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))

    edges = placed.groupBy("_part").agg(F.min("_key").alias("_first"), F.max("_key").alias("_last"))
    ends = (placed.join(F.broadcast(edges), "_part").where(F.col("_key").eqNullSafe(F.col("_last")))
            .groupBy("_part", "_first", "_last").agg(*[kind(F.col(f"_in_{name}")).alias(name) for name, (kind, _) in totals.items()]))
    so_far = Window.partitionBy("_last").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    summed = ends.select("_part", "_first", "_last", *[kind(F.col(name)).over(so_far).alias(name) for name, (kind, _) in totals.items()])
    previous = Window.orderBy("_part")
    carried = summed.select("_part", "_first", F.lag("_last").over(previous).alias("_before"),
                            *[F.lag(name).over(previous).alias(f"_carried_{name}") for name in totals])
    carried = carried.where(F.col("_before").eqNullSafe(F.col("_first"))).drop("_before")

    local = Window.partitionBy("_part", "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = placed.withColumns({f"_own_{name}": kind(F.col(f"_in_{name}")).over(local) for name, (kind, _) in totals.items()})
    joined = own.join(F.broadcast(carried), (own["_part"] == carried["_part"]) & own["_key"].eqNullSafe(carried["_first"]), "left")
    return joined.select(*[own[c] for c in events.columns], *[
        _combined(kind, F.col(f"_carried_{name}"), F.col(f"_own_{name}")).alias(name) for name, (kind, _) in totals.items()])
