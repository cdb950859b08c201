"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of times the mix takes it. Among
all rates that give every source its target number of words and stay below a
cap, entropy balancing picks those closest to taking each document once (in
relative entropy). They have the form min(cap, exp(lambda * size)) with one
multiplier per source, and the multipliers solve a convex dual problem with
Newton steps. All documents of one source and size share a rate, so each step
is one distributed aggregation over (source, size) counts.

Rates become whole copies size by size, longest documents first. What rounding
gains or loses at one size is made up at the next, so a source misses its
target by about its shortest documents only. Within one size, a hash of the id
decides which documents get the extra copy.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlens.llm.storage import stored
from slotlens.llm.words import SPACE_WORD

WEIGHTS = (3, 1, 2)
BUCKETS = 256
MOST_STEPS = 60
TOLERANCE = 1e-6


def source_targets(source_sizes: DataFrame, share: float, cap: float,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds `target` to rows of (source, source_size).

    Sources in code-point order, null last, weigh `weights` in turn and share
    `share` times all words. No target exceeds `cap` times its source; what is
    cut off is shared again by weight. That ends where every source gets
    min(its limit, level * its weight) for one common level, which is found by
    filling the sources in the order in which they reach their limits.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = source_sizes.select(
        "source", "source_size", (F.col("source_size") * cap).alias("limit"),
        F.get(F.array(*map(F.lit, weights)), (F.row_number().over(turn) - 1) % len(weights)).alias("weight"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = weighted.withColumn("level", level).withColumn("place", F.row_number().over(by_fill))
    first_within = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("place"))
    reached = F.min_by("level", first_within).over(everything)
    return levels.select("source", "source_size",
                         F.coalesce(F.least("limit", reached * F.col("weight")), "limit").alias("target"))


def exact_sum(value: Column) -> Column:
    """A sum that does not depend on the order of its terms, so reruns agree to the last bit."""
    return F.sum(value.cast("decimal(38,9)")).cast("double")


def balanced_rates(cells: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """(source_key, size, documents, rate) for `cells` of (source_key, size, documents).

    Newton's method with bisection as its safeguard: the words taken grow with
    the multiplier, so each step also narrows the interval that holds the root.
    """
    positive = cells.where("size > 0")
    mean = positive.groupBy("source_key").agg((F.sum(F.col("size") * F.col("documents"))
                                               / F.sum("documents")).alias("mean"))
    # At these ends even the shortest document is above, or below, the rate that the target needs.
    root = (targets.join(mean, "source_key")
            .select("source_key", "mean", "target",
                    F.least(F.lit(0.0), F.log(F.greatest("target", F.lit(1e-9)) / F.col("source_size"))
                            * F.col("mean")).alias("low"),
                    (F.log(F.lit(cap)) * F.col("mean")).alias("high"), F.lit(0.0).alias("tilt"),
                    (F.col("target") >= F.col("source_size") * cap).alias("done")))
    root = stored(root.withColumn("tilt", F.when(F.col("done"), F.col("high")).otherwise(F.col("tilt"))), "mix-root")
    x = F.col("size") / F.col("mean")
    free = F.exp(F.col("tilt") * x)
    words = F.col("documents") * F.col("size")
    for _ in range(MOST_STEPS):
        if root.where("not done").isEmpty():
            break
        at = (positive.join(root.where("not done"), "source_key")
              .groupBy("source_key", "mean", "target", "low", "high", "tilt")
              .agg(exact_sum(words * F.least(F.lit(cap), free)).alias("taken"),
                   exact_sum(F.when(free < cap, words * x * free).otherwise(0.0)).alias("slope"))
              .withColumn("error", F.col("taken") - F.col("target"))
              .withColumn("low", F.when(F.col("error") < 0, F.col("tilt")).otherwise(F.col("low")))
              .withColumn("high", F.when(F.col("error") >= 0, F.col("tilt")).otherwise(F.col("high")))
              .withColumn("newton", F.col("tilt") - F.try_divide("error", "slope"))
              .withColumn("done", F.abs("error") <= F.col("target") * TOLERANCE))
        inside = F.coalesce((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.lit(False))
        step = at.select("source_key", "mean", "target", "low", "high",
                         F.when(F.col("done"), F.col("tilt")).when(inside, F.col("newton"))
                         .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "done")
        root = stored(root.where("done").unionByName(step), "mix-root")
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.least(F.lit(cap), free))
    return (cells.join(root.drop("low", "high", "done"), "source_key", "left")
            .select("source_key", "size", "documents", rate.alias("rate")))


def whole_copies(cap: int):
    """Rounds one source's rates to copies per size, carrying the rest to the next shorter size.

    A group holds one row per distinct size, and k distinct sizes need at least
    k * k / 2 words, so a group stays small for any source.
    """
    def rounded(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("size", ascending=False)
        copies, carried = [], 0.0
        for size, documents, rate in zip(cells["size"], cells["documents"], cells["rate"], strict=True):
            wanted = documents * rate + (carried / size if size else 0.0)
            copies.append(min(max(round(wanted), 0), cap * documents))
            carried = (wanted - copies[-1]) * size
        return cells.assign(copies=copies)[["source_key", "size", "documents", "copies"]]
    return rounded


def mixed_copies(sizes: DataFrame, share: float = 1.5, cap: int = 2) -> DataFrame:
    """`sizes` (with doc_id, source, size) and the added source_size, target and copies.

    A column `tie` may tell apart documents of equal id and size.

    Documents without words are taken once. Repeated rows are documents of
    their own. Null ids and null sources are values like any other. An empty
    table gives an empty result.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    mark = F.xxhash64("doc_id", "size", *[c for c in sizes.columns if c == "tie"])
    rows = stored(sizes.withColumn("source_key", key).withColumn("mark", mark)
                  .withColumn("bucket", F.pmod("mark", F.lit(BUCKETS))), "mix-sizes")
    buckets = stored(rows.groupBy("source_key", "size", "bucket").agg(F.count("*").alias("in_bucket")), "mix-buckets")
    cells = buckets.groupBy("source_key", "size").agg(F.sum("in_bucket").alias("documents"))
    source_sizes = rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(source_sizes, share, cap)
                     .withColumn("source_key", key), "mix-targets")
    rates = balanced_rates(cells, targets, cap)
    copies = rates.groupBy("source_key").applyInPandas(
        whole_copies(cap), "source_key string, size long, documents long, copies long")
    before = Window.partitionBy("source_key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = stored(buckets.withColumn("before", F.coalesce(F.sum("in_bucket").over(before), F.lit(0)))
                  .join(copies, ["source_key", "size"])
                  .join(targets.drop("source"), "source_key"), "mix-plan")
    in_bucket = Window.partitionBy("source_key", "size", "bucket").orderBy("mark", "doc_id")
    rank = F.col("before") + F.row_number().over(in_bucket)
    return (rows.join(plan, ["source_key", "size", "bucket"])
            .withColumn("copies", (F.floor(F.col("copies") / F.col("documents"))
                                   + (rank <= F.col("copies") % F.col("documents")).cast("long")))
            .select(*sizes.columns, "source_size", "target", "copies"))


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(SPACE_WORD)), F.lit(0)).cast("long")


def mix_documents(documents: DataFrame) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words the mix takes."""
    sizes = documents.select("doc_id", "source", word_count().alias("size"))
    return mixed_copies(sizes).select("doc_id", "size", "source_size", "target",
                                      (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(documents: DataFrame) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it, maybe never."""
    packed = documents.select("doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("tie"),
                              F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    return (mixed_copies(packed).where("copies > 0")
            .select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row"))
            .select("row.*"))
