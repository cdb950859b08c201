"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.llm.storage import stored


def _lowest(links: DataFrame, name: str) -> DataFrame:
    """The lowest `b` of each `a`. Stored, so that a join with it can split the rows of a hub over tasks."""
    return stored(links.groupBy("a").agg(F.min("b").alias("low")), name)


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either has links to it or a single link from it."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("out")))).alias("x"))
    tangled = ends.groupBy("x.node").agg(F.sum("x.out").alias("out"), F.count("*").alias("all"))
    return tangled.where("out > 1 or (out = 1 and all > 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b) but the roots; root is the lowest node of its component.

    Alternates two steps until every component is a star. The first ties each
    node's higher neighbours to its lowest one, the second does the same with
    its lower neighbours. The number of rounds grows with the logarithm of the
    diameter, and the number of links never grows.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = stored(both.join(_lowest(both, "links-low"), "a").where("b > a")
                        .select(F.col("b").alias("a"), F.least("a", "low").alias("b")), "links-high")
        lower = higher.join(_lowest(higher, "links-low"), "a")
        links = stored(lower.select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.*").where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
