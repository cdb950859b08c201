"""Distributed row numbers and ranks equal the window functions they replace."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from slotlens.operators.ranking import global_rank, global_row_number


def _values(spark):
    # Made-up scores with many ties, a NULL and more distinct values than partitions.
    return spark.range(2000).select(
        F.col("id"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.pmod(F.col("id") * 7919, F.lit(37)))
        .cast("decimal(10,4)").alias("score"))


def test_row_number_matches_window(spark):
    df = _values(spark)
    order = [F.col("score").desc_nulls_last(), F.col("id")]
    got = {r.id: r.n for r in global_row_number(df, order, "n", partitions=7).collect()}
    want = {r.id: r.n for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_rank_matches_window_with_ties_and_nulls(spark):
    df = _values(spark)
    for descending in (True, False):
        col = F.col("score").desc_nulls_last() if descending else F.col("score").asc_nulls_last()
        got = {r.id: r.r for r in global_rank(df, "score", descending, "r", partitions=5).collect()}
        want = {r.id: r.r for r in df.withColumn("r", F.rank().over(Window.orderBy(col))).collect()}
        assert got == want


def test_single_partition_and_empty_input(spark):
    df = _values(spark).limit(10)
    assert sorted(r.n for r in global_row_number(df, [F.col("id")], "n", partitions=1).collect()) == list(range(1, 11))
    assert global_row_number(df.limit(0), [F.col("id")], "n").count() == 0
    assert sorted(r.n for r in global_row_number(df, [F.col("id")], "n").collect()) == list(range(1, 11))
