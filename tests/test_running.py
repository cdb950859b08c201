"""Running totals against plain Python, with a group that spreads over several partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from slotlens.operators.running import running_totals


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_totals_cover_all_earlier_rows_of_the_group(spark, partitions):
    draw = random.Random(partitions)
    # Half of all rows belong to group 5; one group is NULL.
    rows = [(draw.choice([5, 5, 5, 5, 1, 2, 9, None]), at, draw.choice([None, 1, 2, 3])) for at in range(900)]
    events = spark.createDataFrame(rows, "key int, at int, n int")
    found = running_totals(events, ["key"], [F.col("at")], {
        "total": (F.sum, F.col("n")), "least": (F.min, F.col("n")), "last": (F.max, F.when(F.col("n") == 2, F.col("at")))}, partitions)
    got = {r.at: (r.key, r.total, r.least, r["last"]) for r in found.collect()}
    assert len(got) == len(rows)
    for key, at, _ in rows:
        seen = [(t, n) for k, t, n in rows if k == key and t <= at and n is not None]
        assert got[at] == (key, sum(n for _, n in seen), min((n for _, n in seen), default=None),
                           max((t for t, n in seen if n == 2), default=None))


def test_an_empty_table(spark):
    events = spark.createDataFrame([], "key int, at int")
    assert running_totals(events, ["key"], [F.col("at")], {"total": (F.sum, F.col("at"))}).collect() == []
