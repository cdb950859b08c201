"""Deduplication and exact rounding against plain Python versions on generated rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from slotlens.functions import measures as M
from slotlens.operators.cleaning import dedupe_bookings
from slotlens.schemas import APPOINTMENTS_RAW
from pyspark.sql import types as T


def _feed(seed: int, groups: int):
    """Made-up raw rows: duplicate groups of 1-4 rows that differ in fee, payment and status."""
    rng = random.Random(seed)
    rows = []
    for g in range(groups):
        key = (g % 50 if rng.random() < 0.9 else None, rng.choice([1, 2, 3, None]),
               rng.choice([10, 11, None]),
               rng.choice([dt.datetime(2025, 1, 1, 9, 0), dt.datetime(2025, 1, 2, 9, 0), None]))
        for _ in range(rng.randint(1, 4)):
            rows.append(key + (
                rng.choice(["attended", "No Show", None, ""]),
                rng.choice([None, "illness", " illness "]),
                rng.choice(["paid", " ", "", None, "pending"]),
                rng.choice([None, Decimal("10.00"), Decimal("9.50")]),
                rng.choice(["web", None, "app"])))
    return rows


def _python_best(rows):
    def pref(r):
        status, reason, payment, fee, channel = r[4:]
        blank = payment is None or payment.strip(" ") == ""
        nl = lambda v: (v is None, v if v is not None else "")  # NULLs last
        return (fee is None, blank, nl(status), nl(reason), nl(payment),
                (fee is None, fee if fee is not None else 0), nl(channel))
    best = {}
    for r in rows:
        k = r[:4]
        if k not in best or pref(r) < pref(best[k]):
            best[k] = r
    return Counter(best.values())


def test_dedupe_matches_python(spark):
    rows = _feed(seed=11, groups=400)
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in APPOINTMENTS_RAW.fields])
    df = spark.createDataFrame(rows, nullable).repartition(5)
    got = Counter(tuple(r) for r in dedupe_bookings(df).collect())
    assert got == _python_best(rows)


def test_rates_round_half_away_from_zero_exactly(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(-5000, 5000), rng.randint(1, 5000)) for _ in range(3000)]
    pairs += [(57, 800), (1, 8), (-1, 8), (5, 0), (0, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [(r.n, r.d, r.q) for r in df.select("n", "d", M.count_ratio(F.col("n"), F.col("d")).alias("q")).collect()]
    for n, d, q in got:
        if d == 0:
            assert q is None
        else:
            assert q == (Decimal(n) / Decimal(d)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
