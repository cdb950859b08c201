"""Sketch-based estimates against exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from slotlens.operators import analyses as A
from slotlens.operators.cleaning import appointments_clean
from slotlens.tables import load_tables
from tests.conftest import scale_dir


def test_approx_distinct_within_five_percent(spark):
    clean = appointments_clean(load_tables(spark, scale_dir("sf0.01")))
    approx = A.approx_distinct_patients_by_clinic_month(clean)
    exact = (clean.withColumn("month_start", F.trunc("slot_date", "month"))
             .groupBy("clinic_id", "month_start").agg(F.countDistinct("patient_id").alias("exact")))
    for r in approx.join(exact, ["clinic_id", "month_start"]).collect():
        assert abs(r.approx_distinct_patients - r.exact) <= 0.05 * r.exact


def test_wait_quantiles_within_one_percent_of_rank(spark):
    clean = appointments_clean(load_tables(spark, scale_dir("sf0.01")))
    got = {r.specialty_id: r for r in A.wait_time_quantiles_by_specialty(clean).collect()}
    waits = {}
    for r in clean.where("wait_time_days IS NOT NULL").select("specialty_id", "wait_time_days").collect():
        waits.setdefault(r.specialty_id, []).append(r.wait_time_days)
    for sid, values in waits.items():
        values.sort()
        n = len(values)
        assert got[sid].bookings == n
        for q, est in ((0.5, got[sid].p50_wait_days), (0.9, got[sid].p90_wait_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
