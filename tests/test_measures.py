"""Exact rounding, NULL semantics and volume gates of the measures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from slotlens.functions import measures as M
from slotlens.operators import analyses as A
from slotlens.operators import kpis as K
from slotlens.operators import opportunities as O

D = Decimal


def test_ratio_rounds_exact_ties_half_away_from_zero(spark):
    df = spark.createDataFrame([(57, 800), (1, 8), (-1, 8), (5, 0), (None, 3)], "n long, d long")
    got = df.select(M.count_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    # 57/800 = 0.07125 exactly, which a double rounds down to 0.0712.
    assert [r.r for r in got] == [D("0.0713"), D("0.1250"), D("-0.1250"), None, None]


def test_average_rounds_negative_half_away_from_zero(spark):
    df = spark.createDataFrame([(-3, 2), (3, 2), (1, 3)], "s long, c long")
    got = df.select(M.ratio(F.col("s").cast("decimal(20,0)"), F.col("c"), 1).alias("r")).collect()
    assert [r.r for r in got] == [D("-1.5"), D("1.5"), D("0.3")]


def _clean_groups(spark, sizes):
    rows = []
    aid = 0
    for key, (n, no_shows) in sizes.items():
        for i in range(n):
            aid += 1
            rows.append((aid, key, "Clinic", "Monday", "morning", 1 if i < no_shows else 0,
                         D("10.00") if i < no_shows else D("0.00")))
    return spark.createDataFrame(
        rows, "appointment_id long, specialty_name string, clinic_name string, weekday_name string, "
              "time_block string, is_no_show int, revenue_lost decimal(8,2)")


def test_no_show_ranking_gate_at_80(spark):
    clean = _clean_groups(spark, {"A": (79, 10), "B": (80, 8), "C": (81, 9)})
    rows = A.no_show_ranking(clean).collect()
    assert [(r.specialty_name, r.appointments, r.no_show_rank) for r in rows] == [("C", 81, 1), ("B", 80, 2)]


def test_no_show_by_time_gate_at_100(spark):
    clean = _clean_groups(spark, {"A": (99, 1)}).union(
        _clean_groups(spark, {"B": (100, 1)}).withColumn("weekday_name", F.lit("Friday")))
    rows = A.no_show_by_time(clean).collect()
    assert [(r.weekday_name, r.appointments) for r in rows] == [("Friday", 100)]


def test_ranks_share_ties_with_gaps(spark):
    clean = _clean_groups(spark, {"A": (100, 10), "B": (100, 10), "C": (100, 5)})
    rows = A.leakage_ranking(clean).collect()
    assert sorted((r.specialty_name, r.leakage_rank) for r in rows) == [("A", 1), ("B", 1), ("C", 3)]


def _fact_rows(spark, doctors):
    """Slot fact rows: per doctor, (available slots, booked available slots)."""
    rows = []
    sid = 0
    for doc, (available, booked) in doctors.items():
        for i in range(available):
            sid += 1
            is_booked = 1 if i < booked else 0
            rows.append((sid, doc, f"Dr {doc}", "Alpha", 1, "Heart", D("100.00"), 1,
                         is_booked, 1 - is_booked, sid if is_booked else None))
    return spark.createDataFrame(
        rows, "slot_id long, doctor_id long, doctor_name string, clinic_name string, "
              "specialty_id long, specialty_name string, standard_fee decimal(8,2), is_available int, "
              "is_booked int, is_unused int, appointment_id long")


def test_doctor_gate_at_120_and_utilization_gate_at_065(spark):
    fact = _fact_rows(spark, {1: (119, 10), 2: (120, 78), 3: (200, 130), 4: (10000, 6499)})
    for col in ("is_attended", "is_no_show", "is_cancelled", "is_late_cancelled", "wait_time_days",
                "booking_lead_days", "revenue_lost"):
        fact = fact.withColumn(col, F.lit(None).cast("int" if col != "revenue_lost" else "decimal(8,2)"))
    util = K.doctor_utilization(fact)
    rates = {r.doctor_id: r.utilization_rate for r in util.collect()}
    assert rates == {2: D("0.6500"), 3: D("0.6500"), 4: D("0.6499")}
    opps = O.utilization_opportunities(util).collect()
    assert [(r.business_issue, r.priority_score) for r in opps] == [
        ("Dr 4 utilization at Alpha", D("350100.0000"))]
