"""Hand-computed results on the edge fixture."""

from __future__ import annotations

from decimal import Decimal

import pytest

from slotlens.operators import analyses as A
from slotlens.operators import kpis as K
from slotlens.operators.cleaning import appointments_clean
from slotlens.operators.facts import slot_fact
from tests.fixtures import edge_tables

D = Decimal


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


def test_clean_rows(tables):
    rows = appointments_clean(tables).orderBy("appointment_id").collect()
    got = [(r.appointment_id, r.appointment_status, r.cancellation_reason, r.payment_status,
            r.source_channel, r.expected_fee, r.booking_lead_days, r.time_block, r.revenue_lost)
           for r in rows]
    assert got == [
        (101, "no_show", "not_applicable", "unknown", "web", D("210.00"), 1, "morning", D("210.00")),
        (102, "attended", "not_applicable", "paid", "phone", D("190.00"), 10, "afternoon", D("0.00")),
        (103, "late_cancelled", "illness", "unknown", "walk_in", D("100.00"), 7, "afternoon", D("100.00")),
        (104, "cancelled", "not_applicable", "refunded", "unknown", D("200.00"), 30, "morning", D("0.00")),
        (105, "no_show", "not_applicable", "unpaid", "mobile_app", D("205.50"), 2, "morning", D("205.50")),
        (106, "unknown", "not_applicable", "unknown", "unknown", D("95.00"), -1, "afternoon", D("0.00")),
        (107, "no_show", "not_applicable", "unpaid", "walk_in", D("100.00"), 0, "morning", D("100.00")),
    ]
    flags = {r.appointment_id: (r.is_no_show, r.is_cancelled, r.is_late_cancelled, r.is_attended)
             for r in rows}
    assert flags[103] == (0, 1, 1, 0)
    assert flags[104] == (0, 1, 0, 0)
    assert flags[106] == (0, 0, 0, 0)


def test_fact_rows(tables):
    fact = slot_fact(tables)
    assert fact.count() == 10
    by_slot = {}
    for r in fact.collect():
        by_slot.setdefault(r.slot_id, []).append(r)
    assert len(by_slot[7]) == 2
    assert by_slot[4][0].time_block == "evening" and by_slot[4][0].is_unused == 1
    assert by_slot[6][0].is_unused == 0 and by_slot[6][0].is_booked == 0
    assert by_slot[8][0].is_booked == 1 and by_slot[8][0].is_available == 0
    assert by_slot[5][0].appointment_id is None and by_slot[5][0].is_no_show is None


def test_monthly_kpis(tables):
    rows = K.monthly_kpis(slot_fact(tables)).orderBy("month_start").collect()
    got = [(str(r.month_start), r.total_slots, r.available_slots, r.booked_slots, r.unused_slots,
            r.no_show_appointments, r.no_show_rate, r.utilization_rate, r.avg_wait_time_days,
            r.revenue_leakage, r.revenue_leakage_mom_change) for r in rows]
    assert got == [
        ("2025-01-01", 4, 4, 3, 1, 1, D("0.3333"), D("0.7500"), D("6.0"), D("310.00"), None),
        ("2025-02-01", 2, 1, 0, 1, None, None, D("0.0000"), None, None, None),
        ("2025-04-01", 3, 2, 3, 0, 1, D("0.3333"), D("1.5000"), D("10.3"), D("205.50"), None),
        ("2025-06-01", 1, 1, 1, 0, 1, D("1.0000"), D("1.0000"), D("0.0"), D("100.00"), D("-0.5134")),
    ]


def test_kpi_overview(tables):
    r = A.kpi_overview(slot_fact(tables)).first()
    assert (r.total_appointments, r.attended_appointments, r.no_show_rate, r.cancellation_rate,
            r.utilization_rate, r.avg_wait_time_days, r.avg_booking_lead_days, r.revenue_leakage) == (
        7, 1, D("0.4286"), D("0.2857"), D("0.8750"), D("7.0"), D("7.0"), D("615.50"))


def test_leakage_ranking(tables):
    rows = A.leakage_ranking(appointments_clean(tables)).collect()
    assert [(r.specialty_name, r.clinic_name, r.revenue_leakage, r.leakage_rank) for r in rows] == [
        ("Heart", "Alpha", D("415.50"), 1), ("Skin", "Beta", D("200.00"), 2)]
