"""Opportunity rules, profiles and views on hand-worked rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from slotlens.operators import kpis as K
from slotlens.operators import opportunities as O
from slotlens.operators import profiling as P
from slotlens.operators.facts import slot_fact
from slotlens.plans import jobs
from tests.conftest import scale_dir
from tests.fixtures import edge_tables

D = Decimal

NO_SHOW = ("No-show risk", "Heart no-show rate", "no_show_rate", D("0.5000"), D("415.5000"))
ALPHA = ("Revenue leakage", "Alpha lost revenue", "revenue_leakage", D("415.5000"), D("415.5000"))
BETA = ("Revenue leakage", "Beta lost revenue", "revenue_leakage", D("200.0000"), D("200.0000"))
# Five open slot rows, four of them booked, at 200.00 each.
DOCTOR = ("Low utilization", "Dr One utilization at Alpha", "utilization_rate", D("0.8000"), D("200.0000"))
HEART = ("Patient access", "Heart average waiting time", "avg_wait_time_days", D("10.8000"), D("43.2000"))
SKIN = ("Patient access", "Skin average waiting time", "avg_wait_time_days", D("2.0000"), D("6.0000"))


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def fact(tables):
    return slot_fact(tables).checkpoint()


def rows(df) -> set[tuple]:
    return {tuple(r)[:5] for r in df.collect()}


def test_each_rule_states_issue_value_and_score(fact):
    specialties, clinics = K.specialty_performance(fact), K.clinic_performance(fact)
    assert rows(O.no_show_opportunities(specialties, min_appointments=4)) == {NO_SHOW}
    assert rows(O.no_show_opportunities(specialties, min_appointments=5)) == set()
    assert rows(O.leakage_opportunities(clinics)) == {ALPHA, BETA}
    assert rows(O.access_opportunities(specialties)) == {HEART, SKIN}
    doctors = K.doctor_utilization(fact, min_available=5)
    assert rows(O.utilization_opportunities(doctors, below=0.81)) == {DOCTOR}
    assert rows(O.utilization_opportunities(doctors, below=0.80)) == set()
    assert rows(O.utilization_opportunities(K.doctor_utilization(fact, min_available=6), below=2)) == set()


def test_gates_of_the_stacked_rules(fact):
    everything = {NO_SHOW, ALPHA, BETA, DOCTOR, HEART, SKIN}
    assert rows(O.all_opportunities(fact, min_appointments=4, min_available=5, below=0.81)) == everything
    assert rows(O.all_opportunities(fact, min_appointments=5, min_available=5, below=0.81)) == everything - {NO_SHOW}
    assert rows(O.all_opportunities(fact, min_appointments=4, min_available=6, below=0.81)) == everything - {DOCTOR}
    assert rows(O.all_opportunities(fact, min_appointments=4, min_available=5, below=0.80)) == everything - {DOCTOR}


def test_actions_are_numbered_by_score(fact):
    found = O.all_opportunities(fact, min_appointments=4, min_available=5, below=0.81)
    expected = [(i, *row[:4], O.RECOMMENDATIONS[row[0]]) for i, row in enumerate((NO_SHOW, ALPHA, DOCTOR, BETA, HEART, SKIN), 1)]
    assert [tuple(r) for r in O.action_opportunities(found).orderBy("priority_rank").collect()] == expected
    assert [tuple(r) for r in O.action_shortlist(found, limit=4).collect()] == expected[:4]


def test_clinic_profile_counts_each_slot_row_with_each_raw_row(tables):
    def profile(slots):
        return [tuple(r) for r in P.clinic_slot_profile(slots, tables.clinics, tables.appointments_raw).collect()]
    assert profile(tables.slots) == [("Alpha", 6, 6, 5), ("Beta", 5, 3, 3)]
    repeated = tables.slots.unionByName(tables.slots.where("slot_id in (1, 8)"))
    assert profile(repeated) == [("Alpha", 8, 8, 7), ("Beta", 6, 3, 4)]


def test_standardization_maps_list_every_spelling(tables):
    assert [tuple(r) for r in P.status_standardization_map(tables.appointments_raw).collect()] == [
        ("NO-SHOW", "no_show", 2), (None, "unknown", 1), ("Completed", "attended", 1), ("Late Cancelled", "late_cancelled", 1),
        ("No Show", "no_show", 1), ("cancelled ", "cancelled", 1), ("noshow", "no_show", 1)]
    assert [tuple(r) for r in P.channel_standardization_map(tables.appointments_raw).collect()] == [
        ("Web", "web", 2), (None, "unknown", 1), ("Call Center", "phone", 1), ("Walk-in", "walk_in", 1), ("app", "mobile_app", 1),
        ("front desk", "walk_in", 1), ("mobile-app", "unknown", 1)]


def test_views_hold_the_reports(spark):
    folder = scale_dir("sf0.001")
    counts = {r.view_name: r["row_count"] for r in jobs.register_sql_views(spark, folder).collect()}
    reports = ("appointments_clean", "slot_fact", "monthly_kpis", "specialty_performance", "clinic_performance", "action_opportunities")
    assert counts == {f"v_{name}": getattr(jobs, name)(spark, folder).count() for name in reports}
    lost = spark.sql("SELECT sum(revenue_lost) FROM v_appointments_clean").first()[0]
    assert lost == spark.sql("SELECT sum(revenue_leakage) FROM v_monthly_kpis").first()[0] > 0
