"""Invariants of cleaning and the reports over the shared test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slotlens.functions import measures as M
from slotlens.operators import analyses as A
from slotlens.operators import kpis as K
from slotlens.operators.cleaning import RAW_COLUMNS, dedupe_bookings
from slotlens.operators.facts import slot_fact
from slotlens.tables import load_tables
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, scale_dir("odd"))


def _bag(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.collect())


def test_dedupe_is_idempotent(tables):
    once = dedupe_bookings(tables.appointments_raw)
    assert _bag(dedupe_bookings(once)) == _bag(once)


def test_dedupe_does_not_depend_on_partitioning(tables):
    raw = tables.appointments_raw
    shuffled = raw.repartition(13, F.rand(seed=7)).select(*RAW_COLUMNS)
    assert _bag(dedupe_bookings(shuffled, co_partition_on=None)) == _bag(dedupe_bookings(raw))


def test_dedupe_keeps_one_row_per_key(tables):
    kept = dedupe_bookings(tables.appointments_raw)
    keys = kept.groupBy("appointment_id", "slot_id", "patient_id", "booked_at").count()
    assert keys.where("count > 1").count() == 0
    assert keys.count() == tables.appointments_raw.select(
        "appointment_id", "slot_id", "patient_id", "booked_at").distinct().count()


def test_grains_add_up(tables):
    fact = slot_fact(tables)
    network = A.kpi_overview(fact).first()
    monthly = K.monthly_kpis(fact).agg(F.sum("total_appointments").alias("n"),
                                        F.sum("revenue_leakage").alias("r")).first()
    special = K.specialty_performance(fact).agg(F.sum("total_appointments").alias("n")).first()
    clinic = K.clinic_performance(fact).agg(F.sum("total_appointments").alias("n")).first()
    assert network.total_appointments == monthly.n == special.n == clinic.n
    assert network.revenue_leakage == monthly.r


def test_booked_equals_appointments_and_wait_equals_lead(tables):
    r = M.finish(M.partials(slot_fact(tables), []), []).first()
    assert r.booked_slots == r.total_appointments
    assert r.avg_wait_time_days == r.avg_booking_lead_days
    assert r.late_cancelled_appointments <= r.cancelled_appointments


def test_grouping_sets_equal_single_grains(tables):
    fact = slot_fact(tables)
    sets = K.kpi_grouping_sets(fact)
    month = sets.where("grain = 'month'").drop("grain", "specialty_id", "clinic_id")
    assert _bag(month) == _bag(K.monthly_kpis(fact).drop("revenue_leakage_mom_change"))
    network = sets.where("grain = 'network'").select("total_appointments", "no_show_rate",
                                                     "revenue_leakage")
    assert _bag(network) == _bag(A.kpi_overview(fact).select(
        "total_appointments", "no_show_rate", "revenue_leakage"))
