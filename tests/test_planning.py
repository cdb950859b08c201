"""Slot plan, demand forecast and patient reach against plain calculations over the given tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from slotlens.operators import forecast, waitlist
from slotlens.operators.cleaning import appointments_clean, slot_dimension
from slotlens.operators.facts import slot_fact
from slotlens.plans import jobs
from slotlens.plans.patient_reach import PatientReach
from slotlens.sources.workspace import output_folder
from slotlens.tables import load_tables
from tests.conftest import scale_dir

START = dt.date(2025, 12, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    return load_tables(spark, scale_dir(request.param))


def test_each_booking_in_turn_takes_the_first_slot_that_suits_it(tables):
    slots, clean = slot_dimension(tables), appointments_clean(tables)
    booked = {r.slot_id for r in clean.select("slot_id").collect()}
    free = defaultdict(list)
    for s in slots.where("is_available = 1").select("clinic_id", "specialty_id", "slot_start", "slot_id", "slot_date", "doctor_id").collect():
        if s.slot_id not in booked:
            free[s.clinic_id, s.specialty_id].append(s)
    for group in free.values():
        group.sort(key=lambda s: (s.slot_start, s.slot_id))
    expected = set()
    waiting = clean.where("is_cancelled = 0 and booked_at is not null").collect()
    for b in sorted(waiting, key=lambda b: (b.booked_at, b.appointment_id, b.slot_id, b.patient_id)):
        group = free[b.clinic_id, b.specialty_id]
        for i, s in enumerate(group):
            if s.slot_date >= b.slot_date:
                break
            if s.slot_start > b.booked_at:
                expected.add((b.appointment_id, b.slot_id, b.patient_id, b.booked_at, s.slot_id, s.doctor_id, s.slot_start,
                              (b.slot_date - s.slot_date).days))
                del group[i]
                break
    found = [tuple(r) for r in waitlist.waitlist_slot_plan(slots, clean).collect()]
    assert len(found) == len(expected) > 100 and set(found) == expected


def test_forecast_beats_a_repeat_of_earlier_days(tables):
    fact = slot_fact(tables)
    past = {(r.clinic_id, r.specialty_id, r.slot_date): r.bookings for r in forecast.daily_demand(fact).collect()}
    rows = forecast.booking_demand_forecast(fact, START).collect()
    assert {(r.clinic_id, r.specialty_id, r.slot_date) for r in rows} == {key for key in past if key[2] >= START}
    ours = sum(abs(r.forecast_bookings - r.actual_bookings) for r in rows)
    repeat = sum(abs(past.get((r.clinic_id, r.specialty_id, r.slot_date - dt.timedelta(days=35)), 0) - r.actual_bookings) for r in rows)
    assert ours <= 0.8 * repeat and all(r.forecast_bookings >= 0 for r in rows)


def test_later_bookings_change_no_forecast(tables):
    def forecasts(fact):
        return {(r.clinic_id, r.specialty_id, r.slot_date): round(r.forecast_bookings, 9) for r in forecast.booking_demand_forecast(fact, START).collect()}
    fact = slot_fact(tables)
    unbooked = fact.withColumn("is_booked", F.when(F.col("slot_date") < F.lit(START), F.col("is_booked")).otherwise(0))
    assert forecasts(unbooked) == forecasts(fact)
    assert set(forecasts(fact.where(F.col("slot_date") >= F.lit(START))).values()) == {0.0}


def test_reach_is_close_to_the_exact_number_for_every_span(spark, tables, tmp_path):
    clean = appointments_clean(tables).where("is_attended = 1").select("clinic_id", "clinic_name", "slot_date", "patient_id", "is_attended").persist()
    reach = PatientReach(spark, str(tmp_path / "reach"))
    early = F.col("slot_date") < F.lit(dt.date(2025, 7, 1))
    reach.store(clean.where(early))
    stored = {p: p.stat().st_mtime_ns for p in (tmp_path / "reach").glob("month=*/*.parquet")}
    reach.store(clean.where(~early))
    assert stored and all(p.stat().st_mtime_ns == written for p, written in stored.items())

    patients, visits = defaultdict(set), defaultdict(int)
    for r in clean.collect():
        patients[r.clinic_id, r.slot_date.replace(day=1)].add(r.patient_id)
        visits[r.clinic_id, r.slot_date.replace(day=1)] += 1
    expected = {(c, a, b) for c, a in patients for d, b in patients if c == d and a <= b}
    rows = reach.by_period().collect()
    assert {(r.clinic_id, r.first_month, r.last_month) for r in rows} == expected and len(rows) == len(expected)
    for r in rows:
        months = [k for k in patients if k[0] == r.clinic_id and r.first_month <= k[1] <= r.last_month]
        assert r.visits == sum(visits[k] for k in months)
        exact = len(set().union(*[patients[k] for k in months]))
        assert abs(r.approx_patients - exact) <= 0.05 * exact
    clean.unpersist()


def test_only_the_columns_of_the_plan_are_stored_for_it(spark):
    jobs.waitlist_slot_plan(spark, scale_dir("sf0.001"))
    assert spark.read.parquet(f"{output_folder(spark, 'waitlist_slot_plan')}/clean/*").columns == list(waitlist.BOOKING_COLUMNS)
