"""Patient reports on a few hand-worked bookings, ties and missing times included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from slotlens.operators import patient_history as H
from slotlens.plans import jobs
from slotlens.schemas import CLEAN_BOOKINGS
from slotlens.sources.workspace import output_folder
from tests.conftest import scale_dir

D = Decimal


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


# Made-up bookings of one patient: (appointment, slot, booked, start, status). Slots take an hour; 11 and 12 start together.
BOOKINGS = [
    (1, 10, at(1), at(3), "no_show"),
    (2, 11, at(3, 8), at(5), "attended"),          # booked before the first was missed
    (3, 12, at(3, 10), at(5), "late_cancelled"),   # follows visit 1
    (4, 13, at(5), at(7), "no_show"),              # booked the moment visits 2 and 3 started
    (5, 14, at(5, 10), at(8), "attended"),         # follows visit 3
    (6, 15, at(9), at(9, 8), "attended"),          # recorded after the visit; makes up for visit 4
    (7, 16, None, at(8), "attended"),              # no booking time
    (8, 17, at(9), at(20), "cancelled"),
]


@pytest.fixture(scope="module")
def clean(spark):
    rows = []
    for appointment, slot, booked, start, status in BOOKINGS:
        row = dict.fromkeys(CLEAN_BOOKINGS.names) | {
            "appointment_id": appointment, "slot_id": slot, "patient_id": 1, "booked_at": booked, "slot_start": start,
            "slot_end": start + dt.timedelta(hours=1), "slot_date": start.date(), "clinic_id": slot % 2, "clinic_name": "Same", "doctor_id": 1,
            "specialty_id": 1, "specialty_name": "Heart", "appointment_status": status, "expected_fee": D("10.50"),
            "is_no_show": int(status == "no_show"), "is_cancelled": int("cancelled" in status), "is_late_cancelled": int(status == "late_cancelled"),
            "is_attended": int(status == "attended"), "revenue_lost": D("10.50") if status in ("no_show", "late_cancelled") else D("0.00")}
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, CLEAN_BOOKINGS)


def test_only_outcomes_known_when_booked_count(clean):
    found = {r.appointment_id: tuple(r)[4:] for r in H.patient_history_features(clean).collect()}
    assert found == {
        1: (0, 0, None, None), 2: (0, 0, None, None), 3: (1, 1, D("1.0000"), None), 4: (1, 1, D("1.0000"), None),
        5: (3, 1, D("0.3333"), 0), 6: (5, 2, D("0.4000"), 1), 7: (0, 0, None, None), 8: (5, 2, D("0.4000"), 1)}


def test_each_missed_visit_is_made_up_for_once(clean):
    pairs = {r.missed.appointment_id: r.follow_up.appointment_id for r in H.follow_ups(clean).collect()}
    assert pairs == {3: 5, 4: 6}
    rows = {r.clinic_id: tuple(r)[4:] for r in H.missed_visit_recovery(clean).collect()}
    assert rows == {0: (2, 1, D("0.5000"), D("21.00"), D("10.50"), D("3.0")), 1: (1, 1, D("1.0000"), D("10.50"), D("10.50"), D("2.0"))}


def test_visits_that_only_touch_do_not_overlap(clean):
    # Visits 5 and 7 start together on one day; all others lie apart.
    found = {r.slot_id: r.overlapping_visits for r in H.patient_booking_conflicts(clean).collect()}
    assert found == {14: 1, 16: 1}


def test_chains_go_on_while_visits_are_missed(clean):
    found = {r.appointment_id: tuple(r)[4:] for r in H.rebooking_chains(clean).collect()}
    assert found == {1: (1, 5, 14, "attended", 5), 3: (0, 5, 14, "attended", 3), 4: (0, 6, 15, "attended", 2)}


def test_a_long_chain_without_end(spark, clean):
    rows = []
    first = clean.where("appointment_id = 1").first().asDict()
    for i in range(100):
        start = at(1) + dt.timedelta(days=2 * i)
        rows.append(tuple((first | {"appointment_id": i, "slot_id": i, "booked_at": start - dt.timedelta(days=1), "slot_start": start,
                                    "slot_date": start.date()}).values()))
    found = H.rebooking_chains(spark.createDataFrame(rows, CLEAN_BOOKINGS)).collect()
    assert {r.appointment_id: (r.further_misses, r.last_slot_id, r.outcome, r.days_to_outcome) for r in found} == {
        i: (99 - i, 99, "not_rebooked", 2 * (99 - i)) for i in range(100)}


def test_no_bookings_give_no_rows(clean):
    for report in (H.patient_history_features, H.missed_visit_recovery, H.patient_booking_conflicts, H.rebooking_chains):
        assert report(clean.limit(0)).count() == 0


@pytest.mark.parametrize("name, columns", [
    ("patient_booking_conflicts", H.CONFLICT_COLUMNS),
    ("rebooking_chains", H.CHAIN_COLUMNS),
    ("patient_history_features", H.HISTORY_COLUMNS),
    ("missed_visit_recovery", H.RECOVERY_COLUMNS),
])
def test_only_the_columns_of_a_report_are_stored_for_it(spark, clean, name, columns):
    report = getattr(H, name)
    assert sorted(map(str, report(clean.select(*columns)).collect())) == sorted(map(str, report(clean).collect()))
    getattr(jobs, name)(spark, scale_dir("sf0.001"))
    assert spark.read.parquet(f"{output_folder(spark, name)}/clean/*").columns == list(columns)
