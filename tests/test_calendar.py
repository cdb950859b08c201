"""The slot calendar against a plain Python expansion of the same roster."""

from __future__ import annotations

import datetime as dt

from slotlens.operators.calendar import DEFAULT_HOURS, slot_calendar
from slotlens.schemas import DOCTORS, SPECIALTIES


def brute_force(doctors, specialties, start, end, hours):
    minutes = {s[0]: s[3] for s in specialties}
    out = set()
    day = start
    while day <= end:
        for doctor_id, _, clinic, spec, kind, *_ in doctors:
            if spec not in minutes or day.weekday() >= 5:
                continue
            n = 3 if kind == "full_time" else 2
            if day.weekday() in {(doctor_id + 2 * i) % 5 for i in range(n)}:
                for h in hours:
                    s = dt.datetime.combine(day, dt.time(h))
                    out.add((doctor_id, s, s + dt.timedelta(minutes=minutes[spec]), clinic, spec, day,
                             h, day.strftime("%A")))
        day += dt.timedelta(days=1)
    return out


def test_calendar_matches_brute_force(spark):
    # Made-up roster: each employment type, a doctor whose specialty is missing.
    doctors = [(1, "A", 1, 1, "full_time", dt.date(2020, 1, 1), None),
               (2, "B", 1, 2, "part_time", dt.date(2020, 1, 1), dt.date(2025, 2, 1)),
               (7, "C", 2, 1, "contract", dt.date(2020, 1, 1), None),
               (9, "D", 2, 3, "full_time", dt.date(2020, 1, 1), None)]
    specialties = [(1, "Heart", 200, 45), (2, "Skin", 100, 30)]
    from decimal import Decimal
    specialties = [(a, b, Decimal(c), d) for a, b, c, d in specialties]
    start, end = dt.date(2025, 1, 1), dt.date(2025, 3, 31)
    got = slot_calendar(spark.createDataFrame(doctors, DOCTORS),
                        spark.createDataFrame(specialties, SPECIALTIES), start, end)
    assert set(tuple(r) for r in got.collect()) == brute_force(doctors, specialties, start, end, DEFAULT_HOURS)
    assert got.count() == len(brute_force(doctors, specialties, start, end, DEFAULT_HOURS))
