"""Small hand-built tables covering edge cases of cleaning and the reports.

All rows are made up for the tests. Two clinics (Alpha, Beta), two specialties
(Heart with fee 200.00, Skin with fee 100.00), one doctor each, two patients,
nine slots and eight raw bookings, including a duplicate pair that differs in
fee and payment, a slot booked twice, a blocked slot with a booking, a month
without bookings, an evening slot and an unrecognised status and channel.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from slotlens.schemas import SCHEMAS
from slotlens.tables import Tables

D = Decimal


def _ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def _slot(slot_id, doctor, day, hour, available):
    clinic = specialty = doctor
    date = dt.date.fromisoformat(day)
    start = dt.datetime.combine(date, dt.time(hour))
    minutes = 45 if specialty == 1 else 30
    return (slot_id, doctor, clinic, specialty, start, start + dt.timedelta(minutes=minutes), date,
            hour, date.strftime("%A"), available)


SLOTS = [
    _slot(1, 1, "2025-01-06", 11, 1),
    _slot(2, 1, "2025-01-06", 12, 1),
    _slot(3, 2, "2025-01-10", 16, 1),
    _slot(4, 2, "2025-01-10", 17, 1),
    _slot(5, 1, "2025-02-03", 9, 1),
    _slot(6, 2, "2025-02-07", 9, 0),
    _slot(7, 1, "2025-04-07", 8, 1),
    _slot(8, 2, "2025-04-11", 13, 0),
    _slot(9, 2, "2025-06-02", 10, 1),
]

RAW = [
    (101, 1, 1, _ts("2025-01-05 23:55:00"), "NO-SHOW", None, "unpaid", None, "Web"),
    (101, 1, 1, _ts("2025-01-05 23:55:00"), "NO-SHOW", None, None, D("210.00"), "Web"),
    (102, 2, 2, _ts("2024-12-27 09:00:00"), "Completed", "", " Paid ", D("190.00"), "Call Center"),
    (103, 3, 2, _ts("2025-01-03 10:00:00"), "Late Cancelled", " illness ", "", None, "Walk-in"),
    (104, 7, 1, _ts("2025-03-08 08:00:00"), "cancelled ", None, "refunded", D("200.00"), "mobile-app"),
    (105, 7, 2, _ts("2025-04-05 08:00:00"), "No Show", None, "unpaid", D("205.50"), "app"),
    (106, 8, 1, _ts("2025-04-12 08:00:00"), None, None, None, D("95.00"), None),
    (107, 9, 2, _ts("2025-06-02 08:00:00"), "noshow", None, "unpaid", None, "front desk"),
]


def edge_tables(spark: SparkSession) -> Tables:
    rows = {
        "clinics": [(1, "Alpha", "Alpha City", "North", dt.date(2000, 1, 1)),
                    (2, "Beta", "Beta Town", "South", dt.date(2001, 1, 1))],
        "specialties": [(1, "Heart", D("200.00"), 45), (2, "Skin", D("100.00"), 30)],
        "doctors": [(1, "Dr One", 1, 1, "full_time", dt.date(2020, 1, 1), None),
                    (2, "Dr Two", 2, 2, "part_time", dt.date(2020, 1, 1), None)],
        "patients": [(1, "first_time", dt.date(2024, 1, 1), "18-34", "Alpha City"),
                     (2, "returning", dt.date(2023, 1, 1), "35-49", "Beta Town")],
        "slots": SLOTS,
        "appointments_raw": RAW,
    }
    return Tables(**{name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()})
