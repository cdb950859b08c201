"""Declared schemas and integrity constraints of the six base tables.

Files enforce nothing, so the constraints are kept here as data and checked by
the validation operators instead of being trusted.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLINICS = T.StructType([
    T.StructField("clinic_id", T.LongType(), False),
    T.StructField("clinic_name", T.StringType(), False),
    T.StructField("city", T.StringType(), False),
    T.StructField("region", T.StringType(), False),
    T.StructField("opening_date", T.DateType(), False),
])

SPECIALTIES = T.StructType([
    T.StructField("specialty_id", T.LongType(), False),
    T.StructField("specialty_name", T.StringType(), False),
    T.StructField("standard_fee", T.DecimalType(8, 2), False),
    T.StructField("visit_duration_min", T.IntegerType(), False),
])

DOCTORS = T.StructType([
    T.StructField("doctor_id", T.LongType(), False),
    T.StructField("doctor_name", T.StringType(), False),
    T.StructField("clinic_id", T.LongType(), False),
    T.StructField("specialty_id", T.LongType(), False),
    T.StructField("employment_type", T.StringType(), False),
    T.StructField("active_from", T.DateType(), False),
    T.StructField("active_to", T.DateType(), True),
])

PATIENTS = T.StructType([
    T.StructField("patient_id", T.LongType(), False),
    T.StructField("patient_type", T.StringType(), False),
    T.StructField("registration_date", T.DateType(), False),
    T.StructField("age_group", T.StringType(), False),
    T.StructField("city", T.StringType(), False),
])

SLOTS = T.StructType([
    T.StructField("slot_id", T.LongType(), False),
    T.StructField("doctor_id", T.LongType(), False),
    T.StructField("clinic_id", T.LongType(), False),
    T.StructField("specialty_id", T.LongType(), False),
    T.StructField("slot_start", T.TimestampNTZType(), False),
    T.StructField("slot_end", T.TimestampNTZType(), False),
    T.StructField("slot_date", T.DateType(), False),
    T.StructField("slot_hour", T.ByteType(), False),
    T.StructField("weekday_name", T.StringType(), False),
    T.StructField("is_available", T.ByteType(), False),
])

# The feed deliberately has no key: duplicates are resolved by cleaning.
APPOINTMENTS_RAW = T.StructType([
    T.StructField("appointment_id", T.LongType(), False),
    T.StructField("slot_id", T.LongType(), False),
    T.StructField("patient_id", T.LongType(), False),
    T.StructField("booked_at", T.TimestampNTZType(), False),
    T.StructField("appointment_status", T.StringType(), True),
    T.StructField("cancellation_reason", T.StringType(), True),
    T.StructField("payment_status", T.StringType(), True),
    T.StructField("expected_fee", T.DecimalType(8, 2), True),
    T.StructField("source_channel", T.StringType(), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "clinics": CLINICS,
    "specialties": SPECIALTIES,
    "doctors": DOCTORS,
    "patients": PATIENTS,
    "slots": SLOTS,
    "appointments_raw": APPOINTMENTS_RAW,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Required columns: everything declared NOT NULL.
NOT_NULL: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in schema.fields if not f.nullable)
    for name, schema in SCHEMAS.items()
}

# Primary keys and the one unique key, as (table, column).
UNIQUE_KEYS: tuple[tuple[str, str], ...] = (
    ("clinics", "clinic_id"),
    ("specialties", "specialty_id"),
    ("specialties", "specialty_name"),
    ("doctors", "doctor_id"),
    ("patients", "patient_id"),
    ("slots", "slot_id"),
)

# Foreign keys as (child table, column, parent table); the parent column has the same name.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("doctors", "clinic_id", "clinics"),
    ("doctors", "specialty_id", "specialties"),
    ("slots", "doctor_id", "doctors"),
    ("slots", "clinic_id", "clinics"),
    ("slots", "specialty_id", "specialties"),
    ("appointments_raw", "slot_id", "slots"),
    ("appointments_raw", "patient_id", "patients"),
)

# VARCHAR limits in characters, per table and column.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "clinics": {"clinic_name": 100, "city": 60, "region": 60},
    "specialties": {"specialty_name": 60},
    "doctors": {"doctor_name": 100, "employment_type": 30},
    "patients": {"patient_type": 30, "age_group": 20, "city": 60},
    "slots": {"weekday_name": 10},
    "appointments_raw": {
        "appointment_status": 40,
        "cancellation_reason": 100,
        "payment_status": 40,
        "source_channel": 40,
    },
}

# Key of the raw feed's duplicate groups.
BOOKING_KEY: tuple[str, ...] = ("appointment_id", "slot_id", "patient_id", "booked_at")

# Clean bookings, one row per kept booking joined to its slot and patient.
CLEAN_BOOKINGS = T.StructType([
    T.StructField("appointment_id", T.LongType()),
    T.StructField("slot_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("patient_type", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("patient_city", T.StringType()),
    T.StructField("doctor_id", T.LongType()),
    T.StructField("doctor_name", T.StringType()),
    T.StructField("clinic_id", T.LongType()),
    T.StructField("clinic_name", T.StringType()),
    T.StructField("clinic_city", T.StringType()),
    T.StructField("specialty_id", T.LongType()),
    T.StructField("specialty_name", T.StringType()),
    T.StructField("booked_at", T.TimestampNTZType()),
    T.StructField("slot_start", T.TimestampNTZType()),
    T.StructField("slot_end", T.TimestampNTZType()),
    T.StructField("slot_date", T.DateType()),
    T.StructField("slot_hour", T.ByteType()),
    T.StructField("weekday_name", T.StringType()),
    T.StructField("time_block", T.StringType()),
    T.StructField("appointment_status", T.StringType()),
    T.StructField("cancellation_reason", T.StringType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("source_channel", T.StringType()),
    T.StructField("expected_fee", T.DecimalType(8, 2)),
    T.StructField("booking_lead_days", T.IntegerType()),
    T.StructField("wait_time_days", T.IntegerType()),
    T.StructField("is_no_show", T.IntegerType()),
    T.StructField("is_cancelled", T.IntegerType()),
    T.StructField("is_late_cancelled", T.IntegerType()),
    T.StructField("is_attended", T.IntegerType()),
    T.StructField("revenue_lost", T.DecimalType(8, 2)),
])
