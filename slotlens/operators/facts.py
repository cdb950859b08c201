"""The slot fact: every slot with its dimensions and its clean bookings, if any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.functions import standardize as S
from slotlens.operators.cleaning import (
    booking_columns,
    dedupe_bookings,
    patient_attributes,
    slot_dimension,
    small_dimensions,
    standardize_bookings,
)
from slotlens.operators.joins import lookup_join
from slotlens.tables import Tables

FACT_COLUMNS: tuple[str, ...] = (
    "slot_id", "slot_date", "month_start", "slot_hour", "weekday_name", "time_block",
    "is_available", "clinic_id", "clinic_name", "clinic_city", "specialty_id", "specialty_name",
    "standard_fee", "doctor_id", "doctor_name", "employment_type", "appointment_id", "patient_id",
    "patient_type", "appointment_status", "expected_fee", "booking_lead_days", "wait_time_days",
    "is_no_show", "is_cancelled", "is_late_cancelled", "is_attended", "revenue_lost", "is_booked",
    "is_unused",
)


def slot_fact_from(slot_dim: DataFrame, kept: DataFrame, patients: DataFrame,
                   patient_keys: DataFrame | None = None,
                   small_patients: bool | None = None) -> DataFrame:
    """Left-join kept bookings with a known patient onto distinct slots.

    `kept` holds deduplicated, standardized raw bookings. A slot with two
    bookings gives two rows; a booking whose slot is not in `slot_dim` is
    absent, exactly as when joining the clean bookings, but the slot side is
    built and shuffled only once. `is_booked` ignores availability, so a
    blocked slot with a booking counts as booked and utilization may exceed 1.
    """
    pats = patient_attributes(patients).select("patient_id", "patient_type")
    bookings = lookup_join(kept.select("slot_id", "appointment_id", "patient_id", "booked_at",
                                       "appointment_status", "expected_fee"),
                           pats, "patient_id", key_source=patient_keys,
                           small=small_patients).withColumn("_booked", F.lit(True))
    joined = slot_dim.join(bookings, "slot_id", "left")
    booked = F.col("_booked").isNotNull()
    return (joined.withColumns({
        "month_start": F.trunc("slot_date", "month"),
        "time_block": S.time_block("slot_hour"),
        **booking_columns(booked),
        "is_booked": S.flag(booked),
        "is_unused": S.flag((F.col("is_available") == 1) & ~booked),
    }).select(*FACT_COLUMNS))


def slot_fact(tables: Tables) -> DataFrame:
    small = small_dimensions(tables)
    kept = standardize_bookings(dedupe_bookings(tables.appointments_raw))
    return slot_fact_from(slot_dimension(tables, small), kept, tables.patients,
                          patient_keys=tables.appointments_raw.select("patient_id"),
                          small_patients="patients" in small)


def slot_fact_from_clean(slot_dim: DataFrame, clean: DataFrame) -> DataFrame:
    """The slot fact from clean booking rows already enriched (same result as `slot_fact_from`)."""
    cols = ("appointment_id", "patient_id", "patient_type", "appointment_status", "expected_fee",
            "booking_lead_days", "wait_time_days", "is_no_show", "is_cancelled",
            "is_late_cancelled", "is_attended", "revenue_lost")
    bookings = clean.select("slot_id", *cols).withColumn("_booked", F.lit(True))
    booked = F.col("_booked").isNotNull()
    return (slot_dim.join(bookings, "slot_id", "left").withColumns({
        "month_start": F.trunc("slot_date", "month"),
        "time_block": S.time_block("slot_hour"),
        "is_booked": S.flag(booked),
        "is_unused": S.flag((F.col("is_available") == 1) & ~booked),
    }).select(*FACT_COLUMNS))
