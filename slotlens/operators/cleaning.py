"""Deduplicate, standardize and enrich the raw booking feed.

The duplicate key (appointment_id, slot_id, patient_id, booked_at) holds both
join keys of the enrichment, so a duplicate group either joins whole or drops
whole: deduplication commutes with the inner joins. The best row per key is a
`row_number() == 1` window, which Spark plans with a partial top-1 per group
before the shuffle: however many copies one group has, each map task sends at
most one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from slotlens.functions import standardize as S
from slotlens.operators.joins import BROADCAST_ROWS, dealt_by, has_at_most, lookup_join, small_tables
from slotlens.schemas import BOOKING_KEY
from slotlens.tables import Tables

RAW_COLUMNS: tuple[str, ...] = (
    "appointment_id", "slot_id", "patient_id", "booked_at", "appointment_status",
    "cancellation_reason", "payment_status", "expected_fee", "source_channel",
)

CLEAN_COLUMNS: tuple[str, ...] = (
    "appointment_id", "slot_id", "patient_id", "patient_type", "age_group", "patient_city",
    "doctor_id", "doctor_name", "clinic_id", "clinic_name", "clinic_city", "specialty_id",
    "specialty_name", "booked_at", "slot_start", "slot_end", "slot_date", "slot_hour",
    "weekday_name", "time_block", "appointment_status", "cancellation_reason", "payment_status",
    "source_channel", "expected_fee", "booking_lead_days", "wait_time_days", "is_no_show",
    "is_cancelled", "is_late_cancelled", "is_attended", "revenue_lost",
)


# Up to so many slots, Spark may choose the number of tasks that join them.
FEW_SLOTS = 10_000_000


def preference_order(raw: str = "") -> list[Column]:
    """Order of preference inside a duplicate group, best first; `raw` is put before the names of the raw columns.

    A row with a fee wins, then one whose payment status is neither NULL nor
    blank; remaining ties go to the smallest attribute values, NULLs last, so
    the choice never depends on partitioning or arrival order.
    """

    def c(name: str) -> Column:
        return F.col(raw + name)

    return [
        c("expected_fee").isNull().asc(),
        S.is_blank(c("payment_status")).asc(),
        c("appointment_status").asc_nulls_last(),
        c("cancellation_reason").asc_nulls_last(),
        c("payment_status").asc_nulls_last(),
        c("expected_fee").asc_nulls_last(),
        c("source_channel").asc_nulls_last(),
    ]


def dedupe_bookings(raw: DataFrame, co_partition_on: str | None = None) -> DataFrame:
    """One whole raw row per duplicate key, chosen by `preference_order`.

    NULL keys compare equal. With `co_partition_on` (a key column), the feed is
    hash-partitioned on that column first, so a later join on it needs no second
    shuffle; that gives up the map-side top-1, so use it only for feeds known
    to have no large duplicate group.
    """
    rows = raw.select(*RAW_COLUMNS)
    if co_partition_on is not None:
        rows = rows.repartition(co_partition_on)
    best = Window.partitionBy(*BOOKING_KEY).orderBy(*preference_order())
    return (rows.withColumn("_pick", F.row_number().over(best))
            .where(F.col("_pick") == 1)
            .drop("_pick"))


def small_dimensions(tables: Tables) -> set[str]:
    """Which of doctors, clinics and patients are small enough to broadcast, and whether slots has few rows (one job)."""
    return small_tables({"doctors": tables.doctors, "clinics": tables.clinics,
                         "patients": tables.patients, "slots": tables.slots}, {"slots": FEW_SLOTS})


def slot_dimension(tables: Tables, small: set[str] | None = None) -> DataFrame:
    """Each distinct slot with its doctor, clinic and specialty attributes.

    Slots whose doctor, clinic or specialty is missing drop out; the ids come
    from the slot itself. Specialties is a fixed list of ten, so it is
    broadcast. Doctors and clinics grow with the network: they are broadcast
    below a checked size and otherwise joined by shuffle with their hot keys
    (the telehealth pool, the virtual clinic) split off (`lookup_join`).

    Rows sharing a slot_id are exact copies. They are removed by an aggregation
    on slot_id, which combines copies map-side and leaves the slots
    hash-partitioned on slot_id, as the booking join needs. The dimension joins
    come after it, so that no names are shuffled.

    Spark merges shuffle partitions by their compressed size. Slots compress so
    well that a task could get gigabytes of them to sort, so above `FEW_SLOTS`
    rows they are dealt into partitions by their number, which the joined
    bookings follow.
    """
    doctors = tables.doctors.select("doctor_id", "doctor_name", "employment_type")
    clinics = tables.clinics.select("clinic_id", "clinic_name", F.col("city").alias("clinic_city"))
    specialties = tables.specialties.select("specialty_id", "specialty_name", "standard_fee")
    if small is None:
        small = small_dimensions(tables)
    slots = tables.slots
    if "slots" not in small:
        slots = dealt_by(slots, "slot_id", rows=slots.count())
    slots = lookup_join(slots.dropDuplicates(["slot_id"]), doctors, "doctor_id", small="doctors" in small,
                        key_source=tables.slots.select("doctor_id"))
    slots = lookup_join(slots, clinics, "clinic_id", small="clinics" in small,
                        key_source=tables.slots.select("clinic_id"))
    return slots.join(F.broadcast(specialties), "specialty_id", "inner")


def standardize_bookings(bookings: DataFrame) -> DataFrame:
    """Canonical status and channel, cleaned reason and payment; fee untouched."""
    return bookings.withColumns({
        "appointment_status": S.standardize_status("appointment_status"),
        "source_channel": S.standardize_channel("source_channel"),
        "cancellation_reason": S.clean_cancellation_reason("cancellation_reason"),
        "payment_status": S.clean_payment_status("payment_status"),
    })


def booking_columns(booked: Column | None = None) -> dict[str, Column]:
    """Clean booking columns derived from a standardized booking and its slot.

    Needs appointment_status, expected_fee, booked_at, standard_fee and
    slot_date. With `booked`, every column is NULL where `booked` is false, as
    on the unbooked side of a left join.
    """
    fee = S.impute_fee("expected_fee", "standard_fee")
    lead = S.lead_days("slot_date", "booked_at")
    cols = {
        "expected_fee": fee,
        "booking_lead_days": lead,
        "wait_time_days": lead,
        **S.outcome_flags("appointment_status"),
        "revenue_lost": S.revenue_lost("appointment_status", fee),
    }
    if booked is not None:
        cols = {name: F.when(booked, e) for name, e in cols.items()}
    return cols


def patient_attributes(patients: DataFrame) -> DataFrame:
    return patients.select(
        "patient_id", "patient_type", "age_group", F.col("city").alias("patient_city"))


def enrich_bookings(bookings: DataFrame, slot_dim: DataFrame, patients: DataFrame,
                    patient_keys: DataFrame | None = None,
                    small_patients: bool | None = None, raw_values: Sequence[str] = ()) -> DataFrame:
    """Inner-join kept raw bookings to their slot and patient; standardize them and derive the clean columns.

    With `raw_values`, a struct `raw` of these columns as they were in the feed
    is returned too. It is made after the joins, which would otherwise shuffle
    its values twice.

    `patient_keys` (a DataFrame with the bookings' patient_id column, such as
    the raw feed's) is where hot patients are counted if patients cannot be
    broadcast.
    """
    if small_patients is None:
        small_patients = has_at_most(patients, BROADCAST_ROWS)

    def with_patients(facts: DataFrame) -> DataFrame:
        return lookup_join(facts, patient_attributes(patients), "patient_id", key_source=patient_keys, small=small_patients)

    # Whatever is joined before a shuffle is shuffled too, so the join that shuffles fewer columns comes first.
    if small_patients:
        joined = with_patients(bookings.join(slot_dim, "slot_id", "inner"))
    else:
        joined = with_patients(bookings).join(slot_dim, "slot_id", "inner")
    if raw_values:
        joined = joined.withColumn("raw", F.struct(*raw_values))
    derived = standardize_bookings(joined).withColumns({"time_block": S.time_block("slot_hour"), **booking_columns()})
    return derived.select(*CLEAN_COLUMNS, *(["raw"] if raw_values else []))


def appointments_clean(tables: Tables, slot_dim: DataFrame | None = None,
                       small: set[str] | None = None) -> DataFrame:
    """One clean row per booking kept from the raw feed."""
    if small is None:
        small = small_dimensions(tables)
    if slot_dim is None:
        slot_dim = slot_dimension(tables, small)
    return enrich_bookings(dedupe_bookings(tables.appointments_raw), slot_dim, tables.patients,
                           patient_keys=tables.appointments_raw.select("patient_id"),
                           small_patients="patients" in small)
