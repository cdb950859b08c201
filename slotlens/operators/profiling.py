"""Profiling of the raw tables before cleaning.

Every profile is one aggregation; nothing is counted on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions import standardize as S
from slotlens.operators.validation import rows_without_parent
from slotlens.schemas import BOOKING_KEY
from slotlens.sources.parquet import row_counts
from slotlens.tables import Tables


def table_row_counts(tables: Tables) -> DataFrame:
    return row_counts(tables)


def slot_date_range(slots: DataFrame) -> DataFrame:
    return slots.agg(F.min("slot_date").alias("first_slot_date"),
                     F.max("slot_date").alias("last_slot_date"),
                     F.count(F.lit(1)).alias("slots"))


def booking_date_range(raw: DataFrame) -> DataFrame:
    booked = F.to_date("booked_at")
    return raw.agg(F.min(booked).alias("first_booking_date"),
                   F.max(booked).alias("last_booking_date"),
                   F.count(F.lit(1)).alias("raw_appointment_rows"))


def value_distribution(raw: DataFrame, column: str) -> DataFrame:
    """Raw values grouped ignoring letter case only, labelled by the smallest spelling.

    Spaces, hyphens and other characters still separate groups; NULL is its
    own group. Sorted by row count, largest first.
    """
    return (raw.groupBy(F.lower(F.col(column)).alias("_folded"))
            .agg(F.min(column).alias(column), F.count(F.lit(1)).alias("rows"))
            .select(column, "rows")
            .orderBy(F.col("rows").desc(), F.col(column).asc_nulls_first()))


def status_distribution(raw: DataFrame) -> DataFrame:
    return value_distribution(raw, "appointment_status")


def channel_distribution(raw: DataFrame) -> DataFrame:
    return value_distribution(raw, "source_channel")


def missing_values(raw: DataFrame) -> DataFrame:
    """NULL-or-blank counts per attribute column; for the fee, NULL only."""
    return raw.agg(
        F.count_if(S.is_blank("appointment_status")).alias("missing_status"),
        F.count_if(S.is_blank("cancellation_reason")).alias("missing_cancellation_reason"),
        F.count_if(S.is_blank("payment_status")).alias("missing_payment_status"),
        F.count_if(F.col("expected_fee").isNull()).alias("missing_expected_fee"),
        F.count_if(S.is_blank("source_channel")).alias("missing_source_channel"),
    )


def duplicate_candidates(raw: DataFrame) -> DataFrame:
    """Duplicate keys seen more than once, most repeated first; NULL keys compare equal."""
    return (raw.groupBy(*BOOKING_KEY).agg(F.count(F.lit(1)).alias("duplicate_rows"))
            .where(F.col("duplicate_rows") > 1)
            .orderBy(F.col("duplicate_rows").desc(), F.col("appointment_id").asc_nulls_first(),
                     *BOOKING_KEY[1:]))


def status_normalization_preview(raw: DataFrame) -> DataFrame:
    """Each status group with its folded token, before synonym mapping."""
    return (status_distribution(raw)
            .select("appointment_status",
                    S.fold_token("appointment_status", S.STATUS_FOLD).alias("normalized_candidate"),
                    "rows")
            .orderBy(F.col("rows").desc(), F.col("appointment_status").asc_nulls_first()))


def _standardization_map(raw: DataFrame, column: str, out: str, canonical: Column) -> DataFrame:
    return (raw.groupBy(F.col(column).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_value", canonical.alias(out), "rows")
            .orderBy(F.col("rows").desc(), F.col("raw_value").asc_nulls_first()))


def status_standardization_map(raw: DataFrame) -> DataFrame:
    """Every exact raw status spelling, its canonical status and its raw rows."""
    return _standardization_map(raw, "appointment_status", "canonical_status",
                                S.standardize_status("raw_value"))


def channel_standardization_map(raw: DataFrame) -> DataFrame:
    """Every exact raw channel spelling, its canonical channel and its raw rows."""
    return _standardization_map(raw, "source_channel", "canonical_channel",
                                S.standardize_channel("raw_value"))


def clinic_slot_profile(slots: DataFrame, clinics: DataFrame, raw: DataFrame) -> DataFrame:
    """Slot capacity against raw booking rows per clinic name, before cleaning.

    Each stored slot row pairs with every raw row on its slot_id, or once with
    none, so repeats inflate all three counts. The raw feed is first reduced to
    one count per slot_id (map-side), so only those counts are shuffled.
    """
    per_slot = raw.groupBy("slot_id").agg(F.count(F.lit(1)).alias("_raw_rows"))
    pairs = F.greatest(F.coalesce(F.col("_raw_rows"), F.lit(0)), F.lit(1))
    names = clinics.select("clinic_id", "clinic_name")
    return (slots.select("slot_id", "clinic_id", "is_available")
            .join(names, "clinic_id", "inner")
            .join(per_slot, "slot_id", "left")
            .groupBy("clinic_name")
            .agg(F.sum(pairs).cast("bigint").alias("total_slots"),
                 F.sum(F.when(F.col("is_available") == 1, pairs).otherwise(0)).cast("bigint")
                 .alias("available_slots"),
                 F.sum(F.coalesce(F.col("_raw_rows"), F.lit(0))).cast("bigint")
                 .alias("raw_booked_rows"))
            .orderBy(F.col("available_slots").desc(), "clinic_name"))


def orphan_bookings(raw: DataFrame, slots: DataFrame, patients: DataFrame) -> DataFrame:
    """Raw rows whose slot is missing, and whose patient is NULL or missing.

    Rows are counted per key first, so no task gets all rows of a common key.
    """
    missing = [rows_without_parent(raw, column, parents).select(F.lit(column).alias("key"), "rows")
               for column, parents in (("slot_id", slots), ("patient_id", patients))]
    counted = missing[0].unionByName(missing[1])

    def rows(column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("key") == column, F.col("rows"))), F.lit(0))

    return counted.agg(rows("slot_id").alias("appointments_without_slot"),
                       rows("patient_id").alias("appointments_without_patient"))
