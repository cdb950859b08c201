"""Status, channel, payment and reason cleaning on awkward spellings; character-based limits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from slotlens.functions import standardize as S
from slotlens.operators.validation import check_string_lengths
from slotlens.schemas import SCHEMAS
from slotlens.tables import Tables


def _map(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.c for r in df.select(fn("v").alias("c")).collect()]


def test_status_spellings(spark):
    # Made-up raw spellings, including a no-break space (U+00A0) and a
    # non-breaking hyphen (U+2011), which must stay unrecognised.
    values = ["NO-SHOW", " No Show ", "noshow", "Checked In", "cancel", "Late-Canceled",
              "no show", "no‑show", "no  show", "rescheduled", "?", "", None]
    assert _map(spark, values, S.standardize_status) == [
        "no_show", "no_show", "no_show", "attended", "cancelled", "late_cancelled",
        "unknown", "unknown", "unknown", "unknown", "unknown", "unknown", "unknown"]


def test_channel_spellings(spark):
    # Made-up channel spellings; full-width letters are not folded.
    values = ["Walk-in", "front desk", "mobile-app", "Mobile App", "Call Center", "online",
              "ＷＥＢ", "kiosk", "  ", None]
    assert _map(spark, values, S.standardize_channel) == [
        "walk_in", "walk_in", "unknown", "mobile_app", "phone", "web",
        "unknown", "unknown", "unknown", "unknown"]


def test_a_spelling_is_folded_once_per_row(spark):
    status = spark.range(1).select(F.col("id").cast("string").alias("v")).select(S.standardize_status("v").alias("c"))
    assert status._jdf.queryExecution().analyzed().toString().count("translate(") == 1


def test_payment_and_reason(spark):
    assert _map(spark, [" Paid ", "", "  ", None, "Deposit_Retained"], S.clean_payment_status) == [
        "paid", "unknown", "unknown", "unknown", "deposit_retained"]
    assert _map(spark, [" Illness ", "patient  request", "", None], S.clean_cancellation_reason) == [
        "Illness", "patient  request", "not_applicable", "not_applicable"]


def test_lengths_count_characters_not_bytes(spark):
    # Made-up clinic cities: 60 two-byte letters fit the 60-character limit, 61 do not;
    # trailing spaces count.
    rows = {
        "clinics": [(1, "A", "ø" * 60, "R", dt.date(2000, 1, 1)),
                    (2, "B", "ø" * 61, "R", dt.date(2000, 1, 1)),
                    (3, "C", "x" * 59 + "  ", "R", dt.date(2000, 1, 1))],
        "specialties": [(1, "S", Decimal("1.00"), 30)],
        "doctors": [], "patients": [], "slots": [], "appointments_raw": [],
    }
    tables = Tables(**{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})
    got = {(r.table_name, r.column_name): r.violations for r in check_string_lengths(tables).collect()}
    assert got[("clinics", "city")] == 2
    assert got[("clinics", "clinic_name")] == 0
    assert got[("appointments_raw", "cancellation_reason")] == 0


def test_time_block_edges(spark):
    df = spark.createDataFrame([(h,) for h in (0, 11, 12, 16, 17, 23)], "h int")
    assert [r.b for r in df.select(S.time_block(F.col("h")).alias("b")).collect()] == [
        "morning", "morning", "afternoon", "afternoon", "evening", "evening"]
