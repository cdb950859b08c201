"""One job per report, each taking (spark, folder) and returning its result as a DataFrame.

Building a job may already run small Spark jobs, such as counting dimension
rows; jobs that write tables write them before they return.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from slotlens.operators import analyses as A
from slotlens.operators import calendar, forecast, model, patient_history, reminders, risk, waitlist
from slotlens.operators import kpis as K
from slotlens.operators import opportunities as O
from slotlens.operators import profiling as P
from slotlens.operators import validation as V
from slotlens.operators.cleaning import CLEAN_COLUMNS
from slotlens.operators.cleaning import appointments_clean as _clean
from slotlens.operators.cleaning import dedupe_bookings as _dedupe
from slotlens.operators.cleaning import slot_dimension
from slotlens.operators.facts import slot_fact as _fact
from slotlens.operators.facts import slot_fact_from_clean
from slotlens.plans import report_run
from slotlens.plans.patient_reach import PatientReach
from slotlens.schemas import APPOINTMENTS_RAW
from slotlens.sources import catalog, csv, parquet
from slotlens.sources.workspace import output_folder
from slotlens.tables import load_tables

FORECAST_FROM = dt.date(2025, 12, 1)


def _clean_of(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(load_tables(spark, folder))


def _stored_clean(spark: SparkSession, folder: str, name: str, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Clean bookings written once, for jobs that read them several times.

    `columns` are those that the job reads; others are neither shuffled nor written.
    """
    path = output_folder(spark, f"{name}/clean", fresh=True)
    clean = _clean_of(spark, folder).select(*columns)
    parquet.write_table(clean, path)
    return spark.read.schema(clean.schema).parquet(path)


def _fact_of(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(load_tables(spark, folder))


# Cleaning and the fact, written as tables.

def appointments_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bookings, written as a table and read back."""
    path = output_folder(spark, "appointments_clean", fresh=True)
    parquet.write_table(_clean_of(spark, folder), path)
    return spark.read.parquet(path)


def slot_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The slot fact, written partitioned by month_start and read back."""
    path = output_folder(spark, "slot_fact", fresh=True)
    fact = _fact_of(spark, folder)
    parquet.write_table(fact, path, partition_by="month_start")
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


def dedupe_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The preferred raw row of each duplicate booking key."""
    return _dedupe(load_tables(spark, folder).appointments_raw)


# KPI reports over the fact.

def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The full measure set per slot month, with the leakage change against the previous month present."""
    return K.monthly_kpis(_fact_of(spark, folder))


def specialty_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Slot and booking measures per specialty."""
    return K.specialty_performance(_fact_of(spark, folder))


def clinic_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Slot and booking measures per clinic."""
    return K.clinic_performance(_fact_of(spark, folder))


def doctor_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Utilization per doctor with at least 120 available slots."""
    return K.doctor_utilization(_fact_of(spark, folder))


def kpis_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """The full measure set per clinic, specialty and slot month."""
    return K.kpis_by_grain(_fact_of(spark, folder))


def monthly_kpis_by_clinic(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly measures per clinic with each clinic's leakage change."""
    return K.monthly_kpis_by_clinic(_fact_of(spark, folder))


def monthly_kpis_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly measures per specialty with each specialty's leakage change."""
    return K.monthly_kpis_by_specialty(_fact_of(spark, folder))


def doctor_monthly_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Available, booked and unused slots and utilization per doctor and month."""
    return K.doctor_monthly_utilization(_fact_of(spark, folder))


def kpi_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The measure set for the network, each month, specialty and clinic in one result."""
    return K.kpi_grouping_sets(_fact_of(spark, folder))


def unused_capacity_by_time_block(spark: SparkSession, folder: str) -> DataFrame:
    """Unused open capacity and its fee value by clinic, weekday and time block."""
    return K.unused_capacity_by_time_block(_fact_of(spark, folder))


# Opportunities and the action list.

def no_show_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Specialties with at least 500 bookings as no-show risks, scored by leakage."""
    return O.no_show_opportunities(K.specialty_performance(_fact_of(spark, folder)))


def leakage_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Every clinic's lost revenue as an opportunity."""
    return O.leakage_opportunities(K.clinic_performance(_fact_of(spark, folder)))


def utilization_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors with utilization below 0.65, scored by unbooked fee value."""
    return O.utilization_opportunities(K.doctor_utilization(_fact_of(spark, folder)))


def access_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Every specialty's average wait, scored by patient-days waited."""
    return O.access_opportunities(K.specialty_performance(_fact_of(spark, folder)))


def action_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """All four opportunity rules stacked and numbered by priority score."""
    return O.action_opportunities(O.all_opportunities(_fact_of(spark, folder)))


def action_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-priority management actions."""
    return O.action_shortlist(O.all_opportunities(_fact_of(spark, folder)))


# Analyses.

def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One network-wide row of appointments, rates, utilization, wait and leakage."""
    return A.kpi_overview(_fact_of(spark, folder))


def no_show_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Specialty and clinic pairs with at least 80 bookings ranked by no-show rate."""
    return A.no_show_ranking(_clean_of(spark, folder))


def leakage_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every specialty and clinic pair ranked by revenue lost."""
    return A.leakage_ranking(_clean_of(spark, folder))


def no_show_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """No-show rate by weekday and time block, for blocks with at least 100 bookings."""
    return A.no_show_by_time(_clean_of(spark, folder))


def low_utilization_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve lowest-utilization doctors among those with 120 available slots."""
    return A.low_utilization_doctors(K.doctor_utilization(_fact_of(spark, folder)))


def waiting_time_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Specialties ranked by average waiting time, longest first."""
    return A.waiting_time_ranking(K.specialty_performance(_fact_of(spark, folder)))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's no-show rate and leakage beside the previous month present."""
    return A.monthly_trend(K.monthly_kpis(_fact_of(spark, folder)))


def no_show_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """No-show rate by patient type and long-lead booking."""
    return A.no_show_by_segment(_clean_of(spark, folder))


def no_show_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """No-show rate and lost revenue per standardized channel."""
    return A.no_show_by_channel(_clean_of(spark, folder))


def cancellation_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellations and lost revenue by specialty and cleaned reason."""
    return A.cancellation_reason_breakdown(_clean_of(spark, folder))


def double_booked_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Slots with two or more clean bookings, or booked although blocked."""
    return A.double_booked_slots(_fact_of(spark, folder))


def rebooked_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Appointment ids kept more than once, usually on another slot."""
    return A.rebooked_appointments(_clean_of(spark, folder))


def approx_distinct_patients_by_clinic_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients per clinic and slot month."""
    return A.approx_distinct_patients_by_clinic_month(_clean_of(spark, folder))


def wait_time_quantiles_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile wait per specialty."""
    return A.wait_time_quantiles_by_specialty(_clean_of(spark, folder))


# Profiling of the raw tables.

def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored row count of each base table."""
    return P.table_row_counts(load_tables(spark, folder))


def slot_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last slot date and the number of slot rows."""
    return P.slot_date_range(load_tables(spark, folder).slots)


def booking_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last booking date of the raw feed and its row count."""
    return P.booking_date_range(load_tables(spark, folder).appointments_raw)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Raw status values by case-insensitive group, largest first."""
    return P.status_distribution(load_tables(spark, folder).appointments_raw)


def channel_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Raw channel values by case-insensitive group, largest first."""
    return P.channel_distribution(load_tables(spark, folder).appointments_raw)


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values in the feed's status, reason, payment, fee and channel."""
    return P.missing_values(load_tables(spark, folder).appointments_raw)


def duplicate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw booking keys seen more than once, most repeated first."""
    return P.duplicate_candidates(load_tables(spark, folder).appointments_raw)


def status_normalization_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Raw status groups with their folded token before synonym mapping."""
    return P.status_normalization_preview(load_tables(spark, folder).appointments_raw)


def status_standardization_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw status spelling with its canonical status and row count."""
    return P.status_standardization_map(load_tables(spark, folder).appointments_raw)


def channel_standardization_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw channel spelling with its canonical channel and row count."""
    return P.channel_standardization_map(load_tables(spark, folder).appointments_raw)


def clinic_slot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Slot capacity against raw booking rows per clinic name, before cleaning."""
    t = load_tables(spark, folder)
    return P.clinic_slot_profile(t.slots, t.clinics, t.appointments_raw)


def orphan_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bookings whose slot or patient is missing."""
    t = load_tables(spark, folder)
    return P.orphan_bookings(t.appointments_raw, t.slots, t.patients)


# Constraint validation.

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every required column."""
    return V.check_not_null(load_tables(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by two or more rows."""
    return V.check_unique_keys(load_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan child rows of each declared reference."""
    return V.check_foreign_keys(load_tables(spark, folder))


def check_string_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Values longer than their declared limit, per column."""
    return V.check_string_lengths(load_tables(spark, folder))


def load_validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Typed read, the full constraint report, then the tables saved beside it."""
    out = output_folder(spark, "load_validate_tables", fresh=True)
    tables = load_tables(spark, folder)
    parquet.write_table(V.validation_report(tables), f"{out}/validation_report")
    parquet.save_tables(tables, f"{out}/tables")
    return spark.read.parquet(f"{out}/validation_report").orderBy("table_name", "check", "subject")


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and quarantined feed rows, both written; the quarantine is returned.

    The flagged feed is checkpointed once, so the two writes do not repeat the
    reference joins.
    """
    out = output_folder(spark, "quarantine_invalid_rows", fresh=True)
    t = load_tables(spark, folder)
    flagged = V.flag_feed_rows(t.appointments_raw, t.slots, t.patients).checkpoint(eager=True)
    parquet.write_table(V.accepted_rows(flagged), f"{out}/accepted")
    parquet.write_table(V.quarantined_rows(flagged), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# Sources and sinks.

def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed exported to CSV and loaded back with its declared schema."""
    out = output_folder(spark, "csv_round_trip", fresh=True)
    raw = load_tables(spark, folder).appointments_raw
    csv.write_csv(raw, out, APPOINTMENTS_RAW)
    return csv.read_csv(spark, out, APPOINTMENTS_RAW)


def save_tables_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The six tables saved (overwriting), slots by month; row counts read back."""
    out = output_folder(spark, "saved_tables")
    parquet.save_tables(load_tables(spark, folder), out)
    return parquet.row_counts(parquet.load_saved_tables(spark, out))


def register_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """The six reporting views registered by name; row counts queried through SQL.

    Clean bookings and the fact are written once, and all views read them.
    """
    clean = _stored_clean(spark, folder, "register_sql_views")
    path = output_folder(spark, "register_sql_views/slot_fact", fresh=True)
    built = slot_fact_from_clean(slot_dimension(load_tables(spark, folder)), clean)
    parquet.write_table(built, path, partition_by="month_start")
    fact = spark.read.schema(built.schema).parquet(path).select(*built.columns)
    catalog.register_views({
        "v_appointments_clean": clean,
        "v_slot_fact": fact,
        "v_monthly_kpis": K.monthly_kpis(fact),
        "v_specialty_performance": K.specialty_performance(fact),
        "v_clinic_performance": K.clinic_performance(fact),
        "v_action_opportunities": O.action_opportunities(O.all_opportunities(fact)),
    })
    return catalog.view_row_counts(spark)


# Planning and risk.

def slot_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Planned slots for 2025 from the doctor roster."""
    t = load_tables(spark, folder)
    return calendar.slot_calendar(t.doctors, t.specialties)


def no_show_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean booking with the hand-set rule's risk score."""
    return risk.no_show_risk_score(_clean_of(spark, folder))


def risk_score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Observed no-show share per risk score band."""
    return risk.risk_score_calibration(_clean_of(spark, folder))


def risk_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The rule's weights refitted by least squares on observed outcomes."""
    return risk.risk_weight_fit(_clean_of(spark, folder))


def no_show_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the clean bookings, save the model for scoring new bookings, score every booking.

    The clean bookings are written once and read back, so fitting (several
    passes) and scoring do not repeat the deduplication and joins.
    """
    out = output_folder(spark, "no_show_model", fresh=True)
    parquet.write_table(_clean_of(spark, folder), f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    fitted = model.fit_no_show_model(clean)
    fitted.write().overwrite().save(f"{out}/model")
    return model.score_no_show(PipelineModel.load(f"{out}/model"), clean)


def full_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain into `<shared folder>/slotlens/report`, replaced on each run."""
    return report_run.run_report(spark, folder, output_folder(spark, "report"))


def no_show_by_lead_band(spark: SparkSession, folder: str) -> DataFrame:
    """No-show rate and lost revenue by booking lead band."""
    return A.no_show_by_lead_band(_clean_of(spark, folder))


def no_show_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """No-show rate and lost revenue by specialty and age group."""
    return A.no_show_by_age_group(_clean_of(spark, folder))


def clinic_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's share of a clinic's bookings per slot month."""
    return A.clinic_channel_mix(_clean_of(spark, folder))


def doctor_blocked_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked slots per doctor and month with the bookings still on them."""
    return K.doctor_blocked_capacity(_fact_of(spark, folder))


# What a patient's other bookings say about one.

def patient_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean booking with its patient's attendance as known when it was booked."""
    return patient_history.patient_history_features(_stored_clean(
        spark, folder, "patient_history_features", patient_history.HISTORY_COLUMNS))


def missed_visit_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Missed visits made up for later, and the revenue won back, by clinic and specialty."""
    return patient_history.missed_visit_recovery(_stored_clean(
        spark, folder, "missed_visit_recovery", patient_history.RECOVERY_COLUMNS))


def patient_booking_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits that overlap another visit of the same patient."""
    return patient_history.patient_booking_conflicts(_stored_clean(
        spark, folder, "patient_booking_conflicts", patient_history.CONFLICT_COLUMNS))


def rebooking_chains(spark: SparkSession, folder: str) -> DataFrame:
    """What follows each missed visit: further missed ones, and how the chain ends."""
    return patient_history.rebooking_chains(_stored_clean(
        spark, folder, "rebooking_chains", patient_history.CHAIN_COLUMNS))


def patient_reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated patients per clinic and span of months, from monthly summaries stored on the way."""
    reach = PatientReach(spark, output_folder(spark, "patient_reach", fresh=True))
    reach.store(_clean_of(spark, folder))
    return reach.by_period()


# Planning the coming days.

def waitlist_slot_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting bookings that could move forward to slots that would stay unused."""
    return waitlist.waitlist_slot_plan(slot_dimension(load_tables(spark, folder)), _stored_clean(
        spark, folder, "waitlist_slot_plan", waitlist.BOOKING_COLUMNS))


def daily_reminder_list(spark: SparkSession, folder: str) -> DataFrame:
    """The ten bookings that each clinic should confirm before each day."""
    return reminders.daily_reminder_list(_clean_of(spark, folder))


def booking_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected bookings per clinic, specialty and day from `FORECAST_FROM` on, beside the actual ones."""
    return forecast.booking_demand_forecast(_fact_of(spark, folder), FORECAST_FROM)
