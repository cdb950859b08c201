"""Analyses over clean bookings and the slot fact.

Rankings run over aggregated groups, never over bookings. Groups whose number
grows with the network (specialty and clinic pairs) are ranked with the
distributed ranking of `operators.ranking`; a window over one ordered
partition is used only where the rows are bounded (ten specialties, the
months of a calendar, the rows kept by a top-k).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlens.functions import measures as M
from slotlens.operators.ranking import global_rank


def kpi_overview(fact: DataFrame) -> DataFrame:
    """One network-wide row of appointments, outcome rates, utilization, wait and leakage."""
    return M.finish(M.partials(fact, []), [], [
        "total_appointments", "attended_appointments", "no_show_rate", "cancellation_rate",
        "utilization_rate", "avg_wait_time_days", "avg_booking_lead_days", "revenue_leakage"])


def _no_show_groups(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (clean.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.sum("is_no_show").cast("bigint").alias("no_show_appointments"))
            .withColumn("no_show_rate",
                        M.count_ratio(F.col("no_show_appointments"), F.col("appointments"))))


def no_show_ranking(clean: DataFrame, min_appointments: int = 80) -> DataFrame:
    """Specialty and clinic name pairs with enough bookings, ranked by no-show rate.

    Names are compared exactly, so clinics sharing a name merge.
    """
    groups = (_no_show_groups(clean, ["specialty_name", "clinic_name"])
              .where(F.col("appointments") >= min_appointments))
    return (global_rank(groups, "no_show_rate", descending=True, name="no_show_rank")
            .select("specialty_name", "clinic_name", "appointments", "no_show_appointments",
                    "no_show_rate", "no_show_rank")
            .orderBy("no_show_rank", F.col("appointments").desc(), "specialty_name", "clinic_name"))


def leakage_ranking(clean: DataFrame) -> DataFrame:
    """Every specialty and clinic name pair ranked by revenue lost."""
    groups = (clean.groupBy("specialty_name", "clinic_name")
              .agg(F.count(F.lit(1)).alias("appointments"),
                   M.money(F.sum("revenue_lost")).alias("revenue_leakage")))
    return (global_rank(groups, "revenue_leakage", descending=True, name="leakage_rank")
            .select("specialty_name", "clinic_name", "appointments", "revenue_leakage", "leakage_rank")
            .orderBy("leakage_rank", "specialty_name", "clinic_name"))


def no_show_by_time(clean: DataFrame, min_appointments: int = 100) -> DataFrame:
    """No-show rate by weekday and time block, for blocks with enough bookings."""
    return (_no_show_groups(clean, ["weekday_name", "time_block"])
            .where(F.col("appointments") >= min_appointments)
            .orderBy(F.col("no_show_rate").desc(), F.col("appointments").desc(),
                     "weekday_name", "time_block"))


def low_utilization_doctors(doctor_util: DataFrame, limit: int = 12) -> DataFrame:
    """The `limit` lowest-utilization doctors, dense-ranked by rounded rate.

    A distributed top-k takes the rows first. Every doctor with a lower rate
    than a kept row is itself kept, so dense ranks computed on the kept rows
    equal the ranks over all doctors.
    """
    order = [F.col("utilization_rate").asc(), F.col("available_slots").desc(), F.col("doctor_id")]
    top = doctor_util.orderBy(*order).limit(limit)
    rank = F.dense_rank().over(Window.orderBy(F.col("utilization_rate").asc()))
    return (top.withColumn("low_utilization_rank", rank)
            .select("doctor_id", "doctor_name", "clinic_name", "specialty_name", "available_slots",
                    "booked_slots", "unused_slots", "utilization_rate", "low_utilization_rank")
            .orderBy("low_utilization_rank", F.col("available_slots").desc(), "doctor_id"))


def waiting_time_ranking(specialty_perf: DataFrame) -> DataFrame:
    """Specialties ranked by rounded average wait, longest first; NULL ranks last."""
    rank = F.rank().over(Window.orderBy(F.col("avg_wait_time_days").desc_nulls_last()))
    return (specialty_perf
            .select("specialty_name", "total_appointments", "avg_wait_time_days",
                    "avg_booking_lead_days")
            .withColumn("waiting_time_rank", rank)
            .orderBy("waiting_time_rank", "specialty_name"))


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Each month beside the previous month present, with the changes."""
    w = Window.orderBy("month_start")
    prior_rate = F.lag("no_show_rate").over(w)
    return (monthly.select(
                "month_start", "total_appointments", "no_show_rate", "revenue_leakage",
                prior_rate.alias("prior_month_no_show_rate"),
                F.round(F.col("no_show_rate") - prior_rate, 4).cast("decimal(10,4)")
                .alias("no_show_rate_point_change"),
                F.lag("revenue_leakage").over(w).alias("prior_month_revenue_leakage"),
                "revenue_leakage_mom_change")
            .orderBy("month_start"))


def no_show_by_segment(clean: DataFrame, long_lead_days: int = 21) -> DataFrame:
    """No-show rate of first-time and returning patients, split by long-lead bookings."""
    long_lead = F.when(F.col("booking_lead_days") > long_lead_days, 1).otherwise(0)
    return (_no_show_groups(clean.withColumn("is_long_lead", long_lead),
                            ["patient_type", "is_long_lead"])
            .orderBy("patient_type", "is_long_lead"))


def no_show_by_channel(clean: DataFrame) -> DataFrame:
    """No-show rate and lost revenue per standardized booking channel."""
    groups = (clean.groupBy("source_channel")
              .agg(F.count(F.lit(1)).alias("appointments"),
                   F.sum("is_no_show").cast("bigint").alias("no_show_appointments"),
                   M.money(F.sum("revenue_lost")).alias("revenue_leakage")))
    return (groups.select(
                "source_channel", "appointments", "no_show_appointments",
                M.count_ratio(F.col("no_show_appointments"), F.col("appointments")).alias("no_show_rate"),
                "revenue_leakage")
            .orderBy(F.col("no_show_rate").desc(), "source_channel"))


def cancellation_reason_breakdown(clean: DataFrame) -> DataFrame:
    """Cancellations and lost revenue by specialty and cleaned reason (case kept)."""
    return (clean.where(F.col("is_cancelled") == 1)
            .groupBy("specialty_name", "cancellation_reason")
            .agg(F.count(F.lit(1)).alias("cancellations"),
                 F.sum("is_late_cancelled").cast("bigint").alias("late_cancellations"),
                 M.money(F.sum("revenue_lost")).alias("revenue_lost"))
            .orderBy(F.col("cancellations").desc(), "specialty_name", "cancellation_reason"))


def double_booked_slots(fact: DataFrame) -> DataFrame:
    """Slots with two or more clean bookings, or a booking although blocked."""
    per_slot = (fact.groupBy("slot_id", "doctor_id", "slot_date", "is_available")
                .agg(F.sum("is_booked").cast("bigint").alias("bookings"))
                .where(F.col("bookings") >= 1))
    issues = F.filter(F.array(
        F.when(F.col("bookings") >= 2, F.lit("double_booked")),
        F.when(F.col("is_available") == 0, F.lit("booked_blocked"))), lambda x: x.isNotNull())
    return (per_slot.select("slot_id", F.explode(issues).alias("issue"), "doctor_id", "slot_date",
                            "bookings")
            .orderBy("slot_id", "issue"))


def rebooked_appointments(clean: DataFrame) -> DataFrame:
    """Appointment ids that survive cleaning more than once, usually on another slot."""
    return (clean.groupBy("appointment_id")
            .agg(F.count(F.lit(1)).alias("clean_rows"),
                 F.count_distinct("slot_id").alias("distinct_slots"),
                 F.min("booked_at").alias("first_booked_at"),
                 F.max("booked_at").alias("last_booked_at"))
            .where(F.col("clean_rows") >= 2)
            .orderBy("appointment_id"))


def approx_distinct_patients_by_clinic_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per clinic and slot month.

    A fixed-size sketch per group, merged map-side, so a group as large as the
    walk-in record never collects its ids in one place.
    """
    return (clean.withColumn("month_start", F.trunc("slot_date", "month"))
            .groupBy("clinic_id", "clinic_name", "month_start")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.approx_count_distinct("patient_id", rsd).cast("double")
                 .alias("approx_distinct_patients"))
            .orderBy("clinic_id", "month_start"))


def wait_time_quantiles_by_specialty(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile wait per specialty from a mergeable quantile sketch.

    `percentile_approx` keeps a bounded summary per group, so its rank error is
    at most 1/accuracy of the group's rows however large the group is.
    """
    q = F.percentile_approx("wait_time_days", [0.5, 0.9], accuracy)
    return (clean.where(F.col("wait_time_days").isNotNull())
            .groupBy("specialty_id", "specialty_name")
            .agg(F.count(F.lit(1)).alias("bookings"), q.alias("_q"))
            .select("specialty_id", "specialty_name", "bookings",
                    F.col("_q")[0].cast("int").alias("p50_wait_days"),
                    F.col("_q")[1].cast("int").alias("p90_wait_days"))
            .orderBy("specialty_id"))


# Lead-time bands in days: (label, lowest lead in the band); a band runs to the next one's start.
LEAD_BANDS: tuple[tuple[str, int], ...] = (
    ("same_day", 0), ("1_7_days", 1), ("8_14_days", 8), ("15_21_days", 15),
    ("22_42_days", 22), ("over_42_days", 43),
)


def lead_band(lead: str = "booking_lead_days") -> F.Column:
    """The band of a lead time; negative leads (recorded after the visit) and NULL have their own."""
    c = F.col(lead)
    band = F.when(c.isNull(), F.lit("unknown")).when(c < 0, F.lit("after_visit"))
    for (label, _), (_, nxt) in zip(LEAD_BANDS, [*LEAD_BANDS[1:], (None, None)]):
        band = band.when(c < nxt, F.lit(label)) if nxt is not None else band.otherwise(F.lit(label))
    return band


def no_show_by_lead_band(clean: DataFrame) -> DataFrame:
    """No-show rate and lost revenue by how far ahead the visit was booked."""
    order = F.create_map(*[x for i, (label, _) in enumerate(LEAD_BANDS) for x in (F.lit(label), F.lit(i))])
    return (clean.withColumn("lead_band", lead_band())
            .groupBy("lead_band")
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.sum("is_no_show").cast("bigint").alias("no_show_appointments"),
                 M.money(F.sum("revenue_lost")).alias("revenue_leakage"))
            .select("lead_band", "appointments", "no_show_appointments",
                    M.count_ratio(F.col("no_show_appointments"), F.col("appointments")).alias("no_show_rate"),
                    "revenue_leakage")
            .orderBy(F.coalesce(order[F.col("lead_band")], F.lit(99)), "lead_band"))


def no_show_by_age_group(clean: DataFrame) -> DataFrame:
    """No-show rate and lost revenue per specialty and patient age group (NULL its own group)."""
    groups = (clean.groupBy("specialty_name", "age_group")
              .agg(F.count(F.lit(1)).alias("appointments"),
                   F.sum("is_no_show").cast("bigint").alias("no_show_appointments"),
                   M.money(F.sum("revenue_lost")).alias("revenue_leakage")))
    return (groups.select(
                "specialty_name", "age_group", "appointments", "no_show_appointments",
                M.count_ratio(F.col("no_show_appointments"), F.col("appointments")).alias("no_show_rate"),
                "revenue_leakage")
            .orderBy("specialty_name", F.col("age_group").asc_nulls_last()))


def clinic_channel_mix(clean: DataFrame) -> DataFrame:
    """Each standardized channel's share of a clinic's bookings per slot month.

    The share's denominator is a window over the few channel rows of one
    clinic and month, after aggregation.
    """
    keys = ["clinic_id", "clinic_name", "month_start"]
    per_channel = (clean.withColumn("month_start", F.trunc("slot_date", "month"))
                   .groupBy(*keys, "source_channel")
                   .agg(F.count(F.lit(1)).alias("bookings")))
    total = F.sum("bookings").over(Window.partitionBy("clinic_id", "month_start"))
    return (per_channel.withColumn("clinic_month_bookings", total)
            .withColumn("channel_share",
                        M.count_ratio(F.col("bookings"), F.col("clinic_month_bookings")))
            .select(*keys, "source_channel", "bookings", "clinic_month_bookings", "channel_share")
            .orderBy("clinic_id", "month_start", F.col("bookings").desc(), "source_channel"))
