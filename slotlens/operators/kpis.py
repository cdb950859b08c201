"""KPI reports over the slot fact at any grain.

Each report aggregates additive partials (`functions.measures`) and finishes
them into rounded measures. Reports that need several grains aggregate the
fact once at a fine grain and roll the small result up, instead of scanning
the fact once per grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlens.functions import measures as M

SPECIALTY_KEYS = ("specialty_id", "specialty_name")
CLINIC_KEYS = ("clinic_id", "clinic_name", "clinic_city")
DOCTOR_KEYS = ("doctor_id", "doctor_name", "clinic_name", "specialty_name")
# The finest grain that every per-specialty, per-clinic and per-doctor report
# rolls up from: one row per doctor and the slot's own clinic and specialty.
ACTION_GRAIN = ("doctor_id", "doctor_name", "clinic_id", "clinic_name", "clinic_city",
                "specialty_id", "specialty_name")

DOCTOR_MEASURES = ("available_slots", "booked_slots", "unused_slots", "utilization_rate",
                   "average_fee")


def kpis_by(fact: DataFrame, keys: Sequence[str], measures: Sequence[str] = M.FULL_MEASURES) -> DataFrame:
    """The measure set at grain `keys`, one row per group present in the fact."""
    return M.finish(M.partials(fact, keys), keys, measures)


def leakage_change(leakage: str = "revenue_leakage", order: str = "month_start",
                   partition: Sequence[str] = ()) -> F.Column:
    """(leakage - previous) / previous over the previous row present, 4 places."""
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    prior = F.lag(leakage).over(w)
    change = F.try_divide(F.col(leakage) - prior, F.nullif(prior, F.lit(0)))
    return F.round(change, 4).cast("decimal(10,4)")


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """The full measure set per slot month with the change in leakage.

    The change compares with the previous month present; missing months are
    not filled. The window runs over one row per month.
    """
    return (kpis_by(fact, ["month_start"])
            .withColumn("revenue_leakage_mom_change", leakage_change()))


def monthly_kpis_by(fact: DataFrame, key: str, carried: str) -> DataFrame:
    """Monthly measures per `key`, with the change against that key's previous month."""
    keys = [key, carried, "month_start"]
    return (kpis_by(fact, keys)
            .withColumn("revenue_leakage_mom_change", leakage_change(partition=[key])))


def monthly_kpis_by_clinic(fact: DataFrame) -> DataFrame:
    return monthly_kpis_by(fact, "clinic_id", "clinic_name")


def monthly_kpis_by_specialty(fact: DataFrame) -> DataFrame:
    return monthly_kpis_by(fact, "specialty_id", "specialty_name")


def action_partials(fact: DataFrame) -> DataFrame:
    """Partial aggregates at the fine doctor grain shared by the performance views."""
    return M.partials(fact, ACTION_GRAIN)


def specialty_performance(fact: DataFrame | None = None, parts: DataFrame | None = None) -> DataFrame:
    if parts is None:
        return kpis_by(fact, SPECIALTY_KEYS, M.PERFORMANCE_MEASURES)
    return M.finish(M.rollup(parts, SPECIALTY_KEYS), SPECIALTY_KEYS, M.PERFORMANCE_MEASURES)


def clinic_performance(fact: DataFrame | None = None, parts: DataFrame | None = None) -> DataFrame:
    if parts is None:
        return kpis_by(fact, CLINIC_KEYS, M.PERFORMANCE_MEASURES)
    return M.finish(M.rollup(parts, CLINIC_KEYS), CLINIC_KEYS, M.PERFORMANCE_MEASURES)


def doctor_utilization(fact: DataFrame | None = None, min_available: int = 120,
                       parts: DataFrame | None = None) -> DataFrame:
    """Utilization per doctor with at least `min_available` available slots.

    A slot with two bookings counts twice; average_fee is the mean standard
    fee over all the doctor's fact rows.
    """
    grouped = M.partials(fact, DOCTOR_KEYS) if parts is None else M.rollup(parts, DOCTOR_KEYS)
    return (grouped.where(F.col("available_slots") >= min_available)
            .transform(lambda d: M.finish(d, DOCTOR_KEYS, DOCTOR_MEASURES)))


def kpis_by_grain(fact: DataFrame, grain: Sequence[str] = ("clinic_id", "specialty_id", "month_start"),
                  carried: Sequence[str] = ("clinic_name", "specialty_name")) -> DataFrame:
    """The full measure set at a chosen grain, with descriptive columns carried.

    Carried columns must be functions of the grain (a name of an id).
    """
    order = {"clinic_id": 0, "clinic_name": 1, "specialty_id": 2, "specialty_name": 3, "month_start": 4}
    keys = sorted([*grain, *carried], key=lambda k: order.get(k, 99))
    return kpis_by(fact, keys)


def doctor_monthly_utilization(fact: DataFrame) -> DataFrame:
    keys = ["doctor_id", "doctor_name", "month_start"]
    return M.finish(M.partials(fact, keys), keys,
                    ["available_slots", "booked_slots", "unused_slots", "utilization_rate",
                     "no_show_appointments"])


GROUPING_GRAINS: dict[str, tuple[str, ...]] = {
    "network": (),
    "month": ("month_start",),
    "specialty": ("specialty_id",),
    "clinic": ("clinic_id",),
}


def kpi_grouping_sets(fact: DataFrame) -> DataFrame:
    """The measure set for the network, each month, each specialty and each clinic.

    The fact is aggregated once to (month, specialty, clinic) partials; the four
    grains are grouping sets over that small result, so the fact is not
    expanded fourfold.
    """
    keys = ["month_start", "specialty_id", "clinic_id"]
    fine = M.partials(fact, keys)
    sets = [list(cols) for cols in GROUPING_GRAINS.values()]
    rolled = fine.groupingSets(sets, *keys).agg(
        *[F.sum(c).alias(c) for c in M.PARTIAL_COLUMNS],
        F.grouping_id(*keys).alias("_gid"))
    # grouping_id bits: month_start is the high bit, clinic_id the low bit.
    gid_of = {"network": 7, "month": 3, "specialty": 5, "clinic": 6}
    grain = None
    for name, gid in gid_of.items():
        cond = F.col("_gid") == gid
        grain = F.when(cond, F.lit(name)) if grain is None else grain.when(cond, F.lit(name))
    return M.finish(rolled.withColumn("grain", grain), ["grain", *keys])


def unused_capacity_by_time_block(fact: DataFrame) -> DataFrame:
    """Where open capacity goes unused, by clinic, weekday and time block."""
    keys = ["clinic_id", "clinic_name", "weekday_name", "time_block"]
    unused = F.col("is_unused") == 1
    return (fact.groupBy(*keys).agg(
                M.n(F.col("is_available") == 1).alias("available_slots"),
                M.n(F.col("is_booked") == 1).alias("booked_slots"),
                M.n(unused).alias("unused_slots"),
                F.sum(F.when(unused, F.col("standard_fee"))).alias("_lost"))
            .select(*keys,
                    F.col("available_slots").cast("bigint"), F.col("booked_slots").cast("bigint"),
                    F.col("unused_slots").cast("bigint"),
                    M.count_ratio(F.col("unused_slots"), F.col("available_slots")).alias("unused_share"),
                    F.coalesce(F.col("_lost"), F.lit(0)).cast("decimal(18,2)").alias("lost_capacity_value"))
            .orderBy(F.col("lost_capacity_value").desc(), *keys))


def doctor_blocked_capacity(fact: DataFrame) -> DataFrame:
    """Blocked slots per doctor and slot month, and the bookings still attached to them.

    blocked_slots counts distinct blocked slots; bookings_on_blocked counts
    clean bookings on them; blocked_fee_value sums the standard fee of the
    blocked slots. Doctors and months without a blocked slot are absent.
    """
    keys = ["doctor_id", "doctor_name", "month_start"]
    blocked = fact.where(F.col("is_available") == 0)
    per_slot = (blocked.groupBy(*keys, "slot_id", "standard_fee")
                .agg(F.count("appointment_id").alias("_bookings")))
    return (per_slot.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("blocked_slots"),
                 F.sum("_bookings").cast("bigint").alias("bookings_on_blocked"),
                 F.sum("standard_fee").cast("decimal(18,2)").alias("blocked_fee_value"))
            .orderBy("doctor_id", "month_start"))
