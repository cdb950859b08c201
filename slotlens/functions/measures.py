"""The measure set of the reports, as additive partial aggregates.

Every measure is finished from sums and counts, so a finer grain can be rolled
up to a coarser one without rescanning the slot fact. Rates are exact decimal
quotients rounded half away from zero; a zero divisor gives NULL. Counts of
flags use `sum(cast(pred as int))`, which is NULL when a group holds no booking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def n(pred: Column) -> Column:
    """Rows where `pred` holds; NULL when it is NULL on every row."""
    return F.sum(pred.cast("int"))


def ratio(num: Column, den: Column, scale: int, precision: int = 10) -> Column:
    """num / den exactly in decimals, rounded half away from zero to `scale` places."""
    if not isinstance(num, Column):
        num = F.lit(num)
    q = F.try_divide(num, F.nullif(den, F.lit(0)).cast("decimal(20,0)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def count_ratio(num: Column, den: Column, scale: int = 4) -> Column:
    return ratio(num.cast("decimal(20,0)"), den, scale)


def money(total: Column) -> Column:
    return F.round(total, 2).cast("decimal(18,2)")


# Additive partial aggregates over slot fact rows.
def fact_partials() -> dict[str, Column]:
    return {
        "total_slots": F.count(F.lit(1)),
        "available_slots": n(F.col("is_available") == 1),
        "booked_slots": n(F.col("is_booked") == 1),
        "unused_slots": n(F.col("is_unused") == 1),
        "total_appointments": F.count("appointment_id"),
        "attended_appointments": n(F.col("is_attended") == 1),
        "no_show_appointments": n(F.col("is_no_show") == 1),
        "cancelled_appointments": n(F.col("is_cancelled") == 1),
        "late_cancelled_appointments": n(F.col("is_late_cancelled") == 1),
        "wait_days_sum": F.sum("wait_time_days"),
        "wait_days_count": F.count("wait_time_days"),
        "lead_days_sum": F.sum("booking_lead_days"),
        "lead_days_count": F.count("booking_lead_days"),
        "revenue_lost_sum": F.sum("revenue_lost"),
        "standard_fee_sum": F.sum("standard_fee"),
        "standard_fee_count": F.count("standard_fee"),
    }


PARTIAL_COLUMNS: tuple[str, ...] = (
    "total_slots", "available_slots", "booked_slots", "unused_slots", "total_appointments",
    "attended_appointments", "no_show_appointments", "cancelled_appointments",
    "late_cancelled_appointments", "wait_days_sum", "wait_days_count", "lead_days_sum",
    "lead_days_count", "revenue_lost_sum", "standard_fee_sum", "standard_fee_count",
)

COUNT_COLUMNS: tuple[str, ...] = (
    "total_slots", "available_slots", "booked_slots", "unused_slots", "total_appointments",
    "attended_appointments", "no_show_appointments", "cancelled_appointments",
    "late_cancelled_appointments",
)

# Finished measures, defined over partial columns.
def finished_measures() -> dict[str, Column]:
    c = F.col
    return {
        **{name: c(name).cast("bigint") for name in COUNT_COLUMNS},
        "no_show_rate": count_ratio(c("no_show_appointments"), c("total_appointments")),
        "cancellation_rate": count_ratio(c("cancelled_appointments"), c("total_appointments")),
        "late_cancellation_rate": count_ratio(c("late_cancelled_appointments"), c("total_appointments")),
        "utilization_rate": count_ratio(c("booked_slots"), c("available_slots")),
        "avg_wait_time_days": ratio(c("wait_days_sum").cast("decimal(20,0)"), c("wait_days_count"), 1),
        "avg_booking_lead_days": ratio(c("lead_days_sum").cast("decimal(20,0)"), c("lead_days_count"), 1),
        "revenue_leakage": money(c("revenue_lost_sum")),
        "average_fee": ratio(c("standard_fee_sum").cast("decimal(28,2)"), c("standard_fee_count"), 2),
    }


FULL_MEASURES: tuple[str, ...] = (
    "total_slots", "available_slots", "booked_slots", "unused_slots", "total_appointments",
    "attended_appointments", "no_show_appointments", "cancelled_appointments",
    "late_cancelled_appointments", "no_show_rate", "cancellation_rate", "late_cancellation_rate",
    "utilization_rate", "avg_wait_time_days", "avg_booking_lead_days", "revenue_leakage",
)

# The per-specialty and per-clinic views leave out the two cancellation rates.
PERFORMANCE_MEASURES: tuple[str, ...] = tuple(
    m for m in FULL_MEASURES if m not in ("cancellation_rate", "late_cancellation_rate")
)


def partials(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial aggregates of the slot fact at grain `keys`."""
    aggs = [e.alias(name) for name, e in fact_partials().items()]
    return fact.groupBy(*keys).agg(*aggs)


def rollup(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial aggregates up to a coarser grain; sums keep NULL when all inputs are NULL."""
    return parts.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in PARTIAL_COLUMNS])


def finish(parts: DataFrame, keys: Sequence[str], measures: Sequence[str] = FULL_MEASURES) -> DataFrame:
    """Turn partial aggregates into rounded measures, keys first."""
    defs = finished_measures()
    return parts.select(*keys, *[defs[m].alias(m) for m in measures])
