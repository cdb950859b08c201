"""Expected bookings per clinic, specialty and day, from planned capacity and past demand.

Slots are planned ahead, so the open question is which share of them gets
booked. That share is learnt per clinic, specialty and weekday. Recent weeks
count more, which follows slow changes. A weekday with few slots says little,
so its share is drawn towards that of the clinic and specialty, which in turn
is drawn towards that of the whole network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 90
# Slots' worth of belief in the coarser share.
PRIOR_SLOTS = 40.0
UNIT = ("clinic_id", "specialty_id")


def daily_demand(fact: DataFrame) -> DataFrame:
    """(clinic_id, specialty_id, slot_date, weekday, available_slots, bookings): one row per day with slots."""
    # A slot booked twice has two rows in the fact; it counts once as a slot.
    per_slot = fact.groupBy(*UNIT, "slot_date", "slot_id").agg(
        F.max(F.when(F.col("is_available") == 1, 1).otherwise(0)).alias("open"), F.sum("is_booked").alias("booked"))
    return (per_slot.groupBy(*UNIT, "slot_date").agg(F.sum("open").cast("bigint").alias("available_slots"),
                                                     F.sum("booked").cast("bigint").alias("bookings"))
            .withColumn("weekday", F.weekday("slot_date")))


def _share(booked: Column, slots: Column, coarser: Column) -> Column:
    return (F.coalesce(booked, F.lit(0.0)) + PRIOR_SLOTS * coarser) / (F.coalesce(slots, F.lit(0.0)) + PRIOR_SLOTS)


def booking_demand_forecast(fact: DataFrame, forecast_from: dt.date, half_life_days: int = HALF_LIFE_DAYS) -> DataFrame:
    """Expected and actual bookings for every day with slots from `forecast_from` on.

    Only bookings of earlier days are learnt from. Without any, nothing is expected.
    """
    start = F.lit(forecast_from)
    demand = daily_demand(fact)
    weight = F.pow(F.lit(0.5), F.datediff(start, "slot_date") / half_life_days)
    past = demand.where(F.col("slot_date") < start).groupBy(*UNIT, "weekday").agg(
        F.sum(weight * F.col("bookings")).alias("booked"), F.sum(weight * F.col("available_slots")).alias("slots"))
    units = past.groupBy(*UNIT).agg(F.sum("booked").alias("unit_booked"), F.sum("slots").alias("unit_slots"))
    network = past.agg(F.coalesce(F.sum("booked") / F.nullif(F.sum("slots"), F.lit(0.0)), F.lit(0.0)))
    return (demand.where(F.col("slot_date") >= start)
            .join(past, [*UNIT, "weekday"], "left").join(units, list(UNIT), "left")
            .withColumn("unit_share", _share(F.col("unit_booked"), F.col("unit_slots"), network.scalar()))
            .select(*UNIT, "slot_date", "available_slots",
                    (F.col("available_slots") * _share(F.col("booked"), F.col("slots"), F.col("unit_share"))).alias("forecast_bookings"),
                    F.col("bookings").alias("actual_bookings")))
