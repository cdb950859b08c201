"""Expand a doctor roster into planned capacity.

The calendar of dates and session hours is generated from the parameters, so
its size is bounded by the date range, not by the data; it is broadcast to the
per-doctor workday rows and joined on the weekday.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session hours of a working day: mornings 8-11, afternoons 13-16.
DEFAULT_HOURS: tuple[int, ...] = (8, 9, 10, 11, 13, 14, 15, 16)
# Working days per week by employment type; anything else works two days.
WORKDAYS_PER_WEEK: dict[str, int] = {"full_time": 3}
OTHER_WORKDAYS = 2

CALENDAR_COLUMNS = ("doctor_id", "slot_start", "slot_end", "clinic_id", "specialty_id",
                    "slot_date", "slot_hour", "weekday_name")


def session_calendar(spark: SparkSession, start: dt.date, end: dt.date,
                     hours: Sequence[int] = DEFAULT_HOURS) -> DataFrame:
    """One row per weekday date in [start, end] and session hour, with weekday 0 = Monday."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("slot_date"))
    return (days.withColumn("weekday", F.weekday("slot_date"))
            .where(F.col("weekday") < 5)
            .withColumn("slot_hour", F.explode(F.array(*[F.lit(h) for h in hours]))))


def slot_calendar(doctors: DataFrame, specialties: DataFrame, start: dt.date = dt.date(2025, 1, 1),
                  end: dt.date = dt.date(2025, 12, 31), hours: Sequence[int] = DEFAULT_HOURS) -> DataFrame:
    """Planned slots: each doctor works weekdays (doctor_id + 2i) mod 5 for i below 3 or 2.

    Doctors without a known specialty drop; active dates are not consulted.
    slot_end adds the specialty's visit length to slot_start.
    """
    spark = doctors.sparkSession
    n_days = F.lit(OTHER_WORKDAYS)
    for kind, n in WORKDAYS_PER_WEEK.items():
        n_days = F.when(F.col("employment_type") == kind, F.lit(n)).otherwise(n_days)
    workdays = F.array_distinct(F.transform(
        F.sequence(F.lit(0), n_days - 1), lambda i: F.pmod(F.col("doctor_id") + 2 * i, F.lit(5))))
    roster = (doctors.select("doctor_id", "clinic_id", "specialty_id", "employment_type")
              .join(F.broadcast(specialties.select("specialty_id", "visit_duration_min")),
                    "specialty_id", "inner")
              .withColumn("weekday", F.explode(workdays)))
    calendar = session_calendar(spark, start, end, hours)
    slot_start = F.make_timestamp_ntz(F.year("slot_date"), F.month("slot_date"),
                                      F.dayofmonth("slot_date"), F.col("slot_hour"), F.lit(0), F.lit(0))
    return (roster.join(F.broadcast(calendar), "weekday", "inner")
            .withColumn("slot_start", slot_start)
            .select(
                "doctor_id", "slot_start",
                F.timestamp_add("MINUTE", F.col("visit_duration_min"), F.col("slot_start")).alias("slot_end"),
                "clinic_id", "specialty_id", "slot_date",
                F.col("slot_hour").cast("tinyint").alias("slot_hour"),
                F.date_format("slot_date", "EEEE").alias("weekday_name")))
