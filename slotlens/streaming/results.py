"""Report tables kept current as the clean bookings change.

Each table holds additive partial aggregates partitioned by slot month. After
a batch, only the slot months it changed are recomputed (from those months'
slots and clean bookings) and their partitions replaced; the report is then
finished from the small partial table when read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.functions import measures as M
from slotlens.operators import kpis
from slotlens.operators.cleaning import slot_dimension
from slotlens.operators.facts import slot_fact_from_clean
from slotlens.plans.booking_store import (
    CLEAN_PARTITION,
    BookingStore,
    Months,
    months_in,
)
from slotlens.tables import Tables


def replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Overwrite only the partitions present in `df`.

    A stop in between can lose a report's month until the batch is applied
    again, which recomputes it from the booking store.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def _slots_of(tables: Tables, months: Months) -> Tables:
    """Tables with only the slots of `months`.

    Besides the exact month test, a plain range on slot_date is added so the
    filter is pushed into the Parquet scan and row groups outside the range are
    skipped.
    """
    dated = sorted(m for m in months if m is not None)
    if not dated:
        return tables.with_table("slots", tables.slots.limit(0))
    last = dated[-1]
    end = (last.replace(year=last.year + 1, month=1) if last.month == 12
           else last.replace(month=last.month + 1))
    slots = tables.slots.where((F.col("slot_date") >= F.lit(dated[0])) & (F.col("slot_date") < F.lit(end))
                               & F.trunc("slot_date", "month").isin(dated))
    return tables.with_table("slots", slots)


@dataclass(frozen=True)
class MonthlyKpiTable:
    """The monthly measure set, maintained from the booking store and static slots."""
    spark: SparkSession
    path: str

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.path)
        except AnalysisException:
            return False
        return True

    def refresh(self, store: BookingStore, tables: Tables, months: Months | None = None,
                small: set[str] | None = None) -> None:
        """Recompute `months` (all slot months when None) and replace their partitions."""
        if months is None:
            months = months_in(tables.slots.select(F.trunc("slot_date", "month").alias("m")), "m")
        months = [m for m in months if m is not None]
        if not months:
            return
        fact = slot_fact_from_clean(slot_dimension(_slots_of(tables, months), small),
                                    store.clean(months))
        parts = M.partials(fact, [CLEAN_PARTITION])
        replace_partitions(parts, self.path, CLEAN_PARTITION)

    def read(self) -> DataFrame:
        parts = self.spark.read.parquet(self.path)
        return (M.finish(parts, ["month_start"])
                .withColumn("revenue_leakage_mom_change", kpis.leakage_change())
                .orderBy("month_start"))


@dataclass(frozen=True)
class NoShowByTimeTable:
    """No-show counts by weekday and time block, kept per slot month."""
    spark: SparkSession
    path: str
    min_appointments: int = 100

    def refresh(self, store: BookingStore, months: Months) -> None:
        months = [m for m in months if m is not None]
        if not months:
            return
        parts = (store.clean(months)
                 .withColumn(CLEAN_PARTITION, F.trunc("slot_date", "month"))
                 .groupBy(CLEAN_PARTITION, "weekday_name", "time_block")
                 .agg(F.count(F.lit(1)).alias("appointments"),
                      F.sum("is_no_show").cast("bigint").alias("no_show_appointments")))
        replace_partitions(parts, self.path, CLEAN_PARTITION)

    def read(self) -> DataFrame:
        try:
            parts = self.spark.read.parquet(self.path)
        except AnalysisException:
            parts = None
        if parts is None:
            return self.spark.createDataFrame(
                [], "weekday_name string, time_block string, appointments bigint, "
                    "no_show_appointments bigint, no_show_rate decimal(10,4)")
        totals = (parts.groupBy("weekday_name", "time_block")
                  .agg(F.sum("appointments").cast("bigint").alias("appointments"),
                       F.sum("no_show_appointments").cast("bigint").alias("no_show_appointments")))
        return (totals.where(F.col("appointments") >= self.min_appointments)
                .withColumn("no_show_rate",
                            M.count_ratio(F.col("no_show_appointments"), F.col("appointments")))
                .orderBy(F.col("no_show_rate").desc(), F.col("appointments").desc(),
                         "weekday_name", "time_block"))

