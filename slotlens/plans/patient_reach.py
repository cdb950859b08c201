"""How many different patients a clinic treated in any span of months, from stored monthly summaries.

Distinct patients of several months cannot be added up, as a patient may come
in each of them. So each clinic and month is summarised by its number of visits
and a sketch of its patients, of a few kilobytes at most whatever their number.
Sketches can be merged: a span's estimate comes from those of its months, and
the bookings are not read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MONTH = "month"
# A sketch of 2^14 registers errs by about 0.8%, so 5% is six standard errors away.
LOG_REGISTERS = 14
SUMMARY = "clinic_id bigint, clinic_name string, visits bigint, patients binary, month date"


def monthly_patients(clean: DataFrame, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """(clinic_id, clinic_name, visits, patients, month): attended visits and the sketch of their patients."""
    return (clean.where("is_attended = 1").groupBy("clinic_id", F.trunc("slot_date", "month").alias(MONTH))
            .agg(F.max("clinic_name").alias("clinic_name"), F.count("*").alias("visits"),
                 F.hll_sketch_agg("patient_id", log_registers).alias("patients"))
            .select("clinic_id", "clinic_name", "visits", "patients", MONTH))


@dataclass(frozen=True)
class PatientReach:
    """The table of monthly summaries, a folder for each month."""
    spark: SparkSession
    path: str

    def store(self, clean: DataFrame) -> None:
        """Adds the months of the given clean bookings, or replaces them; other months stay as they are.

        A month must be complete: bookings stored for it earlier are not added up.
        """
        (monthly_patients(clean).repartition(MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(MONTH).parquet(self.path))

    def summaries(self) -> DataFrame:
        return self.spark.read.schema(SUMMARY).parquet(self.path)

    def by_period(self) -> DataFrame:
        """Visits and estimated patients for each clinic and every span from one of its months to another.

        From each first month on, the sketches are merged month by month, so
        each span adds one sketch to the one before it.
        """
        months = self.summaries()
        firsts = months.select("clinic_id", F.col(MONTH).alias("first_month"))
        spans = Window.partitionBy("clinic_id", "first_month").orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)
        return (months.join(firsts, "clinic_id").where(F.col(MONTH) >= F.col("first_month"))
                .select("clinic_id", "clinic_name", "first_month", F.col(MONTH).alias("last_month"), F.sum("visits").over(spans).alias("visits"),
                        F.hll_sketch_estimate(F.hll_union_agg("patients").over(spans)).cast("double").alias("approx_patients")))
