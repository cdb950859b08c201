"""Exposing the reporting views to SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VIEW_NAMES = ("v_appointments_clean", "v_slot_fact", "v_monthly_kpis",
              "v_specialty_performance", "v_clinic_performance", "v_action_opportunities")


def register_views(views: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def view_row_counts(spark: SparkSession, names=VIEW_NAMES) -> DataFrame:
    """One row per registered view with its row count, queried through SQL."""
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("view_name"), "row_count") for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
