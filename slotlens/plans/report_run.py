"""The whole reporting chain, from the six raw tables to the action shortlist.

Order: typed load; constraint validation; profiling; clean bookings written;
slot fact written (partitioned by slot month); reporting views registered over
the written tables; the eight analyses written. Clean bookings and the fact
are written once and read back, so every later report starts from stored
tables instead of repeating the deduplication and joins, and a lost executor
costs a re-read rather than a recomputation of the chain. All outputs live
under one folder and are replaced on a rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from slotlens.operators import analyses as A
from slotlens.operators import kpis as K
from slotlens.operators import opportunities as O
from slotlens.operators import profiling as P
from slotlens.operators import validation as V
from slotlens.operators.cleaning import (
    CLEAN_COLUMNS,
    appointments_clean,
    slot_dimension,
    small_dimensions,
)
from slotlens.operators.facts import FACT_COLUMNS, slot_fact_from_clean
from slotlens.sources import catalog
from slotlens.sources.parquet import write_table
from slotlens.tables import Tables, load_tables

PROFILES: dict[str, Callable[[Tables], DataFrame]] = {
    "table_row_counts": P.table_row_counts,
    "slot_date_range": lambda t: P.slot_date_range(t.slots),
    "booking_date_range": lambda t: P.booking_date_range(t.appointments_raw),
    "status_distribution": lambda t: P.status_distribution(t.appointments_raw),
    "channel_distribution": lambda t: P.channel_distribution(t.appointments_raw),
    "missing_values": lambda t: P.missing_values(t.appointments_raw),
    "duplicate_candidates": lambda t: P.duplicate_candidates(t.appointments_raw),
    "status_normalization_preview": lambda t: P.status_normalization_preview(t.appointments_raw),
    "clinic_slot_profile": lambda t: P.clinic_slot_profile(t.slots, t.clinics, t.appointments_raw),
    "orphan_bookings": lambda t: P.orphan_bookings(t.appointments_raw, t.slots, t.patients),
}


def _written(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)


def write_all(outputs: dict[str, DataFrame], parallel: int) -> None:
    """Write independent results as concurrent Spark jobs.

    Each report is small, so one job alone leaves most executors idle; the
    scheduler interleaves the jobs' tasks. A failure in any write is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(write_table, df, path) for path, df in outputs.items()]:
            future.result()


def run_report(spark: SparkSession, folder: str, out: str, parallel: int = 4) -> DataFrame:
    """Run the chain over the tables in `folder`, writing every result under `out`.

    Independent reports of one step are written concurrently, up to
    `parallel` jobs at a time. Returns the action shortlist as written.
    """
    out = out.rstrip("/")
    tables = load_tables(spark, folder)
    reports = {f"{out}/validation/constraints": V.validation_report(tables)}
    reports.update({f"{out}/profiling/{name}": profile(tables) for name, profile in PROFILES.items()})
    write_all(reports, parallel)

    small = small_dimensions(tables)
    slot_dim = slot_dimension(tables, small)
    clean = _written(spark, appointments_clean(tables, slot_dim, small), f"{out}/appointments_clean")
    clean = clean.select(*CLEAN_COLUMNS)
    fact = _written(spark, slot_fact_from_clean(slot_dim, clean), f"{out}/slot_fact",
                    partition_by="month_start").select(*FACT_COLUMNS)

    monthly = K.monthly_kpis(fact)
    parts = _written(spark, K.action_partials(fact), f"{out}/partials/actions")
    specialty = K.specialty_performance(parts=parts)
    opportunities = _written(spark, O.all_opportunities(parts=parts), f"{out}/partials/opportunities")
    views = {
        "v_monthly_kpis": monthly,
        "v_specialty_performance": specialty,
        "v_clinic_performance": K.clinic_performance(parts=parts),
        "v_action_opportunities": O.action_opportunities(opportunities),
    }
    write_all({f"{out}/views/{name}": df for name, df in views.items()}, parallel)
    catalog.register_views({"v_appointments_clean": clean, "v_slot_fact": fact} | {
        name: spark.read.schema(df.schema).parquet(f"{out}/views/{name}") for name, df in views.items()})

    analyses = {
        "kpi_overview": A.kpi_overview(fact),
        "no_show_ranking": A.no_show_ranking(clean),
        "leakage_ranking": A.leakage_ranking(clean),
        "no_show_by_time": A.no_show_by_time(clean),
        "low_utilization_doctors": A.low_utilization_doctors(K.doctor_utilization(parts=parts)),
        "waiting_time_ranking": A.waiting_time_ranking(specialty),
        "monthly_trend": A.monthly_trend(monthly),
        "action_shortlist": O.action_shortlist(opportunities),
    }
    write_all({f"{out}/analyses/{name}": df for name, df in analyses.items()}, parallel)
    return spark.read.parquet(f"{out}/analyses/action_shortlist").orderBy("priority_rank")
