"""Management actions: four opportunity rules, stacked and ranked by priority.

Each rule turns rows of a performance view into rows of (opportunity_area,
business_issue, metric_name, metric_value, priority_score, recommendation).
Scores mix money with patient-days on purpose; they only order the list.

The stacked list is built in one pass: the slot fact is aggregated once at a
fine doctor grain, rolled up to the specialty, clinic and doctor grains with
grouping sets, and every rolled-up row emits the rows of the rules for its
grain. No branch re-reads the fact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlens.functions import measures as M
from slotlens.operators import kpis
from slotlens.operators.ranking import global_row_number

# The constant recommendation attached by each rule.
RECOMMENDATIONS: dict[str, str] = {
    "No-show risk": "Add confirmation and reminder rules for high-risk appointment types.",
    "Revenue leakage": "Prioritize waitlists and deposits where lost revenue is highest.",
    "Low utilization": "Review schedule mix, weak time blocks and local demand.",
    "Patient access": "Shift capacity toward specialties with long waiting times.",
}

OPPORTUNITY_COLUMNS = ("opportunity_area", "business_issue", "metric_name", "metric_value",
                       "priority_score", "recommendation")
ACTION_COLUMNS = ("priority_rank", "opportunity_area", "business_issue", "metric_name",
                  "metric_value", "recommendation")

GRAIN_KEYS: dict[str, tuple[str, ...]] = {
    "specialty": kpis.SPECIALTY_KEYS,
    "clinic": kpis.CLINIC_KEYS,
    "doctor": kpis.DOCTOR_KEYS,
}


@dataclass(frozen=True)
class Rule:
    area: str
    grain: str
    metric: str
    issue: Callable[[], Column]
    value: Callable[[], Column]
    score: Callable[[], Column]
    keep: Callable[[], Column]

    def fields(self) -> list[Column]:
        return [
            F.lit(self.area).alias("opportunity_area"),
            self.issue().alias("business_issue"),
            F.lit(self.metric).alias("metric_name"),
            self.value().cast("decimal(20,4)").alias("metric_value"),
            self.score().cast("decimal(20,4)").alias("priority_score"),
            F.lit(RECOMMENDATIONS[self.area]).alias("recommendation"),
        ]

    def apply(self, view: DataFrame) -> DataFrame:
        return view.where(self.keep()).select(*self.fields())


def rules(min_appointments: int = 500, min_available: int = 120, below: float = 0.65) -> list[Rule]:
    c = F.col
    return [
        # Specialties with enough bookings, whatever their rate, scored by leakage.
        Rule("No-show risk", "specialty", "no_show_rate",
             lambda: F.concat(c("specialty_name"), F.lit(" no-show rate")),
             lambda: c("no_show_rate"), lambda: c("revenue_leakage"),
             lambda: c("total_appointments") >= min_appointments),
        # Every clinic's lost revenue; clinics sharing a name stay separate rows.
        Rule("Revenue leakage", "clinic", "revenue_leakage",
             lambda: F.concat(c("clinic_name"), F.lit(" lost revenue")),
             lambda: c("revenue_leakage"), lambda: c("revenue_leakage"),
             lambda: F.lit(True)),
        # Doctors whose rounded rate is below `below`, scored by the fee value of
        # unbooked available slots (negative when overbooked).
        Rule("Low utilization", "doctor", "utilization_rate",
             lambda: F.concat(c("doctor_name"), F.lit(" utilization at "), c("clinic_name")),
             lambda: c("utilization_rate"),
             lambda: (c("available_slots") - c("booked_slots")) * c("average_fee"),
             lambda: (c("available_slots") >= min_available)
             & (c("utilization_rate") < F.lit(below).cast("decimal(10,4)"))),
        # Every specialty's rounded average wait, scored by patient-days waited.
        Rule("Patient access", "specialty", "avg_wait_time_days",
             lambda: F.concat(c("specialty_name"), F.lit(" average waiting time")),
             lambda: c("avg_wait_time_days"),
             lambda: c("avg_wait_time_days") * c("total_appointments"),
             lambda: F.lit(True)),
    ]


def no_show_opportunities(specialty_perf: DataFrame, min_appointments: int = 500) -> DataFrame:
    return rules(min_appointments=min_appointments)[0].apply(specialty_perf)


def leakage_opportunities(clinic_perf: DataFrame) -> DataFrame:
    return rules()[1].apply(clinic_perf)


def utilization_opportunities(doctor_util: DataFrame, below: float = 0.65) -> DataFrame:
    """Rows of an already gated doctor_utilization view with a rate below `below`."""
    return rules(min_available=0, below=below)[2].apply(doctor_util)


def access_opportunities(specialty_perf: DataFrame) -> DataFrame:
    return rules()[3].apply(specialty_perf)


def all_opportunities(fact: DataFrame | None = None, min_appointments: int = 500, min_available: int = 120,
                      below: float = 0.65, parts: DataFrame | None = None) -> DataFrame:
    """The four rules stacked, from one aggregation of the fact, or from `parts`, its result."""
    keys: list[str] = []
    for grain_keys in GRAIN_KEYS.values():
        keys += [k for k in grain_keys if k not in keys]
    if parts is None:
        parts = kpis.action_partials(fact)
    rolled = parts.groupingSets([list(k) for k in GRAIN_KEYS.values()], *keys).agg(
        *[F.sum(c).alias(c) for c in M.PARTIAL_COLUMNS], F.grouping_id(*keys).alias("_gid"))
    grain = None
    for name, grain_keys in GRAIN_KEYS.items():
        gid = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in grain_keys)
        cond = F.col("_gid") == gid
        grain = F.when(cond, F.lit(name)) if grain is None else grain.when(cond, F.lit(name))
    finished = M.finish(rolled.withColumn("grain", grain), ["grain", *keys],
                        [*M.FULL_MEASURES, "average_fee"])
    rows = [F.when((F.col("grain") == r.grain) & r.keep(), F.struct(*r.fields()))
            for r in rules(min_appointments, min_available, below)]
    return (finished.select(F.explode(F.filter(F.array(*rows), lambda x: x.isNotNull())).alias("o"))
            .select(*[f"o.{c}" for c in OPPORTUNITY_COLUMNS]))


def _priority_order() -> list[Column]:
    # Equal scores may take their consecutive ranks in any order; the extra
    # keys only make the order repeatable.
    return [F.col("priority_score").desc_nulls_last(), F.col("opportunity_area"),
            F.col("business_issue"), F.col("metric_value").asc_nulls_last()]


def action_opportunities(opps: DataFrame) -> DataFrame:
    """Number every opportunity 1..n by priority score, highest first, NULL last.

    The rows (one per specialty, clinic and weak doctor) are numbered by the
    distributed row numbering of `operators.ranking`, so a network with very
    many doctors is not sorted in one task.
    """
    return (global_row_number(opps, _priority_order(), "priority_rank")
            .select(*ACTION_COLUMNS))


def action_shortlist(opps: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` highest priorities.

    A distributed top-k picks the rows first; they are then numbered, which
    equals their rank in the full list.
    """
    top = opps.orderBy(*_priority_order()).limit(limit)
    rank = F.row_number().over(Window.orderBy(*_priority_order()))
    return (top.withColumn("priority_rank", rank).select(*ACTION_COLUMNS)
            .orderBy("priority_rank"))
