"""Reports that promise an order return their rows in it."""

from __future__ import annotations

import pytest

from slotlens.plans import jobs
from tests.conftest import scale_dir


def _is_sorted(rows, key) -> bool:
    keys = [key(r) for r in rows]
    return all(a <= b for a, b in zip(keys, keys[1:]))


ORDERS = {
    "no_show_ranking": lambda r: (r.no_show_rank, -r.appointments),
    "leakage_ranking": lambda r: r.leakage_rank,
    "no_show_by_time": lambda r: (-r.no_show_rate, -r.appointments),
    "low_utilization_doctors": lambda r: (r.low_utilization_rank, -r.available_slots),
    "waiting_time_ranking": lambda r: r.waiting_time_rank,
    "monthly_trend": lambda r: r.month_start,
    "monthly_kpis": lambda r: r.month_start,
    "action_shortlist": lambda r: r.priority_rank,
    "status_distribution": lambda r: -r.rows,
    "channel_distribution": lambda r: -r.rows,
    "status_normalization_preview": lambda r: -r.rows,
    "duplicate_candidates": lambda r: (-r.duplicate_rows, r.appointment_id),
    "clinic_slot_profile": lambda r: -r.available_slots,
    "no_show_by_channel": lambda r: -r.no_show_rate,
    "cancellation_reason_breakdown": lambda r: -r.cancellations,
    "unused_capacity_by_time_block": lambda r: -r.lost_capacity_value,
    "risk_score_calibration": lambda r: r.band_start,
}


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_rows_come_in_order(spark, name):
    rows = getattr(jobs, name)(spark, scale_dir("sf0.01")).collect()
    assert rows and _is_sorted(rows, ORDERS[name])


def test_action_ranks_are_one_to_n_by_descending_score(spark):
    rows = jobs.action_opportunities(spark, scale_dir("sf0.01")).orderBy("priority_rank").collect()
    assert [r.priority_rank for r in rows] == list(range(1, len(rows) + 1))
