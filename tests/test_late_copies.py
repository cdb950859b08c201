"""Late copies are found however the feed is cut into runs, and written once."""

from __future__ import annotations

import datetime as dt

import pytest

from slotlens.streaming.late_copies import LateCopyAlerts

SCHEMA = "appointment_id long, booked_at timestamp_ntz, arrived_at timestamp_ntz"


def feed() -> list[tuple]:
    """Made-up arrivals: on each of 40 days five bookings at once and copies after 7 days, 7 days and a second, and 12 days."""
    rows = []
    for day in range(40):
        booked = dt.datetime(2025, 3, 10) + dt.timedelta(days=day, hours=day % 24)
        rows += [(day, booked, booked)] * 5
        rows += [(day, booked, booked + delay) for delay in (
            dt.timedelta(days=7), dt.timedelta(days=7, seconds=1), dt.timedelta(days=12)) if day % 3 == 0]
    return sorted(rows, key=lambda r: r[2]) + [(99, None, dt.datetime(2025, 3, 11)), (98, dt.datetime(2025, 3, 11), None)]


@pytest.mark.parametrize("runs", [1, 2, 5])
def test_result_does_not_depend_on_the_runs(spark, tmp_path, runs):
    rows, expected, late = feed(), {}, 0
    for _, booked, arrived in rows:
        if booked and arrived:
            n, copies, longest = expected.get(arrived.date(), (0, 0, 0))
            is_late = arrived - booked > dt.timedelta(days=7)
            late += is_late
            expected[arrived.date()] = n + 1, copies + is_late, max(longest, (arrived - booked).days * is_late)
    expected = {day: counts for day, counts in expected.items() if counts[1]}
    for run in range(runs):
        # A new object each time, as after a restart.
        alerts = LateCopyAlerts(spark, str(tmp_path / "alerts"))
        part = rows[len(rows) * run // runs:len(rows) * (run + 1) // runs]
        spark.createDataFrame(part, SCHEMA).write.parquet(str(tmp_path / f"feed/{run}"))
        alerts.follow(spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "feed/*")))
    alerts.follow(spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "feed/*")))  # nothing new
    assert {r.arrival_date: tuple(r)[1:] for r in alerts.by_day().collect()} == expected
    assert alerts.late().count() == late and {r.delay_days for r in alerts.late().collect()} == {7, 12}
