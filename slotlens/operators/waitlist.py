"""Moving waiting patients into slots that would otherwise stay unused."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.schemas import BOOKING_KEY

# The columns of the clean bookings that the plan reads.
BOOKING_COLUMNS = (*BOOKING_KEY, "clinic_id", "specialty_id", "doctor_id", "slot_date", "is_cancelled")

PLAN = ("appointment_id bigint, slot_id bigint, patient_id bigint, booked_at timestamp_ntz, "
        "new_slot_id bigint, new_doctor_id bigint, new_slot_start timestamp_ntz, days_saved int")


def match_waiting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives open slots to waiting bookings, both in one stream sorted by group and time.

    First come, first served means that the first booking takes the earliest
    slot that suits it. Seen from the slots in order of time, that is the same
    as giving each to the first waiting booking that it suits. So one queue is
    enough: who is due on the slot's day or earlier can leave it for good.
    """
    group, queue = None, deque()
    for batch in batches:
        moves = []
        for row in batch.to_pylist():
            if (row["clinic_id"], row["specialty_id"]) != group:
                group = row["clinic_id"], row["specialty_id"]
                queue.clear()
            if row["is_booking"]:
                queue.append(row)
                continue
            while queue and queue[0]["slot_date"] <= row["slot_date"]:
                queue.popleft()
            if queue:
                booking = queue.popleft()
                moves.append({**{k: booking[k] for k in ("appointment_id", "slot_id", "patient_id")}, "booked_at": booking["at"],
                              "new_slot_id": row["slot_id"], "new_doctor_id": row["doctor_id"], "new_slot_start": row["at"],
                              "days_saved": (booking["slot_date"] - row["slot_date"]).days})
        yield pa.RecordBatch.from_pylist(moves, schema=pa.schema([
            *[(c, pa.int64()) for c in ("appointment_id", "slot_id", "patient_id")], ("booked_at", pa.timestamp("us")),
            ("new_slot_id", pa.int64()), ("new_doctor_id", pa.int64()), ("new_slot_start", pa.timestamp("us")), ("days_saved", pa.int32())]))


def waitlist_slot_plan(slot_dim: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per booking that can move forward to an open slot of its clinic and specialty.

    Waiting are all bookings with a booking time that are not cancelled, in
    order of that time. Each takes the first open slot that starts after it was
    booked and lies on an earlier day than its own. Slots given up by a move are
    not offered again. `slot_dim` holds each slot once.

    A choice depends on all before it, so one task works through the slots and
    bookings of a clinic and specialty. They pass by as a sorted stream; only
    the bookings waiting at a time are held in memory.
    """
    slots = slot_dim.where("is_available = 1").join(clean.select("slot_id"), "slot_id", "left_anti").select(
        "clinic_id", "specialty_id", F.col("slot_start").alias("at"), F.lit(False).alias("is_booking"),
        F.lit(None).cast("bigint").alias("appointment_id"), "slot_id", F.lit(None).cast("bigint").alias("patient_id"),
        "doctor_id", "slot_date")
    bookings = clean.where("is_cancelled = 0 and booked_at is not null").select(
        "clinic_id", "specialty_id", F.col("booked_at").alias("at"), F.lit(True).alias("is_booking"),
        "appointment_id", "slot_id", "patient_id", "doctor_id", "slot_date")
    # A slot comes before bookings of the same moment, as it must start after they are made.
    return (slots.unionByName(bookings).repartition("clinic_id", "specialty_id")
            .sortWithinPartitions("clinic_id", "specialty_id", "at", "is_booking", "appointment_id", "slot_id", "patient_id")
            .mapInArrow(match_waiting, PLAN))
