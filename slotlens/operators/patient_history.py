"""What a patient's other bookings say about a booking: history, follow-ups, conflicts and chains of missed visits.

Every report here relates bookings of one patient by time. None compares pairs
of bookings. Each booking instead becomes events on a time line, and running
totals along it (`operators.running`) answer what came before or comes next.
The shared record of walk-in patients, a tenth of all bookings or more, is
spread over many tasks that way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions import measures as M
from slotlens.operators.running import running_totals
from slotlens.schemas import BOOKING_KEY
from slotlens.sources.workspace import shared_folder

# The order of a patient's visits; a NULL booked_at comes first.
VISIT_ORDER = ("slot_start", "slot_id", "appointment_id", "booked_at")
NOT_REBOOKED = "not_rebooked"

# The columns of the clean bookings that each report reads.
HISTORY_COLUMNS = (*BOOKING_KEY, "slot_start", "slot_date", "is_no_show", "is_attended")
RECOVERY_COLUMNS = (*BOOKING_KEY, "clinic_id", "clinic_name", "specialty_id", "specialty_name", "slot_start", "slot_date",
                    "appointment_status", "expected_fee", "is_attended", "revenue_lost")
CONFLICT_COLUMNS = ("patient_id", "slot_id", "clinic_id", "doctor_id", "slot_start", "slot_end", "is_cancelled")
CHAIN_COLUMNS = (*BOOKING_KEY, "specialty_id", "slot_start", "slot_date", "appointment_status")


def is_missed() -> Column:
    """A visit that the patient did not keep and that was lost to others: no-show or late cancellation."""
    return F.col("appointment_status").isin("no_show", "late_cancelled")


def _both(a: str, b: str, pick) -> Column:
    """`pick` of two times, NULL if one is missing."""
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), pick(a, b))


def patient_history_features(clean: DataFrame) -> DataFrame:
    """Each clean booking with its patient's attendance as known when it was booked.

    An earlier booking counts once both its booking time and its visit lie
    before this booking's time; only then is its outcome known. A booking
    without booking time has no history and is part of nobody's.
    """
    event = "struct<at:timestamp_ntz,is_outcome:int,booking:struct<appointment_id:bigint,slot_id:bigint,booked_at:timestamp_ntz>,no_show:int,attended:date>"
    booking = F.struct("appointment_id", "slot_id", "booked_at")
    asked = F.struct(F.col("booked_at"), F.lit(0), booking, F.lit(None), F.lit(None)).cast(event)
    outcome = F.struct(_both("booked_at", "slot_start", F.greatest), F.lit(1), F.lit(None), F.col("is_no_show"),
                       F.when(F.col("is_attended") == 1, F.col("slot_date"))).cast(event)
    events = (clean.where("booked_at is not null").select("patient_id", F.explode(F.array(asked, outcome)).alias("e"))
              .select("patient_id", "e.*").where("at is not null"))
    # A booking comes before outcomes of the same moment, which it could not know yet.
    known = running_totals(events, ["patient_id"], [F.col("at"), F.col("is_outcome")], {
        "prior_appointments": (F.sum, F.col("is_outcome")),
        "prior_no_shows": (F.sum, F.col("no_show")),
        "last_attended": (F.max, F.col("attended")),
    }).where("is_outcome = 0").select("booking.appointment_id", "booking.slot_id", "patient_id", "booking.booked_at",
                                      "prior_appointments", "prior_no_shows", "last_attended")
    undated = clean.where("booked_at is null").select(
        *BOOKING_KEY, F.lit(0).alias("prior_appointments"), F.lit(0).alias("prior_no_shows"), F.lit(None).cast("date").alias("last_attended"))
    return known.unionByName(undated).select(
        *BOOKING_KEY, F.col("prior_appointments").cast("bigint"), F.col("prior_no_shows").cast("bigint"),
        M.count_ratio(F.col("prior_no_shows"), F.col("prior_appointments")).alias("prior_no_show_rate"),
        F.datediff(F.to_date("booked_at"), "last_attended").alias("days_since_last_attended"))


def follow_ups(clean: DataFrame) -> DataFrame:
    """(missed, follow_up): each missed visit that an attended one makes up for, with the first such visit.

    An attended visit makes up for the patient's last missed visit in the same
    specialty that started before it was booked and before it took place.
    """
    visit = F.struct(*VISIT_ORDER, "patient_id", "clinic_id", "specialty_id", "slot_date", "expected_fee")
    asked_at = _both("booked_at", "slot_start", F.least)
    events = clean.where(is_missed() | (F.col("is_attended") == 1)).select(
        "patient_id", "specialty_id", F.when(is_missed(), F.col("slot_start")).otherwise(asked_at).alias("at"),
        is_missed().cast("int").alias("missed"), visit.alias("visit")).where("at is not null")
    # An attended visit comes before missed ones of the same moment, which did not start before it.
    last = running_totals(events, ["patient_id", "specialty_id"], [F.col("at"), F.col("missed")],
                          {"last_missed": (F.max, F.when(F.col("missed") == 1, F.col("visit")))})
    return (last.where("missed = 0 and last_missed is not null").groupBy(F.col("last_missed").alias("missed"))
            .agg(F.min("visit").alias("follow_up")))


def missed_visit_recovery(clean: DataFrame) -> DataFrame:
    """Missed visits, those made up for later, and the revenue lost and won back, by clinic and specialty of the missed visit."""
    keys = ["clinic_id", "specialty_id"]
    missed = clean.where(is_missed()).groupBy(*keys).agg(
        F.max("clinic_name").alias("clinic_name"), F.max("specialty_name").alias("specialty_name"),
        F.count("*").alias("missed_visits"), F.sum("revenue_lost").alias("lost"))
    recovered = follow_ups(clean).groupBy(*[F.col(f"missed.{k}").alias(k) for k in keys]).agg(
        F.count("*").alias("recovered"), F.sum("follow_up.expected_fee").alias("won"),
        F.sum(F.datediff("follow_up.slot_date", "missed.slot_date")).alias("days"))
    return missed.join(recovered, keys, "left").select(
        "clinic_id", "clinic_name", "specialty_id", "specialty_name", "missed_visits",
        F.coalesce("recovered", F.lit(0)).cast("bigint").alias("recovered_visits"),
        M.count_ratio(F.coalesce("recovered", F.lit(0)), F.col("missed_visits")).alias("recovery_rate"),
        M.money(F.col("lost")).alias("revenue_lost"),
        M.money(F.coalesce("won", F.lit(0))).alias("revenue_recovered"),
        M.ratio(F.col("days").cast("decimal(20,0)"), F.col("recovered"), 1).alias("avg_days_to_recovery"))


def patient_booking_conflicts(clean: DataFrame) -> DataFrame:
    """Visits that overlap another visit of the same patient, with the number of those.

    Several bookings of one slot by one patient are one visit; cancelled
    bookings are none. Of all visits, those that overlap a visit started before
    its end, but did not end before or at its start. Both numbers come from one
    pass over starts and ends in order of time. Every slot must end after it starts.
    """
    slot = ["clinic_id", "doctor_id", "slot_start", "slot_end"]
    visits = clean.where("is_cancelled = 0").select("patient_id", "slot_id", *slot).distinct()
    events = visits.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("is_start")).withColumn(
        "at", F.when(F.col("is_start") == 1, F.col("slot_start")).otherwise(F.col("slot_end")))
    # Ends come before starts of the same moment: a visit that begins when another ends does not overlap it.
    counted = running_totals(events, ["patient_id"], [F.col("at"), F.col("is_start")], {
        "started": (F.sum, F.col("is_start")), "ended": (F.sum, 1 - F.col("is_start"))})
    overlapping = (F.max(F.when(F.col("is_start") == 0, F.col("started")))
                   - F.max(F.when(F.col("is_start") == 1, F.col("ended"))) - 1)  # the visit itself
    return (counted.groupBy("patient_id", "slot_id", *slot).agg(overlapping.cast("bigint").alias("overlapping_visits"))
            .where("overlapping_visits > 0"))


def next_bookings(clean: DataFrame) -> DataFrame:
    """(visit, next): each missed visit with the patient's next booking in the same specialty, or NULL.

    That is the first booking that was both made and due after the missed visit started.
    """
    booking = F.struct("booked_at", "slot_start", "appointment_id", "slot_id", "patient_id", "slot_date",
                       "appointment_status", is_missed().alias("missed"))
    candidate = F.struct(_both("booked_at", "slot_start", F.least).alias("at"), F.lit(1).alias("is_candidate"))
    asked = F.struct(F.when(is_missed(), F.col("slot_start")).alias("at"), F.lit(0).alias("is_candidate"))
    events = (clean.select("patient_id", "specialty_id", booking.alias("visit"), F.explode(F.array(asked, candidate)).alias("e"))
              .select("patient_id", "specialty_id", "visit", "e.*").where("at is not null"))
    # From the latest time backwards, so that the total covers what comes after.
    return running_totals(events, ["patient_id", "specialty_id"], [F.col("at").desc(), F.col("is_candidate")],
                          {"next": (F.min, F.when(F.col("is_candidate") == 1, F.col("visit")))}
                          ).where("is_candidate = 0").select("visit", "next")


def rebooking_chains(clean: DataFrame) -> DataFrame:
    """Where each missed visit leads: how many more visits are missed in a row, and what the last booking came to.

    Every missed visit points to the next booking. In each round all visits
    whose chain is still open jump to where the visit they point to points, so
    the distance covered doubles and a chain of n visits takes log2(n) rounds.
    """
    shared_folder(clean.sparkSession)
    following = F.col("next").isNotNull()
    leads_on = following & F.coalesce(F.col("next.missed"), F.lit(False))
    state = next_bookings(clean).select(
        F.struct(*[F.col(f"visit.{k}").alias(k) for k in BOOKING_KEY]).alias("visit"), F.col("visit.slot_date").alias("missed_on"),
        F.when(following, F.col("next")).otherwise(F.col("visit")).alias("last"),
        leads_on.cast("bigint").alias("further_misses"), leads_on.alias("open")).checkpoint(eager=True)
    while not state.where("open").isEmpty():
        reached = state.select(*[F.col(c).alias(f"{c}_there") for c in ("visit", "last", "further_misses", "open")])
        here = F.struct(*[F.col(f"last.{k}").alias(k) for k in BOOKING_KEY])
        moved = state.where("open").withColumn("visit_there", here).join(reached, "visit_there").select(
            "visit", "missed_on", F.col("last_there").alias("last"),
            (F.col("further_misses") + F.col("further_misses_there")).alias("further_misses"), F.col("open_there").alias("open"))
        state = state.where("not open").unionByName(moved).checkpoint(eager=True)
    return state.select(
        "visit.*", "further_misses", F.col("last.appointment_id").alias("last_appointment_id"), F.col("last.slot_id").alias("last_slot_id"),
        F.when(F.col("last.missed"), F.lit(NOT_REBOOKED)).otherwise(F.col("last.appointment_status")).alias("outcome"),
        F.datediff("last.slot_date", "missed_on").alias("days_to_outcome"))
