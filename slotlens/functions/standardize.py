"""Column expressions that standardize the raw booking feed.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
`trim` removes only U+0020 spaces; a no-break space or tab is kept and makes the
value unrecognised, which is the intended behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical appointment status: the folded tokens that map to it.
STATUS_SYNONYMS: dict[str, tuple[str, ...]] = {
    "attended": ("attended", "completed", "complete", "checked_in"),
    "no_show": ("no_show", "noshow"),
    "cancelled": ("cancelled", "canceled", "cancel"),
    "late_cancelled": ("late_cancelled", "late_canceled", "late_cancel"),
}

# Canonical booking channel: the folded tokens that map to it.
CHANNEL_SYNONYMS: dict[str, tuple[str, ...]] = {
    "web": ("web", "online"),
    "mobile_app": ("mobile_app", "mobile", "app"),
    "phone": ("phone", "phone_call", "call_center"),
    "referral": ("referral", "doctor_referral"),
    "walk_in": ("walk_in", "walk-in", "front_desk"),
}

# Characters folded to an underscore before matching: statuses fold hyphens
# and spaces, channels only spaces (so `mobile-app` stays unrecognised).
STATUS_FOLD = "- "
CHANNEL_FOLD = " "

UNKNOWN = "unknown"
NOT_APPLICABLE = "not_applicable"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_token(c: Column | str, fold_chars: str = STATUS_FOLD) -> Column:
    """Trim outer spaces, turn each fold character into `_`, lowercase."""
    return F.lower(F.translate(F.trim(_col(c)), fold_chars, "_" * len(fold_chars)))


def map_synonyms(token: Column, synonyms: dict[str, tuple[str, ...]]) -> Column:
    """First canonical value whose token list holds `token`, else `unknown`.

    A lookup, not a chain of conditions, so that `token` is computed once a row.
    """
    canonical_of: dict[str, str] = {}
    for canonical, tokens in synonyms.items():
        for spelling in tokens:
            canonical_of.setdefault(spelling, canonical)
    pairs = [F.lit(value) for pair in canonical_of.items() for value in pair]
    return F.coalesce(F.create_map(*pairs)[token], F.lit(UNKNOWN))


def standardize_status(c: Column | str, synonyms=STATUS_SYNONYMS) -> Column:
    return map_synonyms(fold_token(c, STATUS_FOLD), synonyms)


def standardize_channel(c: Column | str, synonyms=CHANNEL_SYNONYMS) -> Column:
    return map_synonyms(fold_token(c, CHANNEL_FOLD), synonyms)


def is_blank(c: Column | str) -> Column:
    """NULL, or empty once outer spaces are removed."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def clean_cancellation_reason(c: Column | str) -> Column:
    """Outer spaces removed, case kept; NULL or blank becomes `not_applicable`."""
    return F.coalesce(F.nullif(F.trim(_col(c)), F.lit("")), F.lit(NOT_APPLICABLE))


def clean_payment_status(c: Column | str) -> Column:
    """Trimmed and lowercased; NULL or blank becomes `unknown`. No synonyms."""
    return F.coalesce(F.nullif(F.lower(F.trim(_col(c))), F.lit("")), F.lit(UNKNOWN))


def impute_fee(fee: Column | str, standard_fee: Column | str) -> Column:
    """A missing fee takes the specialty's standard fee; a zero fee is kept."""
    return F.coalesce(_col(fee), _col(standard_fee)).cast("decimal(8,2)")


def time_block(hour: Column | str) -> Column:
    """Below 12 morning, 12 to 16 afternoon, else evening."""
    h = _col(hour)
    return (F.when(h < 12, F.lit("morning"))
            .when(h.between(12, 16), F.lit("afternoon"))
            .otherwise(F.lit("evening")))


def lead_days(slot_date: Column | str, booked_at: Column | str) -> Column:
    """Signed calendar days from the booking date to the slot date."""
    return F.datediff(_col(slot_date), F.to_date(_col(booked_at)))


def flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def outcome_flags(status: Column | str) -> dict[str, Column]:
    """0/1 outcome flags of a standardized status; cancelled includes late."""
    s = _col(status)
    return {
        "is_no_show": flag(s == "no_show"),
        "is_cancelled": flag(s.isin("cancelled", "late_cancelled")),
        "is_late_cancelled": flag(s == "late_cancelled"),
        "is_attended": flag(s == "attended"),
    }


def revenue_lost(status: Column | str, fee: Column | str) -> Column:
    """The fee of a no-show or late cancellation; an ordinary cancellation loses nothing."""
    return (F.when(_col(status).isin("no_show", "late_cancelled"), _col(fee))
            .otherwise(F.lit(0))).cast("decimal(8,2)")
