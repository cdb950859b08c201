"""slotlens: clinic scheduling analytics on Spark.

The library turns a raw booking feed, a table of doctors' time slots and four
dimension tables into validated, deduplicated bookings, a slot-level fact table
and the reports built on it: no-show and cancellation rates, utilization,
waiting time, lost revenue, monthly trends and a ranked list of management
actions. Every operator is a plain DataFrame transformation, so Catalyst plans
and distributes the work.
"""

from slotlens.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
