"""Checks of the booking tables before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.operators.distributed import output_folder
from faresight.operators.validation import Rule, broken_rules, quarantine
from faresight.sources.tables import load_tables
from faresight.sources.versions import new_version

KEYS = {"users": "user_id", "sessions": "session_id", "flights": "trip_id", "hotels": "trip_id"}

BOOKING_RULES = (
    Rule("sessions", "unknown_user", "TRUE", "user_id", "users"),
    Rule("sessions", "ends_before_start", "session_end < session_start"),
    Rule("sessions", "no_trip", "trip_id IS NULL AND (flight_booked OR hotel_booked OR cancellation)"),
    Rule("sessions", "no_flight", "flight_booked", "trip_id", "flights"),
    Rule("sessions", "no_hotel", "hotel_booked", "trip_id", "hotels"),
    Rule("hotels", "negative_nights", "nights < 0"),
    Rule("hotels", "leaves_before_arrival", "check_out_time < check_in_time"),
)


def source_violations(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Every row of the booking tables that contradicts itself or another table, by rule.

    The rows are also written to a new version under ``output`` (by default
    ``quarantine`` beside the exports), with all their columns and the rules
    they break.  The source tables stay as they are.
    """
    loaded = load_tables(spark, source)
    tables = {name: getattr(loaded, name) for name in KEYS}
    broken = broken_rules(tables, KEYS, BOOKING_RULES)
    quarantine(tables, KEYS, broken, new_version(output or output_folder(spark, "quarantine")))
    return broken
