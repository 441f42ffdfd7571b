"""Choosing the cohort and widening its sessions.

The cohort is every customer with more than ``more_than`` distinct sessions that
start strictly after the cutoff.  Plan shape, chosen for very large session
tables:

* repeated rows are removed with one shuffle on the whole row (each session
  has its own hash), which spreads evenly even when one customer owns a third
  of all visits;
* per-customer counts are partial aggregates, so a hot customer is combined on
  the map side before any shuffle;
* only sessions that name a trip are joined to flights and hotels; browsing
  visits (NULL ``trip_id``) would otherwise all hash to one join partition;
* the trip-keyed steps (cancellations, the anti-join, the flight and hotel joins)
  share one hash partitioning on ``trip_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions.scalars import duration_seconds, stay_nights, timestamp_literal

SESSION_COLUMNS = (
    "session_id", "user_id", "trip_id", "session_start", "session_end",
    "flight_discount", "hotel_discount", "flight_discount_amount",
    "hotel_discount_amount", "flight_booked", "hotel_booked", "page_clicks",
    "cancellation",
)


def sessions_since(sessions: DataFrame, cutoff: str) -> DataFrame:
    """Sessions starting strictly after ``cutoff``; a NULL start never qualifies.

    The bare column is compared with a literal so the filter reaches the scan.
    """
    return sessions.filter(F.col("session_start") > timestamp_literal(cutoff))


def not_before(sessions: DataFrame, moment: str) -> DataFrame:
    """Sessions starting at ``moment`` or later; a NULL start never qualifies."""
    return sessions.filter(F.col("session_start") >= timestamp_literal(moment))


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """Exact repeated rows once.

    Rows sharing a ``session_id`` are exact copies, so this is one row per
    session.  A whole-row ``distinct`` is a hash aggregation with no buffers
    (``dropDuplicates`` on the id would need ``first`` over strings, a
    sort-based aggregate), and equal rows hash alike, so it spreads evenly.
    """
    return sessions.distinct()


def recent_sessions(sessions: DataFrame, cutoff: str) -> DataFrame:
    """Distinct sessions that start strictly after the cutoff, all columns unchanged."""
    return distinct_sessions(sessions_since(sessions, cutoff))


def session_activity(recent: DataFrame) -> DataFrame:
    """Per customer: distinct recent sessions, clicks and mean session length.

    ``recent`` must already hold one row per session.  All three are algebraic
    aggregates and get a map-side partial aggregation.
    """
    return (recent.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("session_count"),
                 F.sum("page_clicks").alias("num_clicks"),
                 F.avg(duration_seconds("session_start", "session_end"))
                  .alias("avg_session_duration")))


def active_users(recent: DataFrame, more_than: int) -> DataFrame:
    """Customers with more than ``more_than`` distinct recent sessions, with that count."""
    return (session_activity(recent)
            .filter(F.col("session_count") > F.lit(more_than))
            .select("user_id", "session_count"))


def cohort_sessions(recent: DataFrame, active: DataFrame) -> DataFrame:
    """Recent sessions of active customers (a semi-join; never adds rows)."""
    return recent.join(active.select("user_id"), "user_id", "left_semi") \
                 .select(*SESSION_COLUMNS)


def _flight_columns(flights: DataFrame) -> DataFrame:
    return flights.select(
        "trip_id", "origin_airport", "destination", "destination_airport", "seats",
        "return_flight_booked", "departure_time", "return_time", "checked_bags",
        "trip_airline", "destination_airport_lat", "destination_airport_lon",
        "base_fare_usd")


def _hotel_columns(hotels: DataFrame) -> DataFrame:
    return hotels.select(
        "trip_id", "hotel_name", repaired_nights(F.col("nights")).alias("nights"),
        "rooms", "check_in_time", "check_out_time",
        F.col("hotel_per_room_usd").alias("hotel_price_per_room_night_usd"))


def repaired_nights(nights: Column) -> Column:
    """A negative night count is an entry error and becomes 1; 0 and NULL stay."""
    return F.when(nights < 0, F.lit(1)).otherwise(nights)


def with_trip_details(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Adds flight and hotel columns to the sessions that name a trip.

    The joins also compare a hash, which is the session's own where no trip is
    named, so browsing visits are spread and never pile up in one join
    partition.  Each join lands on a key, so no session row is repeated.
    """
    def hashed(details: DataFrame) -> DataFrame:
        return details.withColumn("_spread", F.xxhash64("trip_id"))

    return (sessions.withColumn("_spread", F.xxhash64(F.coalesce("trip_id", F.col("session_id").cast("string"))))
            .join(hashed(_flight_columns(flights)), ["trip_id", "_spread"], "left")
            .join(hashed(_hotel_columns(hotels)), ["trip_id", "_spread"], "left").drop("_spread"))


ENRICHED_COLUMNS = (
    "session_id", "user_id", "trip_id", "session_start", "session_end",
    "session_duration", "page_clicks", "flight_discount", "flight_discount_amount",
    "hotel_discount", "hotel_discount_amount", "flight_booked", "hotel_booked",
    "cancellation", "birthdate", "gender", "married", "has_children", "home_country",
    "home_city", "home_airport", "home_airport_lat", "home_airport_lon",
    "sign_up_date", "origin_airport", "destination", "destination_airport", "seats",
    "return_flight_booked", "departure_time", "return_time", "checked_bags",
    "trip_airline", "destination_airport_lat", "destination_airport_lon",
    "base_fare_usd", "hotel_name", "nights", "rooms", "check_in_time",
    "check_out_time", "hotel_price_per_room_night_usd",
)


def enrich_sessions(cohort: DataFrame, users: DataFrame, flights: DataFrame,
                    hotels: DataFrame) -> DataFrame:
    """Cohort sessions widened with user, flight and hotel columns (42 columns).

    Discount amounts default to 0, negative nights become 1, and the session
    length is added in fractional seconds.
    """
    user_cols = users.select(
        "user_id", "birthdate", "gender", "married", "has_children", "home_country",
        "home_city", "home_airport", "home_airport_lat", "home_airport_lon",
        "sign_up_date")
    wide = with_trip_details(cohort, flights, hotels).join(user_cols, "user_id", "left")
    return wide.select(
        *[
            duration_seconds("session_start", "session_end").alias(c) if c == "session_duration"
            else F.coalesce(F.col(c), F.lit(0.0)).alias(c)
            if c in ("flight_discount_amount", "hotel_discount_amount")
            else F.col(c)
            for c in ENRICHED_COLUMNS
        ])


def cancelled_trips(cohort: DataFrame) -> DataFrame:
    """Distinct trips that some cohort session cancelled (NULL cancellation is not true)."""
    return (cohort.filter((F.col("cancellation") == F.lit(True)) & F.col("trip_id").isNotNull())
            .select("trip_id").distinct())


def valid_trip_sessions(cohort: DataFrame, cancelled: DataFrame | None = None,
                        null_aware: bool = False) -> DataFrame:
    """Cohort sessions naming a trip that no cohort session cancelled.

    Both the booking and the cancellation sessions of a cancelled trip go.  With
    ``null_aware`` the strict ``NOT IN`` reading applies: one cancellation that
    names no trip removes every row.
    """
    trips = cohort.filter(F.col("trip_id").isNotNull())
    if cancelled is None:
        cancelled = cancelled_trips(cohort)
    valid = trips.join(cancelled, "trip_id", "left_anti")
    if null_aware:
        voiding = cohort.filter((F.col("cancellation") == F.lit(True)) & F.col("trip_id").isNull())
        valid = valid.filter(~voiding.exists())
    return valid


def hotel_stays(cohort: DataFrame, hotels: DataFrame) -> DataFrame:
    """Cohort sessions whose trip has a hotel row with both stay timestamps.

    Cancelled trips stay in.  ``stay_nights`` floors the stay to whole 24-hour
    periods; the booked ``nights`` column is not used.
    """
    stays = hotels.filter(F.col("check_in_time").isNotNull() & F.col("check_out_time").isNotNull()) \
                  .select("trip_id", "check_in_time", "check_out_time")
    return (cohort.filter(F.col("trip_id").isNotNull())
            .join(stays, "trip_id", "inner")
            .select("session_id", "user_id", "trip_id", "check_in_time", "check_out_time",
                    stay_nights("check_in_time", "check_out_time").alias("stay_nights")))


def repair_nights(hotels: DataFrame) -> DataFrame:
    """The hotels table with negative night counts replaced by 1."""
    return hotels.withColumn("nights", repaired_nights(F.col("nights")))
