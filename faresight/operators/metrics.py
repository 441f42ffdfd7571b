"""Per-customer session and trip metrics.

``trip_sessions`` is the one trip-grain relation every trip metric reads: cohort
sessions that name a trip, with the few flight and hotel columns the metrics
need, joined on ``trip_id``.  Trip metrics first aggregate to one row per
``(user_id, trip_id)`` (the input is already hash-partitioned on ``trip_id``, so
that step needs no shuffle), then to one row per customer.  The home-airport
join for distances happens at trip grain, not session grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.functions.scalars import (
    age_years,
    haversine_km,
    lead_days,
    stay_nights,
)
from faresight.operators.cohort import repaired_nights


def trip_sessions(cohort: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Cohort sessions naming a trip, with the flight and hotel fields metrics use."""
    f = flights.select("trip_id", "return_flight_booked", "departure_time", "checked_bags",
                       "destination_airport_lat", "destination_airport_lon")
    h = hotels.select("trip_id", "nights", "rooms", "hotel_per_room_usd",
                      "check_in_time", "check_out_time")
    return (cohort.filter(F.col("trip_id").isNotNull())
            .select("session_id", "user_id", "trip_id", "session_end", "flight_booked",
                    "cancellation", "hotel_discount_amount")
            .join(f, "trip_id", "left")
            .join(h, "trip_id", "left"))


def bags_and_nights(trips: DataFrame) -> DataFrame:
    """Per customer: mean checked bags and mean stay nights over trip sessions.

    Cancelled trips count, once per session naming them.  A stay needs both
    stay timestamps; its nights are floored 24-hour periods.
    """
    has_stay = F.col("check_in_time").isNotNull() & F.col("check_out_time").isNotNull()
    return (trips.groupBy("user_id")
            .agg(F.avg("checked_bags").alias("avg_bags"),
                 F.avg(F.when(has_stay, stay_nights("check_in_time", "check_out_time")))
                  .alias("avg_nights_per_trip")))


def average_bags(cohort: DataFrame, flights: DataFrame) -> DataFrame:
    """Mean checked bags per customer over sessions that name a trip, cancelled trips included."""
    return (cohort.select("user_id", "trip_id").join(flights.select("trip_id", "checked_bags"), "trip_id")
            .groupBy("user_id").agg(F.avg("checked_bags").alias("avg_bags")))


def session_metrics(activity: DataFrame, bags: DataFrame) -> DataFrame:
    """Clicks, sessions, mean length and mean bags per active customer."""
    return (activity.join(bags.select("user_id", "avg_bags"), "user_id", "left")
            .select("user_id", "num_clicks",
                    F.col("session_count").alias("num_sessions"),
                    "avg_session_duration", "avg_bags"))


def flights_in_session(flight_booked: str = "flight_booked",
                       return_booked: str = "return_flight_booked"):
    """2 when the flight and its return are booked, 1 for the flight alone, else 0."""
    fb = F.col(flight_booked) == F.lit(True)
    rb = F.col(return_booked) == F.lit(True)
    return F.when(fb & rb, F.lit(2)).when(fb, F.lit(1)).otherwise(F.lit(0))


def hotel_spend_term():
    """Price x repaired nights x rooms x (1 - discount, NULL discount as 0)."""
    return (F.col("hotel_per_room_usd") * repaired_nights(F.col("nights")) * F.col("rooms")
            * (F.lit(1.0) - F.coalesce(F.col("hotel_discount_amount"), F.lit(0.0))))


def per_trip_metrics(valid_trips: DataFrame) -> DataFrame:
    """One row per ``(user_id, trip_id)`` of valid trip sessions with summed terms."""
    lead = lead_days("session_end", "departure_time")
    return (valid_trips.groupBy("user_id", "trip_id")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum(flights_in_session()).alias("flights"),
                 F.sum(hotel_spend_term()).alias("spend"),
                 F.sum(lead).alias("lead_sum"),
                 F.count(lead).alias("lead_terms"),
                 F.first("destination_airport_lat", ignorenulls=True).alias("dest_lat"),
                 F.first("destination_airport_lon", ignorenulls=True).alias("dest_lon")))


def trip_metrics(per_trip: DataFrame, users: DataFrame) -> DataFrame:
    """Per customer with valid trips: trips, flights, hotel spend, lead days, km flown.

    Sums and means run over session rows, as the per-trip terms carry the
    number of sessions naming each trip.
    """
    homes = users.select("user_id", "home_airport_lat", "home_airport_lon")
    dist = haversine_km("home_airport_lat", "home_airport_lon", "dest_lat", "dest_lon")
    with_km = (per_trip.join(homes, "user_id", "left")
               .withColumn("km", dist))
    return (with_km.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.sum("flights").cast("long").alias("num_flights"),
                 F.coalesce(F.sum("spend"), F.lit(0.0)).alias("money_spent_hotel"),
                 (F.sum("lead_sum") / F.sum("lead_terms")).alias("time_after_booking"),
                 (F.sum(F.col("km") * F.col("sessions"))
                  / F.sum(F.when(F.col("km").isNotNull(), F.col("sessions"))))
                 .alias("avg_km_flown")))


USER_PERK_COLUMNS = (
    "user_id", "num_clicks", "num_sessions", "avg_session_duration", "avg_bags", "age",
    "birthdate", "gender", "married", "has_children", "home_country", "home_city",
    "home_airport", "num_trips", "num_flights", "money_spent_hotel",
    "time_after_booking", "avg_km_flown",
)


def user_metrics(sessions_m: DataFrame, users: DataFrame, trips_m: DataFrame,
                 as_of: str) -> DataFrame:
    """One row per active customer: session metrics, demographics, trip metrics.

    Missing metrics become 0; demographics stay NULL for a customer with no
    ``users`` row.  Every input is keyed by ``user_id``, so the joins line up on
    one partitioning.
    """
    demo = users.select("user_id", "birthdate", "gender", "married", "has_children",
                        "home_country", "home_city", "home_airport")
    joined = (sessions_m.join(demo, "user_id", "left")
              .join(trips_m, "user_id", "left"))

    def zero(name: str, dtype: str):
        return F.coalesce(F.col(name).cast(dtype), F.lit(0).cast(dtype)).alias(name)

    return joined.select(
        F.col("user_id").cast("long").alias("user_id"),
        zero("num_clicks", "long"),
        zero("num_sessions", "long"),
        zero("avg_session_duration", "double"),
        zero("avg_bags", "double"),
        age_years("birthdate", as_of).alias("age"),
        "birthdate", "gender", "married", "has_children", "home_country", "home_city",
        "home_airport",
        zero("num_trips", "long"),
        zero("num_flights", "long"),
        zero("money_spent_hotel", "double"),
        zero("time_after_booking", "double"),
        zero("avg_km_flown", "double"),
    )


def attach_nights(metrics: DataFrame, nights: DataFrame) -> DataFrame:
    """Adds ``avg_nights_per_trip``; a customer without stays gets 0."""
    return (metrics.join(nights.select("user_id", "avg_nights_per_trip"), "user_id", "left")
            .withColumn("avg_nights_per_trip",
                        F.coalesce(F.col("avg_nights_per_trip").cast("double"), F.lit(0.0))))


def average_nights(stays: DataFrame) -> DataFrame:
    """``avg_nights_per_trip`` per customer over hotel stays (may be negative)."""
    return stays.groupBy("user_id").agg(F.avg("stay_nights").alias("avg_nights_per_trip"))
