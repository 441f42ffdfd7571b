"""From the four booking tables to one feature row per active customer.

``FeaturePlan`` wires the operators into one plan and exposes each
intermediate relation, so every job below reads the same shared plan pieces.
The job functions take ``(spark, source)``, where ``source`` is a folder of the
Parquet tables (or a table -> path map), and return a DataFrame.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.config import SegmentationConfig
from faresight.functions.scalars import (
    age_years,
    duration_seconds,
    haversine_km,
    lead_days,
    safe_name,
    spend_per_session,
)
from faresight.operators import cleaning, cohort, metrics, rules
from faresight.sources.tables import TravelTables, load_tables, run_sql

DEFAULT = SegmentationConfig()


# Session columns the metrics read; the shared cohort relation carries only these.
CORE_SESSION_COLUMNS = ("session_id", "user_id", "trip_id", "session_start", "session_end",
                        "page_clicks", "flight_booked", "hotel_booked", "cancellation", "hotel_discount_amount")


@dataclass
class FeaturePlan:
    """Lazy relations of the feature job, built once per set of tables.

    The recent sessions feed several branches (activity, cohort, trips).  A
    lazy plan would scan and shuffle the session table once per branch, so the
    narrow de-duplicated projection is persisted (memory, spilling to disk) and
    every branch reads it; likewise the per-customer activity and the trip
    sessions.  A lost executor only means its cached blocks are recomputed.
    """

    tables: TravelTables
    config: SegmentationConfig = DEFAULT
    #: Each gives further per-customer columns, keyed by ``user_id``, for the feature table.
    added: tuple[Callable[[FeaturePlan], DataFrame], ...] = ()

    @cached_property
    def recent(self) -> DataFrame:
        """Every column of the distinct recent sessions (for jobs that return them)."""
        return cohort.recent_sessions(self.tables.sessions, self.config.cutoff)

    def _keep(self, df: DataFrame) -> DataFrame:
        kept = self.__dict__.setdefault("_persisted", [])
        kept.append(df)
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Drops the cached relations this plan persisted (for long-lived sessions)."""
        for df in self.__dict__.pop("_persisted", []):
            df.unpersist()

    @cached_property
    def recent_core(self) -> DataFrame:
        since = cohort.sessions_since(self.tables.sessions, self.config.cutoff)
        narrow = since.select(*CORE_SESSION_COLUMNS)
        return self._keep(cohort.distinct_sessions(narrow))

    @cached_property
    def activity(self) -> DataFrame:
        return self._keep(cohort.session_activity(self.recent_core))

    @cached_property
    def active(self) -> DataFrame:
        return (self.activity.filter(F.col("session_count") > F.lit(self.config.more_than))
                .select("user_id", "session_count"))

    @cached_property
    def cohort(self) -> DataFrame:
        """Every column of the cohort sessions."""
        return cohort.cohort_sessions(self.recent, self.active)

    @cached_property
    def cohort_core(self) -> DataFrame:
        return self.recent_core.join(self.active.select("user_id"), "user_id", "left_semi")

    @cached_property
    def trips(self) -> DataFrame:
        return self._keep(metrics.trip_sessions(self.cohort_core, self.tables.flights,
                                                self.tables.hotels))

    @cached_property
    def cancelled(self) -> DataFrame:
        return cohort.cancelled_trips(self.trips)

    @cached_property
    def valid(self) -> DataFrame:
        return self.trips.join(self.cancelled, "trip_id", "left_anti")

    @cached_property
    def bags_nights(self) -> DataFrame:
        return metrics.bags_and_nights(self.trips)

    @cached_property
    def session_metrics(self) -> DataFrame:
        act = self.activity.filter(F.col("session_count") > F.lit(self.config.more_than))
        return metrics.session_metrics(act, self.bags_nights)

    @cached_property
    def trip_metrics(self) -> DataFrame:
        return metrics.trip_metrics(metrics.per_trip_metrics(self.valid), self.tables.users)

    @cached_property
    def user_metrics(self) -> DataFrame:
        return metrics.user_metrics(self.session_metrics, self.tables.users,
                                    self.trip_metrics, self.config.as_of)

    @cached_property
    def user_perks(self) -> DataFrame:
        return rules.assign_perk(self.user_metrics)

    @cached_property
    def user_nights(self) -> DataFrame:
        stays = cohort.hotel_stays(self.cohort_core, self.tables.hotels)
        return metrics.attach_nights(self.active.select("user_id"), metrics.average_nights(stays))

    @cached_property
    def perks_with_nights(self) -> DataFrame:
        return metrics.attach_nights(self.user_perks, self.bags_nights)

    @cached_property
    def imputation(self) -> cleaning.Imputation:
        base = self.perks_with_nights.drop("home_city", "home_airport")
        sparse = cleaning.sparse_columns(base, self.config.sparse_percent)
        return cleaning.impute_missing(base, sparse)

    @cached_property
    def clean_features(self) -> DataFrame:
        """The model-ready table with all added columns, which are 0 for customers they lack."""
        table = cleaning.encode_flags(self.imputation.frame).select(*CLEAN_COLUMNS)
        for columns in self.added:
            extra = columns(self)
            names = [c for c in extra.columns if c != "user_id"]
            table = cleaning.fill_defaults(table.join(extra, "user_id", "left"), dict.fromkeys(names, 0))
        return table

    @cached_property
    def feature_names(self) -> list[str]:
        """The model features: those configured, or every numeric column but the customer key."""
        return list(self.config.features or cleaning.numeric_features(self.clean_features))


CLEAN_COLUMNS = (
    "user_id", "num_clicks", "num_sessions", "avg_session_duration", "avg_bags", "age",
    "birthdate", "gender", "married", "has_children", "home_country", "num_trips",
    "num_flights", "money_spent_hotel", "time_after_booking", "avg_km_flown", "perk",
    "avg_nights_per_trip",
)


def plan_for(spark: SparkSession, source, config: SegmentationConfig = DEFAULT,
             with_personas: bool = False,
             added: tuple[Callable[[FeaturePlan], DataFrame], ...] = ()) -> FeaturePlan:
    return FeaturePlan(load_tables(spark, source, with_personas=with_personas), config, added)


def fares_and_seats(plan: FeaturePlan) -> DataFrame:
    """Each customer's mean fare and seats over its sessions that name a valid trip with a flight."""
    valid = cohort.valid_trip_sessions(plan.cohort_core).select("user_id", "trip_id")
    flights = plan.tables.flights.select("trip_id", "base_fare_usd", "seats")
    return (valid.join(flights, "trip_id").groupBy("user_id")
            .agg(F.avg("base_fare_usd").alias("avg_fare_usd"), F.avg("seats").alias("avg_seats")))


# --- cohort path -------------------------------------------------------------


def recent_sessions(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Distinct sessions that start strictly after the cutoff."""
    return plan_for(spark, source, config).recent.select(*cohort.SESSION_COLUMNS)


def active_users(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Customers with more than ``more_than`` recent sessions: the cohort."""
    return plan_for(spark, source, config).active


def cohort_sessions(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Recent sessions of active customers."""
    return plan_for(spark, source, config).cohort


def enriched_sessions(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Cohort sessions with their user, flight and hotel columns (42 columns)."""
    p = plan_for(spark, source, config)
    t = p.tables
    return cohort.enrich_sessions(p.cohort, t.users, t.flights, t.hotels)


def cancelled_trips(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Distinct trips cancelled by some cohort session."""
    return cohort.cancelled_trips(plan_for(spark, source, config).cohort_core)


def valid_trip_sessions(spark: SparkSession, source,
                        config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Cohort sessions naming a trip that was not cancelled."""
    p = plan_for(spark, source, config)
    return cohort.valid_trip_sessions(p.cohort_core).select("session_id", "user_id", "trip_id")


def valid_trip_sessions_null_aware(spark: SparkSession, source,
                                   config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Valid-trip sessions under strict ``NOT IN``: a trip-less cancellation voids all."""
    p = plan_for(spark, source, config)
    return cohort.valid_trip_sessions(p.cohort_core, null_aware=True) \
                 .select("session_id", "user_id", "trip_id")


def hotel_stays(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Cohort hotel stays with both timestamps, and their floored nights."""
    p = plan_for(spark, source, config)
    return cohort.hotel_stays(p.cohort_core, p.tables.hotels)


def session_metrics(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Clicks, sessions, mean session length and mean bags per active customer."""
    p = plan_for(spark, source, config)
    active = p.activity.filter(F.col("session_count") > F.lit(config.more_than))
    return metrics.session_metrics(active, metrics.average_bags(p.cohort_core, p.tables.flights))


def trip_metrics(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Trips, flights, hotel spend, lead days and km flown per customer with valid trips."""
    return plan_for(spark, source, config).trip_metrics


def user_perks(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """The flagship job: one metrics-and-perk row per active customer (19 columns)."""
    return plan_for(spark, source, config).user_perks


def user_nights(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Mean floored stay nights per active customer, 0 without stays."""
    return plan_for(spark, source, config).user_nights


def clean_user_features(spark: SparkSession, source,
                        config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Model-ready features: perks plus nights, sparse columns imputed, flags as 0/1."""
    return plan_for(spark, source, config).clean_features


def null_profile(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Percent missing per column of the feature table before imputation."""
    p = plan_for(spark, source, config)
    return cleaning.null_profile(p.perks_with_nights, config.sparse_percent)


def source_null_profile(spark: SparkSession, source,
                        config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Percent missing per column of each raw source table, repeated rows included."""
    t = load_tables(spark, source)
    parts = [cleaning.null_profile(getattr(t, name), config.sparse_percent)
             .select(F.lit(name).alias("table_name"), "column_name", "null_percent", "flagged")
             for name in ("users", "sessions", "flights", "hotels")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def perk_counts(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Active customers per perk."""
    return (plan_for(spark, source, config).user_perks.groupBy("perk")
            .agg(F.count(F.lit(1)).alias("users")))


def perk_file_names(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """File-safe folder name of each perk that occurs."""
    perks = plan_for(spark, source, config).user_perks.select("perk").distinct()
    return perks.select("perk", safe_name("perk").alias("perk_file"))


def spend_per_session_scores(spark: SparkSession, source,
                             config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Hotel spend per session (plus one): the simple value score."""
    perks = plan_for(spark, source, config).user_perks
    return perks.select("user_id",
                        spend_per_session("money_spent_hotel", "num_sessions").alias("value_score"))


def cohort_funnel(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Row counts along the cohort path, in one row."""
    p = plan_for(spark, source, config)
    s = p.tables.sessions
    raw = s.agg(F.count(F.lit(1)).alias("raw_rows"),
                F.count_distinct("session_id").alias("distinct_sessions"))
    recent = p.recent_core.agg(F.count(F.lit(1)).alias("recent_sessions"))
    # Cohort sessions are the recent sessions of active customers, so both counts
    # come from one pass over the cached per-customer activity.
    is_active = F.col("session_count") > F.lit(config.more_than)
    cohort_counts = p.activity.agg(
        F.count_if(is_active).alias("active_users"),
        F.coalesce(F.sum(F.when(is_active, F.col("session_count"))), F.lit(0))
         .alias("cohort_sessions"))
    cancelled = cohort.cancelled_trips(p.cohort_core).agg(F.count(F.lit(1)).alias("cancelled_trips"))
    valid = cohort.valid_trip_sessions(p.cohort_core).agg(F.count(F.lit(1)).alias("valid_trip_sessions"),
                        F.count_distinct("trip_id").alias("valid_trips"))
    row = {}
    for part in (raw, recent, cohort_counts, cancelled, valid):
        row.update(part.first().asDict())
    cols = ("raw_rows", "distinct_sessions", "recent_sessions", "active_users",
            "cohort_sessions", "cancelled_trips", "valid_trip_sessions", "valid_trips")
    schema = ", ".join(f"{c} bigint" for c in cols)
    return spark.createDataFrame([tuple(int(row[c]) for c in cols)], schema)


def session_durations(spark: SparkSession, source,
                      config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Length in fractional seconds of every distinct session."""
    s = load_tables(spark, source).sessions.select("session_id", "user_id", "session_start",
                                                   "session_end")
    # Copies share every column, so the four needed columns de-duplicate alike.
    return cohort.distinct_sessions(s).select(
        "session_id", "user_id",
        duration_seconds("session_start", "session_end").alias("duration_seconds"))


def user_ages(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Completed years of age of every customer on ``as_of``."""
    users = load_tables(spark, source).users
    return users.select("user_id", age_years("birthdate", config.as_of).alias("age"))


def trip_lead_days(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Whole days, truncated, from each valid booking session's end to departure."""
    p = plan_for(spark, source, config)
    valid = cohort.valid_trip_sessions(p.cohort_core).select("session_id", "user_id", "trip_id", "session_end")
    flights = p.tables.flights.select("trip_id", "departure_time")
    return (valid.join(flights, "trip_id", "inner")
            .select("session_id", "user_id", "trip_id",
                    lead_days("session_end", "departure_time").alias("lead_days")))


def trip_distances(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Great-circle km from the home airport to each valid trip's destination."""
    p = plan_for(spark, source, config)
    valid = cohort.valid_trip_sessions(p.cohort_core).select("session_id", "user_id", "trip_id")
    flights = p.tables.flights.select("trip_id", "destination_airport_lat",
                                      "destination_airport_lon")
    homes = p.tables.users.select("user_id", "home_airport_lat", "home_airport_lon")
    joined = valid.join(flights, "trip_id", "inner").join(homes, "user_id", "left")
    return joined.select("session_id", "user_id", "trip_id",
                         haversine_km("home_airport_lat", "home_airport_lon",
                                      "destination_airport_lat", "destination_airport_lon")
                         .alias("distance_km"))


USER_PERKS_SPARK_SQL = os.path.join(os.path.dirname(__file__), "user_perks.sql")


def user_perks_from_sql(spark: SparkSession, source,
                        config: SegmentationConfig = DEFAULT) -> DataFrame:
    """The flagship job written as one Spark SQL query, run through ``run_sql``.

    The tables are registered as temporary views under their own names and the
    parameters are bound, not pasted into the text.  Catalyst plans it like the
    DataFrame version (same pushed filters and partial aggregations).
    """
    tables = load_tables(spark, source)
    df = run_sql(spark, USER_PERKS_SPARK_SQL, tables,
                 {"cutoff": config.cutoff, "as_of": config.as_of, "more_than": config.more_than})
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in USER_PERKS_TYPES])


USER_PERKS_TYPES = (
    ("user_id", "bigint"), ("num_clicks", "bigint"), ("num_sessions", "bigint"),
    ("avg_session_duration", "double"), ("avg_bags", "double"), ("age", "double"),
    ("birthdate", "date"), ("gender", "string"), ("married", "boolean"),
    ("has_children", "boolean"), ("home_country", "string"), ("home_city", "string"),
    ("home_airport", "string"), ("num_trips", "bigint"), ("num_flights", "bigint"),
    ("money_spent_hotel", "double"), ("time_after_booking", "double"),
    ("avg_km_flown", "double"), ("perk", "string"),
)
