"""What customers were due and did over time: perks by month, discounts, journeys and refitted clusters.

Perks of all months come from one pass over the sessions.  Each session counts
from the first snapshot after its start, and a cancelled trip stops counting at
the first snapshot that knows the cancellation.  These changes are summed per
customer and snapshot, and running totals over the few snapshots give each
month's figures.
"""

from __future__ import annotations

import datetime
from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faresight.config import SegmentationConfig
from faresight.functions.scalars import age_years, timestamp_literal
from faresight.operators import cohort, metrics, rules
from faresight.operators.distributed import cut_lineage
from faresight.plans.features import DEFAULT, FeaturePlan, plan_for
from faresight.plans.models import ModelPlan
from faresight.sources.tables import TravelTables

#: The first of each month from which perks are looked back on.
MONTHS = tuple(f"2023-{month:02d}-01" for month in range(2, 9))


def perks_by_snapshot(plan: FeaturePlan, snapshots: Sequence[str]) -> DataFrame:
    """``(user_id, snapshot, perk)``: the perk each active customer was due at each midnight.

    ``snapshot`` counts from 0.  Only sessions that start before a snapshot
    count for it; the other tables count whole.  ``snapshots`` ascend.
    """
    last = len(snapshots)
    since = F.lit(last)
    for i in reversed(range(last)):
        since = F.when(F.col("session_start") < timestamp_literal(f"{snapshots[i]} 00:00:00"), i).otherwise(since)
    dated = plan.recent_core.withColumn("since", since).filter((F.col("since") < last) & F.col("user_id").isNotNull())

    upto = Window.partitionBy("user_id").orderBy("since").rowsBetween(Window.unboundedPreceding, 0)
    visits = dated.groupBy("user_id", "since").agg(F.count(F.lit(1)).alias("n"))  # at most a row a snapshot
    active = (visits.withColumn("n", F.sum("n").over(upto)).filter(F.col("n") > plan.config.more_than)
              .groupBy("user_id").agg(F.min("since").alias("active")))
    trips = cut_lineage(dated.filter("trip_id is not null").join(active, "user_id")
                        .select("user_id", "trip_id", "since", "active", "flight_booked", "cancellation"))
    # Only active customers' cancellations count, so one may count later than it came in.
    cancelled = (trips.filter("cancellation").groupBy("trip_id")
                 .agg(F.min(F.greatest("since", "active")).alias("until")))
    flights = plan.tables.flights.select("trip_id", "return_flight_booked", "checked_bags")
    known = (trips.join(flights, "trip_id", "left").join(cancelled, "trip_id", "left")
             .withColumn("until", F.coalesce("until", F.lit(last))))
    bags = known.filter("checked_bags is not null").select(
        "user_id", "since", F.lit(0).alias("trips"), F.lit(0).alias("flights"),
        F.col("checked_bags").alias("bags"), F.lit(1).alias("bag_rows"))
    valid = known.filter("since < until")
    booked = (valid.groupBy("user_id", "trip_id", "until").agg(F.min("since").alias("since"))
              .withColumn("trips", F.lit(1)).withColumn("flights", F.lit(0))
              .unionByName(valid.select("user_id", "trip_id", "until", "since", F.lit(0).alias("trips"),
                                        metrics.flights_in_session().alias("flights"))))
    changes = booked.select("user_id", F.explode(F.array(
        F.struct("since", "trips", "flights"),
        F.struct(F.col("until").alias("since"), (-F.col("trips")).alias("trips"), (-F.col("flights")).alias("flights"))
    )).alias("c")).select("user_id", "c.*", F.lit(0).alias("bags"), F.lit(0).alias("bag_rows"))
    every = active.select("user_id", F.explode(F.sequence("active", F.lit(last - 1))).alias("since"),
                          *[F.lit(0).alias(c) for c in ("trips", "flights", "bags", "bag_rows")])
    names = ("trips", "flights", "bags", "bag_rows")
    totals = (changes.unionByName(bags).unionByName(every).groupBy("user_id", "since")
              .agg(*[F.sum(c).alias(c) for c in names])
              .select("user_id", "since", *[F.sum(c).over(upto).alias(c) for c in names])
              .join(active, "user_id").filter((F.col("since") >= F.col("active")) & (F.col("since") < last)))
    people = plan.tables.users.select("user_id", "has_children", age_years("birthdate", plan.config.as_of).alias("age"))
    figures = totals.join(people, "user_id", "left").select(
        "user_id", F.col("since").alias("snapshot"), F.col("trips").alias("num_trips"),
        F.col("flights").alias("num_flights"), "has_children", "age",
        F.coalesce(F.try_divide("bags", "bag_rows"), F.lit(0.0)).alias("avg_bags"))
    return rules.assign_perk(figures).select("user_id", "snapshot", "perk")


def perk_history(spark: SparkSession, source, config: SegmentationConfig = DEFAULT,
                 months: Sequence[str] = MONTHS) -> DataFrame:
    """Which perk each customer was due from when to when, by month.

    One row per customer and unbroken run of months with one perk.  ``valid_to``
    is the month in which another perk replaced it, NULL for the current one.
    """
    due = perks_by_snapshot(plan_for(spark, source, config), months)
    by_user = Window.partitionBy("user_id").orderBy("snapshot")  # at most a row a month
    changed = due.withColumn("before", F.lag("perk").over(by_user)).filter("before is null or before != perk")
    day = F.array(*[F.lit(datetime.date.fromisoformat(m)) for m in months])
    return changed.select("user_id", "perk", F.get(day, F.col("snapshot")).alias("valid_from"),
                          F.get(day, F.lead("snapshot").over(by_user)).alias("valid_to"))


def _response(visits: DataFrame, product: str) -> DataFrame:
    """Shares of visits that book ``product``, per customer, with a discount on it and without."""
    offered, books = F.col(f"{product}_discount"), F.col(f"{product}_booked").eqNullSafe(True).cast("int")
    each = (visits.filter(offered.isNotNull()).groupBy("perk", "user_id")
            .agg(F.avg(F.when(offered, books)).alias("offered"), F.avg(F.when(~offered, books)).alias("plain")))
    return each.withColumn("product", F.lit(product))


def discount_response(spark: SparkSession, source, config: SegmentationConfig = DEFAULT,
                      since: str = "2023-05-01") -> DataFrame:
    """How much more often visits with a discount book, by the perk their customers were due on ``since``.

    Each customer with both kinds of visits from then on is compared with
    itself; cancelling visits are left out.
    """
    plan = plan_for(spark, source, config)
    due = cut_lineage(perks_by_snapshot(plan, [since]).select("user_id", "perk"))
    sessions = cohort.distinct_sessions(cohort.not_before(plan.tables.sessions, f"{since} 00:00:00").select(
        "session_id", "user_id", "session_start", "cancellation", "flight_discount", "hotel_discount",
        "flight_booked", "hotel_booked"))
    visits = sessions.filter(~F.col("cancellation").eqNullSafe(True)).join(due, "user_id")
    both = F.col("offered").isNotNull() & F.col("plain").isNotNull()
    found = (_response(visits, "flight").unionByName(_response(visits, "hotel")).filter(both)
             .groupBy("perk", "product")
             .agg(F.count(F.lit(1)).alias("users"), F.avg("offered").alias("offered_rate"),
                  F.avg("plain").alias("plain_rate"), F.stddev_samp(F.col("offered") - F.col("plain")).alias("spread")))
    every = due.select("perk").distinct().select("perk", F.explode(F.array(F.lit("flight"), F.lit("hotel")))
                                                 .alias("product"))
    return every.join(found, ["perk", "product"], "left").select(
        "perk", "product", F.coalesce("users", F.lit(0)).cast("long").alias("users"), "offered_rate", "plain_rate",
        (F.col("offered_rate") - F.col("plain_rate")).alias("uplift"),
        F.when(F.col("users") > 1, F.col("spread") / F.sqrt("users")).alias("standard_error"))


def booking_journeys(spark: SparkSession, source) -> DataFrame:
    """How each booking came about: the customer's visits since its last booking, this one included.

    Visits are sorted by customer and time over all tasks.  Bookings are counted
    within each task and each customer's counts in earlier tasks are added, so a
    customer with very many visits is no single task's work.
    """
    sessions = plan_for(spark, source).tables.sessions
    books = F.col("flight_booked").eqNullSafe(True) | F.col("hotel_booked").eqNullSafe(True)
    discount = F.col("flight_discount").eqNullSafe(True) | F.col("hotel_discount").eqNullSafe(True)
    visits = cohort.distinct_sessions(sessions.filter(
        ~F.col("cancellation").eqNullSafe(True) & F.col("user_id").isNotNull() & F.col("session_start").isNotNull()
    ).select("session_id", "user_id", "trip_id", "session_start", F.coalesce("page_clicks", F.lit(0)).alias("clicks"),
             books.alias("books"), discount.cast("int").alias("discount")))
    order = ("user_id", "session_start", "session_id")
    ranged = cut_lineage(visits.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("user_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("user_id", "part").agg(F.count_if("books").alias("n"))  # a row a task and customer
             .select("user_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = (Window.partitionBy("user_id", "part").orderBy("session_start", "session_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    numbered = (ranged.withColumn("own", F.coalesce(F.count_if("books").over(within), F.lit(0)))
                .join(parts, ["user_id", "part"]).withColumn("journey", F.col("before") + F.col("own")))
    booking = F.max(F.when(F.col("books"), F.struct("session_start", "session_id", "trip_id")))
    found = (numbered.groupBy("user_id", "journey")
             .agg(booking.alias("booking"), F.count(F.lit(1)).alias("visits"), F.min("session_start").alias("first"),
                  F.sum("clicks").alias("page_clicks"), F.sum("discount").alias("discount_visits"))
             .filter("booking is not null"))
    looking = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("booking.session_start")) / F.lit(86_400e6)
    return found.select("booking.session_id", "user_id", "booking.trip_id", "visits", looking.alias("looking_days"),
                        F.col("page_clicks").cast("long").alias("page_clicks"), "discount_visits")


def kept_numbers(shared: np.ndarray) -> list[int]:
    """For each column its row, each row once, so that the entries chosen have the largest sum.

    ``shared`` is square and small: all sets of rows are tried, column by column.
    """
    k = len(shared)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for column in range(k):
        longer: dict[int, tuple[float, list[int]]] = {}
        for used, (total, rows) in best.items():
            for row in range(k):
                key, value = used | 1 << row, total + float(shared[row, column])
                if not used >> row & 1 and (key not in longer or value > longer[key][0]):
                    longer[key] = value, [*rows, row]
        best = longer
    return best[(1 << k) - 1][1]


def refitted_clusters(spark: SparkSession, source, config: SegmentationConfig = DEFAULT,
                      before: str = "2023-07-01 00:00:00") -> DataFrame:
    """Clusters fitted anew, numbered so that as many customers as possible keep their number.

    ``previous_group`` is the customer's cluster in a fit of only those sessions
    that start ``before``; NULL if it was not active then.
    """
    later = ModelPlan(plan_for(spark, source, config))
    tables = later.features_plan.tables
    past = TravelTables(tables.users, tables.sessions.filter(F.col("session_start") < timestamp_literal(before)),
                        tables.flights, tables.hotels)
    earlier = ModelPlan(FeaturePlan(past, config)).kmeans.withColumnRenamed("group_k_means", "previous_group")
    both = cut_lineage(later.kmeans.join(earlier, "user_id", "left"))
    shared = np.zeros((config.k, config.k))
    for r in both.filter("previous_group is not null").groupBy("previous_group", "group_k_means").count().collect():
        shared[r["previous_group"], r["group_k_means"]] = r["count"]
    numbers = F.array(*[F.lit(n) for n in kept_numbers(shared)])
    return both.select("user_id", "previous_group", F.get(numbers, F.col("group_k_means")).alias("group_k_means"))
