"""Profiles, scores and rule segments of the active customers.

Every job reads the feature plan of ``faresight.plans.features`` and adds one
aggregation or projection on top; none collects customer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.config import SegmentationConfig
from faresight.functions.scalars import spend_per_session
from faresight.operators import profiling, rules, scaling
from faresight.plans.features import DEFAULT, FeaturePlan, plan_for

SUMMARY_COLUMNS = ("age", "money_spent_hotel", "num_sessions", "num_trips", "value_score",
                   "has_children", "avg_bags", "avg_nights_per_trip")


def segments_of(plan: FeaturePlan) -> DataFrame:
    """``(user_id, booking_segment)`` from the encoded feature table."""
    return rules.assign_segment(plan.clean_features).select("user_id", "booking_segment")


def standardized(plan: FeaturePlan) -> DataFrame:
    return scaling.standardize(plan.clean_features, plan.feature_names)


def min_max_scaled(plan: FeaturePlan) -> DataFrame:
    cols = [c for c, _ in plan.config.value_weights]
    return scaling.min_max_scale(plan.clean_features, cols)


def value_scores_of(plan: FeaturePlan) -> DataFrame:
    return scaling.value_score(min_max_scaled(plan), plan.config.value_weights)


def click_histogram(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Total clicks per active customer in equal-width bins (100 by default)."""
    return profiling.histogram(plan_for(spark, source, config).user_perks, "num_clicks",
                               config.click_bins)


def age_histogram(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Ages of active customers in equal-width bins (10 by default)."""
    return profiling.histogram(plan_for(spark, source, config).clean_features, "age",
                               config.age_bins)


def click_box_stats(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Exact box-plot statistics of total clicks per active customer."""
    return profiling.box_stats(plan_for(spark, source, config).user_perks, "num_clicks")


def approx_click_box_stats(spark: SparkSession, source,
                           config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Box-plot statistics of clicks from approximate quartiles, for very large cohorts."""
    return profiling.approx_box_stats(plan_for(spark, source, config).user_perks, "num_clicks")


def click_outliers(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Active customers whose total clicks fall outside the box-plot whiskers."""
    perks = plan_for(spark, source, config).user_perks
    box = profiling.box_stats(perks, "num_clicks").first()
    if box["lower_whisker"] is None:
        return perks.select("user_id", "num_clicks", F.lit("").alias("side")).limit(0)
    return profiling.outlier_rows(perks, "num_clicks", box["lower_whisker"],
                                  box["upper_whisker"])


def standardized_features(spark: SparkSession, source,
                          config: SegmentationConfig = DEFAULT) -> DataFrame:
    """The model features, standardised with the population deviation."""
    return standardized(plan_for(spark, source, config))


def min_max_scaled_features(spark: SparkSession, source,
                            config: SegmentationConfig = DEFAULT) -> DataFrame:
    """The value-score inputs scaled to [0, 1]."""
    return min_max_scaled(plan_for(spark, source, config))


def value_scores(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Weighted 0-100 value score from scaled spend, trips, session length and clicks."""
    return value_scores_of(plan_for(spark, source, config))


def booking_segments(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Rule-based booking segment of each active customer."""
    return segments_of(plan_for(spark, source, config))


def segment_counts(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Active customers per booking segment."""
    return profiling.value_counts(segments_of(plan_for(spark, source, config)), "booking_segment")


def perk_segment_crosstab(spark: SparkSession, source,
                          config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Customers per (booking segment, perk), 0 for empty cells of occurring values."""
    plan = plan_for(spark, source, config)
    return profiling.crosstab(rules.assign_segment(plan.clean_features), "booking_segment", "perk",
                              values=rules.rule_labels(rules.PERK_RULES))


def _segment_frame(plan: FeaturePlan) -> DataFrame:
    return rules.assign_segment(plan.clean_features).withColumn(
        "value_score", spend_per_session("money_spent_hotel", "num_sessions"))


def segment_summary(spark: SparkSession, source, config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Rounded profile of each booking segment, with the spend-per-session score."""
    plan = plan_for(spark, source, config)
    return profiling.rounded_means(_segment_frame(plan), "booking_segment", SUMMARY_COLUMNS)


def segment_group_means(spark: SparkSession, source,
                        config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Unrounded mean of every model feature per booking segment, with member counts."""
    plan = plan_for(spark, source, config)
    return profiling.group_means(rules.assign_segment(plan.clean_features), "booking_segment",
                                 plan.feature_names)


def segment_demographics(spark: SparkSession, source,
                         config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Customers per booking segment by raw gender, children and home country."""
    plan = plan_for(spark, source, config)
    joined = plan.user_perks.join(segments_of(plan), "user_id")
    return profiling.crosstab_multi(joined, "booking_segment",
                                    ["gender", "has_children", "home_country"])


def segment_value_and_conversion(spark: SparkSession, source,
                                 config: SegmentationConfig = DEFAULT) -> DataFrame:
    """Mean value score and share of visits that book, per booking segment.

    A cancelling visit is no booking, though it may repeat the flags of the one
    it cancels.  The rate is the segment's bookings over its sessions.
    """
    plan = plan_for(spark, source, config)
    books = (F.col("flight_booked") | F.col("hotel_booked")) & ~F.col("cancellation").eqNullSafe(True)
    visits = plan.cohort_core.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"),
                                                     F.count_if(books).alias("bookings"))
    return (segments_of(plan).join(value_scores_of(plan), "user_id", "left").join(visits, "user_id", "left")
            .groupBy("booking_segment")
            .agg(F.count(F.lit(1)).alias("users"), F.avg("value_score").alias("value_score"),
                 F.sum("sessions").alias("sessions"), F.sum("bookings").alias("bookings"))
            .withColumn("conversion_rate", F.col("bookings") / F.col("sessions")))
