"""Rule-based perks and booking segments.

A rule list is an ordered tuple of ``(condition, label)``; the first condition
that holds wins, and a NULL condition does not hold.  Conditions are Spark SQL
boolean expressions, so the rules compile into one ``CASE WHEN`` inside codegen.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str]

# Perk rules, in order; the last one is the default.
PERK_RULES: tuple[Rule, ...] = (
    ("NOT (num_trips > 0)", "30% off first travel"),
    ("age < 20 AND has_children", "free child ticket"),
    ("age < 20", "discount at special events"),
    ("age > 60", "meal voucher"),
    ("has_children AND avg_bags > 2", "free child ticket"),
    ("num_flights > 9", "free meal"),
    ("TRUE", "10% off next trip"),
)

# Booking-segment rules, in order, over the encoded feature table.
SEGMENT_RULES: tuple[Rule, ...] = (
    ("num_trips = 0", "First Timer"),
    ("num_flights >= 10 AND avg_km_flown > 5000", "Frequent Flyer"),
    ("money_spent_hotel >= 1500 AND avg_nights_per_trip >= 5", "Luxury Traveler"),
    ("time_after_booking >= 10", "Planner"),
    ("time_after_booking < 3", "Spontaneous Booker"),
    ("has_children = 1 AND avg_bags > 2", "Family Traveler"),
    ("num_sessions < 5 OR num_clicks < 10", "Low Engagement"),
    ("TRUE", "General"),
)


def first_match(rules: Sequence[Rule]) -> Column:
    """The label of the first rule whose condition is true (NULL counts as false)."""
    expr = None
    for condition, label in rules:
        test = F.coalesce(F.expr(condition), F.lit(False))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def rule_labels(rules: Sequence[Rule]) -> list[str]:
    """The distinct labels a rule list can give, in rule order."""
    seen: list[str] = []
    for _, label in rules:
        if label not in seen:
            seen.append(label)
    return seen


def assign_perk(df: DataFrame, rules: Sequence[Rule] = PERK_RULES) -> DataFrame:
    """Adds ``perk``: the first matching perk rule."""
    return df.withColumn("perk", first_match(rules))


def assign_segment(df: DataFrame, rules: Sequence[Rule] = SEGMENT_RULES) -> DataFrame:
    """Adds ``booking_segment``: the first matching segment rule."""
    return df.withColumn("booking_segment", first_match(rules))


def cluster_offers(df: DataFrame, offers: DataFrame, key: str = "group_k_means") -> DataFrame:
    """Gives each row the main and backup offer of its cluster.

    ``offers`` is a lookup keyed by ``cluster_id`` with one row per cluster.
    """
    lookup = offers.select(F.col("cluster_id").alias(key), "cluster_name", "main_offer",
                           "backup_offer")
    return df.join(lookup, key, "left")
