"""A hand-worked pipeline case: four customers, nine sessions, three trips.

Customer 1 cancels trip T2, so only T1 counts for trips; customer 2 has a hotel
stay that ends before it starts; customer 3 only browses; customer 4's first
session starts exactly at the cutoff and so is not recent.  All customers,
places and trips here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from faresight.config import SegmentationConfig
from faresight.operators import rules
from faresight.plans.features import FeaturePlan
from faresight.sources.tables import TABLE_SCHEMAS, TravelTables


def _ts(month, day, hour=10, minute=0, second=0):
    return dt.datetime(2023, month, day, hour, minute, second)


@pytest.fixture(scope="module")
def case(spark):
    users = [
        (1, dt.date(2005, 7, 11), "F", True, False, "canada", "Alpha", "AAA", 0.0, 0.0,
         dt.date(2020, 1, 1)),
        (2, dt.date(1964, 7, 10), "M", False, True, "usa", "Beta", "BBB", 0.0, 0.0,
         dt.date(2020, 1, 1)),
        (3, dt.date(1990, 1, 1), None, False, False, "usa", "Gamma", "CCC", 0.0, 0.0,
         dt.date(2020, 1, 1)),
        (4, dt.date(1980, 1, 1), "F", True, True, "usa", "Delta", "DDD", 0.0, 0.0,
         dt.date(2020, 1, 1)),
    ]

    def session(sid, uid, trip, start, seconds, clicks, hotel_disc, flight, cancel):
        return (sid, uid, trip, start, start + dt.timedelta(seconds=seconds), False,
                hotel_disc is not None, None, hotel_disc, flight, trip is not None, clicks,
                cancel)

    sessions = [
        session("a", 1, "T1", _ts(2, 1), 60, 10, 0.25, True, False),
        session("b", 1, "T2", _ts(3, 1), 120, 20, None, True, False),
        session("c", 1, "T2", _ts(3, 2), 30, 3, None, True, True),
        session("d", 2, "T3", _ts(1, 4, 0, 0, 1), 10, 1, None, False, False),
        session("e", 2, None, _ts(2, 1), 20, 2, None, False, False),
        session("f", 3, None, _ts(2, 1), 10, 4, None, False, False),
        session("g", 3, None, _ts(2, 2), 10, 5, None, False, False),
        session("h", 4, None, _ts(1, 4, 0, 0, 0), 10, 1, None, False, False),
        session("i", 4, None, _ts(2, 1), 10, 1, None, False, False),
    ]
    sessions.append(sessions[0])  # an exact repeated row counts once
    flights = [
        ("T1", "AAA", "North", "NNN", 1, True, _ts(2, 11, 7), _ts(2, 20, 7), 0, "Air", 0.0,
         90.0, 100.0),
        ("T2", "AAA", "East", "EEE", 1, False, _ts(4, 1, 7), None, 3, "Air", 0.0, 1.0, 100.0),
    ]
    hotels = [
        ("T1", "Inn - North", 3, 2, _ts(2, 11, 15), _ts(2, 14, 11), 100.0),
        ("T2", "Inn - East", 6, 1, _ts(4, 1, 15), _ts(4, 7, 11), 200.0),
        ("T3", "Inn - West", -1, 1, _ts(1, 10, 15), _ts(1, 10, 11), 80.0),
    ]
    tables = TravelTables(
        users=spark.createDataFrame(users, TABLE_SCHEMAS["users"]),
        sessions=spark.createDataFrame(sessions, TABLE_SCHEMAS["sessions"]),
        flights=spark.createDataFrame(flights, TABLE_SCHEMAS["flights"]),
        hotels=spark.createDataFrame(hotels, TABLE_SCHEMAS["hotels"]),
    )
    config = SegmentationConfig(cutoff="2023-01-04 00:00:00", as_of="2025-07-10", more_than=1)
    return FeaturePlan(tables, config)


def test_user_perks(case):
    rows = {r["user_id"]: r for r in case.user_perks.collect()}
    assert sorted(rows) == [1, 2, 3]
    u1, u2, u3 = rows[1], rows[2], rows[3]
    assert (u1["num_clicks"], u1["num_sessions"], u1["avg_session_duration"]) == (33, 3, 70.0)
    assert (u2["num_clicks"], u2["num_sessions"], u2["avg_session_duration"]) == (3, 2, 15.0)
    assert (u3["num_clicks"], u3["num_sessions"], u3["avg_session_duration"]) == (9, 2, 10.0)
    assert (u1["avg_bags"], u2["avg_bags"], u3["avg_bags"]) == (2.0, 0.0, 0.0)
    assert (u1["age"], u2["age"], u3["age"]) == (19.0, 61.0, 35.0)
    assert (u1["num_trips"], u1["num_flights"]) == (1, 2)
    assert (u2["num_trips"], u2["num_flights"]) == (1, 0)
    assert (u3["num_trips"], u3["num_flights"]) == (0, 0)
    assert (u1["money_spent_hotel"], u2["money_spent_hotel"], u3["money_spent_hotel"]) == (
        450.0, 80.0, 0.0)
    assert (u1["time_after_booking"], u2["time_after_booking"]) == (9.0, 0.0)
    assert u1["avg_km_flown"] == pytest.approx(10007.543398, abs=1e-6)
    assert (u2["avg_km_flown"], u3["avg_km_flown"]) == (0.0, 0.0)
    assert [u1["perk"], u2["perk"], u3["perk"]] == [
        "discount at special events", "meal voucher", "30% off first travel"]


def test_nights_and_segments(case):
    nights = {r["user_id"]: r["avg_nights_per_trip"] for r in case.user_nights.collect()}
    assert nights == {1: 4.0, 2: -1.0, 3: 0.0}
    seg = {r["user_id"]: r["booking_segment"]
           for r in rules.assign_segment(case.clean_features).collect()}
    assert seg == {1: "Low Engagement", 2: "Spontaneous Booker", 3: "First Timer"}


def test_clean_features_encode_flags(case):
    rows = {r["user_id"]: r for r in case.clean_features.collect()}
    assert (rows[1]["gender"], rows[1]["home_country"], rows[1]["married"]) == (1, 1, 1)
    assert (rows[3]["gender"], rows[3]["has_children"]) == (0, 0)
    assert "home_city" not in case.clean_features.columns


def _perk(spark, **values):
    base = dict(num_trips=1, age=40.0, has_children=False, avg_bags=0.0, num_flights=0)
    base.update(values)
    df = spark.createDataFrame([tuple(base.values())],
                               "num_trips long, age double, has_children boolean, "
                               "avg_bags double, num_flights long")
    return rules.assign_perk(df).first()["perk"]


@pytest.mark.parametrize("values,perk", [
    (dict(num_trips=0, age=10.0, has_children=True), "30% off first travel"),
    (dict(age=19.0, has_children=True), "free child ticket"),
    (dict(age=19.0, has_children=None), "discount at special events"),
    (dict(age=20.0), "10% off next trip"),
    (dict(age=60.0), "10% off next trip"),
    (dict(age=61.0), "meal voucher"),
    (dict(age=None, num_flights=10), "free meal"),
    (dict(has_children=True, avg_bags=2.0), "10% off next trip"),
    (dict(has_children=True, avg_bags=2.5), "free child ticket"),
    (dict(num_flights=9), "10% off next trip"),
    (dict(num_flights=10), "free meal"),
])
def test_perk_rule_boundaries(spark, values, perk):
    assert _perk(spark, **values) == perk


def _segment(spark, **values):
    base = dict(num_trips=1, num_flights=0, avg_km_flown=0.0, money_spent_hotel=0.0,
                avg_nights_per_trip=0.0, time_after_booking=5.0, has_children=0, avg_bags=0.0,
                num_sessions=10, num_clicks=100)
    base.update(values)
    df = spark.createDataFrame([tuple(base.values())],
                               "num_trips long, num_flights long, avg_km_flown double, "
                               "money_spent_hotel double, avg_nights_per_trip double, "
                               "time_after_booking double, has_children int, avg_bags double, "
                               "num_sessions long, num_clicks long")
    return rules.assign_segment(df).first()["booking_segment"]


@pytest.mark.parametrize("values,segment", [
    (dict(num_trips=0), "First Timer"),
    (dict(num_flights=10, avg_km_flown=5000.5), "Frequent Flyer"),
    (dict(num_flights=10, avg_km_flown=5000.0), "General"),
    (dict(num_flights=9, avg_km_flown=9000.0), "General"),
    (dict(money_spent_hotel=1500.0, avg_nights_per_trip=5.0, time_after_booking=12.0),
     "Luxury Traveler"),
    (dict(money_spent_hotel=1499.0, avg_nights_per_trip=5.0), "General"),
    (dict(time_after_booking=10.0), "Planner"),
    (dict(time_after_booking=9.9), "General"),
    (dict(time_after_booking=2.9), "Spontaneous Booker"),
    (dict(time_after_booking=3.0), "General"),
    (dict(has_children=1, avg_bags=2.1), "Family Traveler"),
    (dict(has_children=1, avg_bags=2.0), "General"),
    (dict(num_sessions=4), "Low Engagement"),
    (dict(num_clicks=9), "Low Engagement"),
    (dict(time_after_booking=None, num_clicks=9), "Low Engagement"),
])
def test_segment_rule_boundaries(spark, values, segment):
    assert _segment(spark, **values) == segment
