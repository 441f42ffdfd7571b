"""The chance to book next month: against pandas, and unmoved by what comes later."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from faresight.plans import propensity

JULY, AUGUST = pd.Timestamp("2023-07-01"), pd.Timestamp("2023-08-01")


@pytest.fixture(scope="module")
def judged(spark, sf01):
    return propensity.booking_propensity(spark, sf01).toPandas().set_index("user_id")


def test_who_is_judged_and_who_booked(judged, sf01):
    visits = pd.read_parquet(os.path.join(sf01, "sessions.parquet")).drop_duplicates().dropna(subset=["user_id"])
    start = visits["session_start"]
    books = (visits["flight_booked"].eq(True) | visits["hotel_booked"].eq(True)) & ~visits["cancellation"].eq(True)
    assert set(judged.index) == set(visits[(start > "2023-01-04") & (start < JULY)]["user_id"])
    booked = set(visits[books & (start >= JULY) & (start < AUGUST)]["user_id"])
    assert set(judged.index[judged["booked"]]) == booked & set(judged.index)


def test_chances_tell_bookers_apart(judged):
    ranks, booked = judged["probability"].rank(), judged["booked"]
    n = booked.sum()
    better = (ranks[booked].sum() - n * (n + 1) / 2) / (n * (len(judged) - n))
    assert better >= 0.62
    assert judged["probability"].between(0, 1).all()
    assert abs(judged["probability"].mean() - booked.mean()) < 0.05


def test_later_visits_and_copies_change_no_chance(spark, sf01, scratch_dir, judged):
    sessions = spark.read.parquet(os.path.join(sf01, "sessions.parquet"))
    earlier = sessions.filter(F.col("session_start") < F.lit("2023-07-01").cast("timestamp_ntz"))
    earlier.unionByName(earlier).repartition(5).write.parquet(f"{scratch_dir}/sessions.parquet")
    source = {n: os.path.join(sf01, f"{n}.parquet") for n in ("users", "flights", "hotels")}
    again = propensity.booking_propensity(spark, source | {"sessions": f"{scratch_dir}/sessions.parquet"}).toPandas()
    assert not again["booked"].any()
    assert again.set_index("user_id")["probability"].to_dict() == judged["probability"].to_dict()


def test_chance_without_examples_is_one_half(spark):
    none = spark.createDataFrame([], "visits int, bookings int, idle_days int, booked boolean")
    one = spark.createDataFrame([(4, 2, 6)], "visits int, bookings int, idle_days int")
    assert one.select(propensity.booking_chance(none)).first()[0] == pytest.approx(0.5)
