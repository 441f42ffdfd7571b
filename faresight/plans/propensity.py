"""Who is likely to book next month, learned from how earlier months went.

Each customer gives one example a month: its visits before the month, and
whether it booked in it.  The past enters as a few coarse levels, so customers
with equal levels are counted together and the model is fitted on those counts.
The fit costs the same for any number of customers, and equal counts give equal
probabilities to the last bit.
"""

from __future__ import annotations

import datetime
from typing import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.config import SegmentationConfig
from faresight.functions.scalars import timestamp_literal
from faresight.operators import cohort
from faresight.operators.distributed import cut_lineage
from faresight.plans.features import DEFAULT, plan_for

#: First days of the months learned from, of the month to judge, and of the one after it.
MONTHS = ("2023-05-01", "2023-06-01", "2023-07-01", "2023-08-01")

#: Days of a customer's past that count; as many for each month, so months compare.
PAST_DAYS = 330

LEVELS = ("visits", "bookings", "idle_days")


def _level(count: Column) -> Column:
    """Half steps of the binary logarithm, up to 4,096."""
    return F.least(F.round(2 * F.log2(count + F.lit(1))), F.lit(24)).cast("int")


def monthly_examples(sessions: DataFrame, cutoff: str, months: Sequence[str]) -> DataFrame:
    """``(user_id, month, visits, bookings, idle_days, booked)``: the levels of each customer's past, by month.

    ``month`` counts from 0 and ends where the next begins.  A customer has a
    row if it had a visit after ``cutoff`` and before the month.  Cancelling
    visits are no bookings.
    """
    starts = [timestamp_literal(f"{m} 00:00:00") for m in months]
    since = f"{datetime.date.fromisoformat(months[0]) - datetime.timedelta(days=PAST_DAYS)} 00:00:00"
    start = F.col("session_start")
    books = (F.col("flight_booked").eqNullSafe(True) | F.col("hotel_booked").eqNullSafe(True)) & \
        ~F.col("cancellation").eqNullSafe(True)
    visits = cohort.distinct_sessions(
        cohort.not_before(sessions, min(since, cutoff)).filter(F.col("user_id").isNotNull() & (start < starts[-1]))
        .select("session_id", "user_id", "session_start", books.alias("books")))
    dated = visits.select("user_id", "session_start", "books", F.explode(F.array(*[
        F.struct(F.lit(i).alias("month"), starts[i].alias("begin"), starts[i + 1].alias("end"))
        for i in range(len(months) - 1)])).alias("m")).select("user_id", "session_start", "books", "m.*")
    before = start < F.col("begin")
    counts = before & (start >= F.col("begin") - F.expr(f"INTERVAL {PAST_DAYS} DAYS"))
    known = dated.filter(start < F.col("end")).groupBy("user_id", "month").agg(
        F.count_if(counts).alias("visits"), F.count_if(counts & F.col("books")).alias("bookings"),
        F.min(F.when(before, F.date_diff("begin", "session_start"))).alias("idle_days"),
        F.max(~before & F.col("books")).alias("booked"),
        F.max(before & (start > timestamp_literal(cutoff))).alias("recent"))
    return known.filter("recent").select("user_id", "month", *[_level(F.col(c)).alias(c) for c in LEVELS], "booked")


def booking_chance(examples: DataFrame) -> Column:
    """The chance to book as a function of the levels, by logistic regression on ``examples``.

    One made-up customer of each outcome is added, so the chance is defined
    without examples (one half) and where all had the same outcome.
    """
    spark = examples.sparkSession
    cells = examples.groupBy(*LEVELS, "booked").count().orderBy(*LEVELS, "booked").collect()  # at most 25^3 * 2 rows
    rows = [(Vectors.dense([r[c] for c in LEVELS]), float(r["booked"]), float(r["count"])) for r in cells]
    rows += [(Vectors.dense([0.0] * len(LEVELS)), outcome, 1.0) for outcome in (0.0, 1.0)]
    table = spark.createDataFrame(rows, ["features", "label", "weight"]).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(table)
    score = F.lit(model.intercept)
    for name, weight in zip(LEVELS, model.coefficients):
        score = score + F.lit(float(weight)) * F.col(name)
    return 1 / (1 + F.exp(-score))


def booking_propensity(spark: SparkSession, source, config: SegmentationConfig = DEFAULT,
                       months: Sequence[str] = MONTHS) -> DataFrame:
    """``(user_id, probability, booked)``: each recent visitor's chance to book in the last of ``months``.

    ``months`` lists first days; the last one only ends the month before it.
    The chance is learned from the earlier months, and nothing that happens in
    the judged month changes it.  ``booked`` tells what came of it.
    """
    examples = cut_lineage(monthly_examples(plan_for(spark, source, config).tables.sessions, config.cutoff, months))
    judged = len(months) - 2
    chance = booking_chance(examples.filter(F.col("month") < judged))
    return examples.filter(F.col("month") == judged).select("user_id", chance.alias("probability"), "booked")
