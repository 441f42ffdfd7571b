"""Results that must not depend on partitioning, session settings or earlier runs."""

import os

from pyspark.sql import functions as F

from faresight.operators import clustering, scaling
from faresight.operators.distributed import output_folder
from faresight.plans import features, models, profiles


def test_constant_column_standardises_to_zero_over_many_partitions(spark):
    df = spark.range(3907).select(F.col("id").alias("user_id"), F.lit(7.87).alias("x")).repartition(8)
    assert scaling.standardize(df, ["x"]).filter("x != 0").count() == 0


def test_best_of_several_starts_is_no_worse_than_any_of_them(spark):
    points = spark.range(600).select(F.col("id").alias("user_id"),
                                     (F.rand(1) + F.col("id") % 7).alias("x"),
                                     (F.rand(2) + F.col("id") % 5).alias("y"))
    points = clustering.stable_layout(points)
    best = clustering.fit_kmeans(points, ["x", "y"], [9], starts=4)[9]
    single = [clustering.fit_kmeans(points, ["x", "y"], [9], seed=42 + i)[9] for i in range(4)]
    assert best.cost <= min(fit.cost for fit in single) * (1 + 1e-9)


def test_export_folder_survives_a_new_checkpoint_folder(spark, scratch_dir):
    before = spark.sparkContext.getCheckpointDir()
    first = output_folder(spark, "somewhere")
    spark.sparkContext.setCheckpointDir(scratch_dir)
    try:
        assert output_folder(spark, "somewhere") == first
    finally:
        if before:
            spark.sparkContext._jsc.sc().setCheckpointDir(os.path.dirname(before))


def test_active_users_needs_sessions_alone(spark, sf001):
    only = {"sessions": os.path.join(sf001, "sessions.parquet")}
    assert features.active_users(spark, only).count() == features.active_users(spark, sf001).count()


def test_segment_means_join_no_more_than_the_segments_themselves(spark, sf001):
    def joins(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    assert joins(profiles.segment_group_means(spark, sf001)) == joins(profiles.booking_segments(spark, sf001))
    assert models.segment_users(spark, sf001).columns[-3:]
