"""Perks over time, discounts, journeys, source checks and the saved cluster model."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from faresight.plans import checks, features, history, history_sql, models, placement, profiles
from faresight.plans.features import plan_for
from faresight.plans.models import ModelPlan
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("job,sql,key", [
    (history.perk_history, history_sql.PERK_HISTORY_SQL, 3),
    (history.discount_response, history_sql.DISCOUNT_RESPONSE_SQL, 2),
    (history.booking_journeys, history_sql.BOOKING_JOURNEYS_SQL, 1),
    (profiles.segment_value_and_conversion, history_sql.SEGMENT_VALUE_AND_CONVERSION_SQL, 1),
])
def test_matches_sql(spark, sf01, job, sql, key):
    assert_matches_sql(job(spark, sf01), sf01, sql, key)


def test_perk_periods_follow_each_other(spark, sf01):
    rows = sorted(history.perk_history(spark, sf01).collect(), key=lambda r: (r["user_id"], r["valid_from"]))
    for _, periods in itertools.groupby(rows, key=lambda r: r["user_id"]):
        periods = list(periods)
        assert periods[-1]["valid_to"] is None
        for a, b in zip(periods, periods[1:]):
            assert a["valid_to"] == b["valid_from"] and a["perk"] != b["perk"]


def test_perk_history_reads_the_sessions_once(spark, sf01):
    plan = plan_for(spark, sf01)
    due = history.perks_by_snapshot(plan, history.MONTHS)
    leaves = due._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = [leaves.apply(i).getClass().getSimpleName() for i in range(leaves.size())
            if "session_start" in leaves.apply(i).output().toString()]
    assert set(read) <= {"InMemoryRelation"}


def test_violations_match_sql_and_rows_are_set_aside(spark, sf01, scratch_dir):
    # Made-up contradictions: visits of nobody, and bookings that name no trip.
    sessions = spark.read.parquet(os.path.join(sf01, "sessions.parquet"))
    odd = sessions.limit(20).withColumn("user_id", F.lit(-1).cast("long")).withColumn(
        "session_id", F.concat(F.lit("x"), "session_id"))
    no_trip = sessions.filter("flight_booked").limit(9).withColumn("trip_id", F.lit(None).cast("string")).withColumn(
        "session_id", F.concat(F.lit("y"), "session_id"))
    folder = os.path.join(scratch_dir, "tables")
    sessions.unionByName(odd).unionByName(odd).unionByName(no_trip).write.parquet(f"{folder}/sessions.parquet")
    for name in ("users", "flights", "hotels"):
        spark.read.parquet(os.path.join(sf01, f"{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    source = os.path.join(scratch_dir, "tables")
    found = checks.source_violations(spark, source, output=os.path.join(scratch_dir, "aside"))
    sql = history_sql.SOURCE_VIOLATIONS_SQL
    for name in ("users", "sessions", "flights", "hotels"):
        sql = sql.replace(f"FROM {name}", f"FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    assert_matches_sql(found, sf01, sql, 3)
    assert {r["rule"] for r in found.collect()} == {rule.name for rule in checks.BOOKING_RULES}
    version, = os.listdir(f"{scratch_dir}/aside")
    aside = spark.read.parquet(f"{scratch_dir}/aside/{version}/sessions")
    assert set(aside.columns) == {*sessions.columns, "broken_rules"}
    assert aside.count() == found.filter("table_name = 'sessions'").select("row_key").distinct().count()


def test_others_never_change_the_cohort(spark, sf01, scratch_dir):
    every = placement.all_user_clusters(spark, sf01, model=f"{scratch_dir}/m1").toPandas().set_index("user_id")
    active = features.active_users(spark, sf01).select("user_id")
    fewer = f"{scratch_dir}/sessions.parquet"
    sessions = spark.read.parquet(f"{sf01}/sessions.parquet")
    sessions.filter("user_id % 3 = 0").join(active, "user_id", "left_anti").unionByName(
        sessions.join(active, "user_id")).write.parquet(fewer)
    source = {n: f"{sf01}/{n}.parquet" for n in ("users", "flights", "hotels")} | {"sessions": fewer}
    some = placement.all_user_clusters(spark, source, model=f"{scratch_dir}/m2").toPandas().set_index("user_id")
    assert len(some) < len(every) and every["in_cohort"].sum() == some["in_cohort"].sum() == active.count()
    both = some.join(every, rsuffix="_all")
    assert (both["group_k_means"] == both["group_k_means_all"]).all()
    assert np.allclose(both["distance"], both["distance_all"], atol=1e-6)


def test_saved_model_places_by_nearest_centre(spark, sf01, scratch_dir):
    plan = ModelPlan(plan_for(spark, sf01))
    model = placement.ClusterModel.of(plan)
    model.save(spark, scratch_dir)
    loaded = placement.ClusterModel.load(spark, scratch_dir)
    assert loaded.scaling == model.scaling and (loaded.centres == model.centres).all()
    assert (loaded.pca.components == model.pca.components).all() and loaded.pca.features == model.pca.features
    table = placement.visitor_features(plan.features_plan).withColumn(
        "age", F.when(F.col("user_id") % 5 != 0, F.col("age")))
    rows = {r["user_id"]: r for r in table.collect()}
    for r in loaded.place(table).collect():
        row = rows[r["user_id"]]
        x = [row[c] for c in loaded.scaling.columns]
        if None in x:
            assert r["group_k_means"] is None and r["distance"] is None
            continue
        sd = np.array(loaded.scaling.deviations)
        z = np.where(sd > 0, (np.array(x, dtype=float) - loaded.scaling.means) / np.where(sd > 0, sd, 1), 0)
        far = np.sqrt((((z - loaded.pca.means) @ loaded.pca.components.T - loaded.centres) ** 2).sum(axis=1))
        assert r["group_k_means"] == far.argmin() and r["distance"] == pytest.approx(far.min(), abs=1e-9)


def test_added_columns_reach_the_model(spark, sf01):
    plain, more = ModelPlan(plan_for(spark, sf01)), ModelPlan(plan_for(spark, sf01, added=(features.fares_and_seats,)))
    names = plain.features_plan.feature_names
    assert more.features_plan.feature_names == [*names, "avg_fare_usd", "avg_seats"]
    wide = more.features.toPandas().set_index("user_id")
    assert wide["avg_fare_usd"].max() > 0 and (wide.loc[wide["num_trips"] == 0, "avg_fare_usd"] == 0).all()
    found = models.segments_with_added_features(spark, sf01)
    assert found.columns == ["user_id", *[f"pca_{j}" for j in range(12)], "group_k_means"]
    x = wide[more.features_plan.feature_names].astype(float)
    z = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    scores = found.toPandas().set_index("user_id").loc[wide.index]
    spread = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False, bias=True)))[::-1][:12]
    assert scores.drop(columns="group_k_means").var(ddof=0).to_numpy() == pytest.approx(spread, rel=1e-6)


def test_numbers_kept_are_most():
    rng = np.random.default_rng(1)
    for _ in range(20):
        shared = rng.integers(0, 9, (5, 5))
        best = max(sum(shared[r, c] for c, r in enumerate(p)) for p in itertools.permutations(range(5)))
        rows = history.kept_numbers(shared)
        assert sorted(rows) == list(range(5)) and sum(shared[r, c] for c, r in enumerate(rows)) == best


def test_refitted_clusters_keep_numbers(spark, sf01):
    found = history.refitted_clusters(spark, sf01).toPandas()
    assert len(found) == features.active_users(spark, sf01).count()
    assert sorted(found["group_k_means"].unique()) == list(range(9))
    old = found.dropna()
    shared = np.zeros((9, 9))
    np.add.at(shared, (old["previous_group"].astype(int), old["group_k_means"]), 1)
    rows = history.kept_numbers(shared)
    assert np.trace(shared) == sum(shared[r, c] for c, r in enumerate(rows))
