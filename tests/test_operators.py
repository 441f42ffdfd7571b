"""Single operators on small tables built here, including odd rows and boundaries."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faresight.functions.scalars import (
    age_years,
    duration_seconds,
    haversine_km,
    lead_days,
    safe_name,
    stay_nights,
)
from faresight.operators import (
    cleaning,
    cohort,
    density,
    distributed,
    neighbors,
    pairwise,
    profiling,
    scaling,
)


def _points(spark, values):
    rows = [(i + 1, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "user_id long, x double")


def test_age_counts_leap_day_birthdays_on_first_of_march(spark):
    df = spark.createDataFrame([(dt.date(2004, 2, 29),), (None,)], "b date")
    got = df.select(age_years("b", "2025-02-28").alias("a"),
                    age_years("b", "2025-03-01").alias("c")).collect()
    assert (got[0]["a"], got[0]["c"]) == (20.0, 21.0)
    assert got[1]["a"] is None


def test_day_counts_truncate_and_floor(spark):
    start = dt.datetime(2023, 5, 1, 12, 0, 0)
    rows = [(start, start - dt.timedelta(hours=4)), (start, start + dt.timedelta(hours=30)),
            (start, start - dt.timedelta(hours=30)), (start, start + dt.timedelta(hours=23)),
            (start, None)]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = df.select(lead_days("s", "e").alias("lead"), stay_nights("s", "e").alias("stay"),
                    duration_seconds("s", "e").alias("sec")).collect()
    assert [r["lead"] for r in got] == [0, 1, -1, 0, None]
    assert [r["stay"] for r in got] == [-1, 1, -2, 0, None]
    assert got[0]["sec"] == -4 * 3600.0


def test_duration_keeps_microseconds(spark):
    s = dt.datetime(2023, 1, 5, 10, 0, 0, 250000)
    e = dt.datetime(2023, 1, 5, 10, 0, 1, 1)
    df = spark.createDataFrame([(s, e)], "s timestamp_ntz, e timestamp_ntz")
    assert df.select(duration_seconds("s", "e")).first()[0] == pytest.approx(0.750001, abs=1e-9)


def test_haversine_quarter_circle_and_nulls(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0), (0.0, 0.0, 0.0, 180.0),
                                (None, 0.0, 1.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(10007.543398, abs=1e-6)
    assert got[1] == pytest.approx(np.pi * 6371.0, rel=1e-12)
    assert got[2] is None


def test_safe_name(spark):
    df = spark.createDataFrame([("30% off first travel",), ("free meal",)], "p string")
    assert [r[0] for r in df.select(safe_name("p")).collect()] == [
        "30percent_off_first_travel", "free_meal"]


def test_valid_trips_ignore_null_cancellation_unless_null_aware(spark):
    rows = [("s1", 1, "a", False), ("s2", 1, "b", False), ("s3", 1, "a", True),
            ("s4", 1, None, True)]
    sessions = spark.createDataFrame(rows, "session_id string, user_id long, trip_id string, "
                                           "cancellation boolean")
    plain = cohort.valid_trip_sessions(sessions).select("trip_id").collect()
    assert [r[0] for r in plain] == ["b"]
    assert cohort.valid_trip_sessions(sessions, null_aware=True).count() == 0


def test_null_profile_threshold_is_strict(spark):
    one = spark.createDataFrame([(None if i == 0 else 1.0,) for i in range(20)], "v double")
    two = spark.createDataFrame([(None if i < 2 else 1.0,) for i in range(20)], "v double")
    nan = spark.createDataFrame([(float("nan") if i < 2 else 1.0,) for i in range(20)], "v double")
    assert cleaning.null_profile(one).first()["flagged"] is False
    assert cleaning.null_profile(two).first()["flagged"] is True
    assert cleaning.null_profile(nan).first()["null_percent"] == pytest.approx(10.0)


def test_median_imputation_is_exact(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)],
                               "user_id long, v double")
    out = cleaning.impute_missing(df, ["v"])
    assert out.filled["v"] == 2.5
    assert out.frame.filter("user_id = 5").first()["v"] == 2.5


def test_flag_encoding_treats_null_and_other_case_as_zero(spark):
    df = spark.createDataFrame([("F", "canada", True, None), (None, "Canada", None, True),
                                ("M", "USA ", False, False)],
                               "gender string, home_country string, married boolean, "
                               "has_children boolean")
    got = [tuple(r) for r in cleaning.encode_flags(df).collect()]
    assert got == [(1, 1, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0)]


def test_rounded_means_round_half_even_on_the_double(spark):
    df = spark.createDataFrame([("a", 0.125), ("b", 1.015)], "k string, v double")
    got = {r["k"]: r["v"] for r in profiling.rounded_means(df, "k", ["v"]).collect()}
    assert got == {"a": 0.12, "b": 1.01}


def test_histogram_edges_and_empty_bins(spark):
    got = profiling.histogram(_points(spark, [0, 1, 5, 10]), "x", 2).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["users"]) for r in got] == [(0.0, 5.0, 2), (5.0, 10.0, 2)]
    const = profiling.histogram(_points(spark, [3, 3]), "x", 4).orderBy("bin").collect()
    assert const[0]["lower"] == 2.5 and const[-1]["upper"] == 3.5
    assert sum(r["users"] for r in const) == 2


def test_box_stats_exact_and_approximate(spark):
    df = _points(spark, [1, 2, 3, 4, 100])
    exact = profiling.box_stats(df, "x").first()
    assert (exact["q1"], exact["median"], exact["q3"]) == (2.0, 3.0, 4.0)
    assert (exact["lower_whisker"], exact["upper_whisker"], exact["outliers"]) == (1.0, 4.0, 1)
    approx = profiling.approx_box_stats(df, "x").first()
    assert approx["outliers"] == 1


def test_exact_quantiles_match_numpy_with_repeats(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(0, 40, 500), [7] * 300]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = distributed.exact_quantiles(df, ["v"], probs, parts=6)["v"]
    assert got == pytest.approx(list(np.quantile(values, probs)), abs=1e-12)


def test_positions_follow_a_global_order(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), float(v)) for i, v in enumerate(rng.integers(0, 20, 400))]
    df = spark.createDataFrame(rows, "id long, v double").repartition(7)
    got = distributed.with_positions(df, ["v", "id"], parts=5).collect()
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert sorted((r["position"], r["id"]) for r in got) == [(i, r[0]) for i, r in enumerate(order)]


def test_position_plans_do_not_grow_with_partitions(spark):
    def size(parts):
        numbered = distributed.with_positions(spark.range(300).toDF("id"), ["id"], parts=parts)
        return len(numbered._jdf.queryExecution().optimizedPlan().toString())
    assert size(60) < size(2) * 1.1


def test_quantiles_of_several_columns_with_gaps(spark):
    df = spark.createDataFrame([(1.0, None, None), (float("nan"), 5.0, None), (4.0, 7.0, None)],
                               "a double, b double, empty double")
    got = distributed.exact_quantiles(df, ["a", "b", "empty"], [0.0, 0.5])
    assert got == {"a": [1.0, 2.5], "b": [5.0, 6.0], "empty": [None, None]}
    assert distributed.exact_quantiles(df.limit(0), ["a"], [0.5]) == {"a": [None]}


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 4.0, 5.0), (4, 7.0, 5.0)],
                               "user_id long, a double, c double")
    got = scaling.standardize(df, ["a", "c"]).orderBy("user_id").collect()
    assert got[0]["a"] == pytest.approx(-1.091089, abs=1e-6)
    assert all(r["c"] == 0.0 for r in got)


def test_standardize_rejects_missing_features(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None)], "user_id long, a double")
    with pytest.raises(ValueError, match="a"):
        scaling.standardize(df, ["a"])


def test_min_max_constant_and_null(spark):
    df = spark.createDataFrame([(1, 2.0, 1.0), (2, 4.0, 1.0), (3, None, 1.0)],
                               "user_id long, a double, c double")
    got = scaling.min_max_scale(df, ["a", "c"]).orderBy("user_id").collect()
    assert [r["a"] for r in got] == [0.0, 1.0, None]
    assert [r["c"] for r in got] == [0.0, 0.0, 0.0]


def _brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in np.unique(labels) if c != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_neighbour_search_does_not_shuffle_a_block_with_each_search(spark):
    points = spark.range(200).select(F.col("id").alias("user_id"), F.rand(1).alias("x"), F.rand(2).alias("y"))
    found = neighbors.nearest_neighbors(points, ["x", "y"], k=3, block_rows=20)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(box" in plan and "hashpartitioning(from_box" not in plan


def test_within_agrees_with_differences_up_to_the_last_digit():
    rng = np.random.default_rng(8)
    grid = rng.integers(0, 4, (300, 12)) * 0.1 + 7.0  # many pairs lie exactly at the radius
    far = np.vstack([grid, rng.normal(size=(300, 12)) * 30])
    for radius in (0.0, 0.4, 1.0):
        expected = pairwise.pairwise_distances(far, grid) <= radius
        assert np.array_equal(pairwise.within(far, grid, radius), expected)


def test_neighbour_counts_leave_out_points_without_neighbours():
    blocks = pd.DataFrame({"a_block": ["p", "p"], "b_block": ["q", "p"], "a_ids": [[1, 2], [1, 2]],
                           "b_ids": [[3, 4], [1, 2]], "a_vecs": [[0.0, 5.0], [0.0, 5.0]],
                           "b_vecs": [[0.5, 9.0], [0.0, 5.0]]})
    found = list(density._count_kernel(1, 1.0)(iter([blocks])))
    assert [list(map(tuple, f.to_numpy())) for f in found] == [[(1, 1), (3, 1), (1, 1), (2, 1)]]


def test_k_distance_small_example(spark):
    pts = _points(spark, [0, 1, 2, 3, 10, 11, 12, 30])
    nn = neighbors.nearest_neighbors(pts, ["x"], k=3)
    curve = neighbors.k_distance_curve(nn, 3).orderBy("user_id").collect()
    assert [r["k_distance"] for r in curve] == [2, 1, 1, 2, 2, 1, 2, 19]
    positions = neighbors.k_distance_curve(nn, 3).orderBy("position").collect()
    assert [r["position"] for r in positions] == list(range(8))
    assert [r["k_distance"] for r in positions] == [1, 1, 1, 2, 2, 2, 2, 19]
    assert [r["user_id"] for r in positions] == [2, 3, 6, 1, 4, 5, 7, 8]


def test_points_are_not_sent_to_each_of_many_boxes_in_reach(spark, monkeypatch):
    names, sent, spread = list("abcdef"), [], neighbors.spread_pairs

    def counted(pairs, *columns):
        if "bounds" in pairs.columns:
            sent.append(pairs.agg(F.sum(F.size("ids"))).first()[0])
        return spread(pairs, *columns)

    monkeypatch.setattr(neighbors, "spread_pairs", counted)
    points = spark.range(1000).select(F.col("id").alias("user_id"), *[F.rand(i).alias(c) for i, c in enumerate(names)])
    neighbors.nearest_neighbors(points, names, k=3, block_rows=10)  # 128 boxes, most of them in reach
    assert 1000 <= sent[0] <= 16 * 1000


def test_nearest_neighbors_many_blocks_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(120, 2)), 1)  # rounding makes distance ties
    rows = [(i, float(x[i, 0]), float(x[i, 1])) for i in range(120)]
    df = spark.createDataFrame(rows, "user_id long, a double, b double")
    got = neighbors.nearest_neighbors(df, ["a", "b"], k=5, block_rows=25).collect()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    want = set()
    for i in range(120):
        order = sorted(range(120), key=lambda j: (d[i, j], j))[:5]
        want |= {(i, r + 1, j) for r, j in enumerate(order)}
    assert {(r["user_id"], r["rank"], r["neighbor_id"]) for r in got} == want


def test_neighbors_in_dense_and_sparse_regions_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(0, 0.2, size=(300, 4)), rng.normal(0, 3.0, size=(300, 4)),
                        [[40.0, 40.0, 0.0, 0.0], [-35.0, 10.0, 5.0, 1.0]]])
    x[10] = x[11]  # a repeated point: distance ties broken by the smaller key
    rows = [(i, *map(float, x[i])) for i in range(len(x))]
    df = spark.createDataFrame(rows, "user_id long, a double, b double, c double, d double")
    got = neighbors.nearest_neighbors(df, ["a", "b", "c", "d"], k=5, block_rows=40).collect()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    want = {}
    for i in range(len(x)):
        order = sorted(range(len(x)), key=lambda j: (d[i, j], j))[:5]
        for r, j in enumerate(order):
            want[(i, r + 1)] = j
    assert {(r["user_id"], r["rank"]): r["neighbor_id"] for r in got} == want


def test_neighbors_of_many_equal_points_match_brute_force(spark):
    x = [5.0] * 70 + [float(i) for i in range(5)] + [9.0] * 3
    df = _points(spark, x)
    got = neighbors.nearest_neighbors(df, ["x"], k=4, block_rows=16).collect()
    want = {(i + 1, r + 1, j + 1) for i in range(len(x)) for r, j in enumerate(
        sorted(range(len(x)), key=lambda j: (abs(x[i] - x[j]), j))[:4])}
    assert {(r["user_id"], r["rank"], r["neighbor_id"]) for r in got} == want
    assert neighbors.nearest_neighbors(df.limit(0), ["x"]).count() == 0


def test_tasks_for_block_pairs_do_not_grow_with_the_number_of_points(spark):
    blocks = spark.createDataFrame([(0, [1], [1.0])], "block int, ids array<long>, vecs array<double>")
    tasks = {pairwise.all_pairs(blocks, n).rdd.getNumPartitions() for n in (1, 5_000)}
    assert len(tasks) == 1


def _brute_dbscan(x: np.ndarray, ids: np.ndarray, eps: float, min_samples: int):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    near = d <= eps
    core = near.sum(1) >= min_samples
    comp = {}
    for i in np.argsort(ids):
        if not core[i] or i in comp:
            continue
        stack, members = [i], []
        comp[i] = None
        while stack:
            j = stack.pop()
            members.append(j)
            for k in np.nonzero(near[j] & core)[0]:
                if k not in comp:
                    comp[k] = None
                    stack.append(k)
        for j in members:
            comp[j] = min(ids[m] for m in members)
    firsts = sorted(set(comp.values()))
    number = {f: n for n, f in enumerate(firsts)}
    out = {}
    for i in range(len(x)):
        if core[i]:
            out[ids[i]] = (number[comp[i]], True)
        else:
            adj = [number[comp[k]] for k in np.nonzero(near[i] & core)[0]]
            out[ids[i]] = (min(adj) if adj else -1, False)
    return out


def test_dbscan_small_example(spark):
    pts = _points(spark, [0, 1, 2, 3, 10, 11, 12, 30])
    got = density.dbscan(pts, ["x"], eps=1.0, min_samples=3).orderBy("user_id").collect()
    assert [r["group_dbscan"] for r in got] == [0, 0, 0, 0, 1, 1, 1, -1]
    assert [r["user_id"] for r in got if r["is_core"]] == [2, 3, 6]


def test_dbscan_dense_cells_match_brute_force(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(0, 0.3, size=(150, 3)), rng.normal(3, 0.5, size=(80, 3)),
                        rng.uniform(-6, 6, size=(40, 3))])
    ids = np.arange(len(x)) * 3 + 1
    rows = [(int(ids[i]), *map(float, x[i])) for i in range(len(x))]
    df = spark.createDataFrame(rows, "user_id long, a double, b double, c double")
    want = _brute_dbscan(x, ids, 0.5, 5)
    for dims, block in ((2, 30), (3, 2048), (1, 17)):
        got = density.dbscan(df, ["a", "b", "c"], eps=0.5, min_samples=5, grid_dims=dims,
                             block_rows=block).collect()
        assert {r["user_id"]: (r["group_dbscan"], r["is_core"]) for r in got} == want


def test_connected_components_on_a_long_path_and_a_star(spark):
    rng = np.random.default_rng(1)
    order = rng.permutation(60) + 1000  # a path visiting ids in random order
    path = [(int(a), int(b)) for a, b in zip(order[:-1], order[1:])]
    star = [(5, i) for i in range(6, 40)]
    edges = spark.createDataFrame(path + star, "src long, dst long")
    ids = sorted(set(order.tolist()) | set(range(5, 40)) | {1, 2})
    nodes = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r["id"]: r["component"] for r in density.connected_components(nodes, edges).collect()}
    assert all(got[i] == int(order.min()) for i in order)
    assert all(got[i] == 5 for i in range(5, 40))
    assert got[1] == 1 and got[2] == 2


def test_links_of_a_hub_are_spread(spark):
    """In a component of 20,000 nodes around one hub, no task of the shuffles gets a large part of the links."""
    n = 20_000
    spokes = spark.range(1, n).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
    chain = spark.range(1, n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    for edges in (spokes, spokes.unionByName(chain)):
        links = density._both_ways(edges)
        joined = density._with_smallest(links, links.count())
        assert joined.exceptAll(links.join(links.groupBy("src").agg(F.min("dst").alias("m")), "src")).count() == 0
        hubs = links.groupBy("src").count().filter(F.col("count") > links.count() * density.HUB_SHARE)
        light = links.join(hubs, "src", "left_anti").repartition(8, "src").groupBy(F.spark_partition_id()).count()
        sizes = sorted(r["count"] for r in light.collect())
        assert hubs.count() == 1 and sizes[-1] < 2 * sizes[len(sizes) // 2]
        found = density.connected_components(spark.range(n), edges)
        assert found.filter("component != 0").count() == 0 and found.count() == n


def test_small_table_operators(spark):
    df = spark.createDataFrame([(1, None, -2, "x"), (2, 3.0, 0, None), (3, 4.0, None, "z")],
                               "user_id long, v double, nights int, s string")
    assert [r[0] for r in cleaning.require_present(df, ["v", "s"]).collect()] == [3]
    shaped = cleaning.shape_columns(df, keep=["user_id", "v", "s"], rename={"v": "value"},
                                    drop=["s", "absent"])
    assert shaped.columns == ["user_id", "value"]
    filled = cleaning.fill_defaults(df, {"v": 0, "s": "none"})
    assert [(r["v"], r["s"]) for r in filled.orderBy("user_id").collect()] == [
        (0.0, "x"), (3.0, "none"), (4.0, "z")]
    repaired = cohort.repair_nights(df).orderBy("user_id").collect()
    assert [r["nights"] for r in repaired] == [1, 0, None]


def test_run_sql_binds_parameters(spark):
    from faresight.sources.tables import run_sql

    spark.createDataFrame([(1, 5), (2, 9)], "k long, n int").createOrReplaceTempView("numbers")
    got = run_sql(spark, "SELECT k FROM numbers WHERE n > :limit", args={"limit": 7}).collect()
    assert [r[0] for r in got] == [2]
    with pytest.raises(FileNotFoundError):
        run_sql(spark, "/nowhere/query.sql")
