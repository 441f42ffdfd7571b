"""k-means fits that run side by side: what holds for every fit, at any sample size."""

import numpy as np
import pytest

from faresight.operators import clustering


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(c, 0.6, size=(90, 2)) for c in ((0, 0), (4, 0), (0, 5), (6, 6), (9, 1))])
    rows = [(int(i) * 7 + 3, *map(float, p)) for i, p in enumerate(rng.permutation(x))]
    return rows, clustering.stable_layout(spark.createDataFrame(rows, "user_id long, x double, y double"))


@pytest.mark.parametrize("sampled", [20, 10_000])  # a small sample leaves most of the way to the passes
def test_every_fit_converges(blobs, monkeypatch, sampled):
    monkeypatch.setattr(clustering, "SAMPLED_POINTS", sampled)
    rows, points = blobs
    fits = clustering.fit_kmeans(points, ["x", "y"], [1, 2, 5, 8], starts=3)
    table = clustering.with_clusters(points, ["x", "y"], {f"k{k}": fit for k, fit in fits.items()})
    data = table.orderBy("user_id").toPandas()
    x = data[["x", "y"]].to_numpy()
    for k, fit in fits.items():
        label = data[f"k{k}"].to_numpy()
        assert sorted(set(label)) == list(range(k))
        means = np.array([x[label == c].mean(axis=0) for c in range(k)])
        distances = ((x[:, None] - means) ** 2).sum(axis=2)
        own = distances[np.arange(len(x)), label]
        assert (own <= distances.min(axis=1) * (1 + 1e-6) + 1e-12).all()
        assert own.sum() == pytest.approx(fit.cost, rel=1e-6)
        assert fit.by_number() == pytest.approx(means, abs=1e-6)
        firsts = [data["user_id"][label == c].min() for c in range(k)]
        assert firsts == sorted(firsts)
    costs = [fits[k].cost for k in (1, 2, 5, 8)]
    assert costs == sorted(costs, reverse=True)


def test_few_distinct_points_make_few_clusters(spark):
    rows = [(i, float(i % 3), 1.0) for i in range(40)]
    points = spark.createDataFrame(rows, "user_id long, x double, y double")
    fit = clustering.fit_kmeans(points, ["x", "y"], [9], starts=2)[9]
    assert fit.cost == 0 and fit.label(np.array([[0, 1.0], [1, 1], [2, 1]])).tolist() == [0, 1, 2]
    empty = clustering.fit_kmeans(points.limit(0), ["x", "y"], [4])[4]
    assert len(empty.centres) == 0


def test_one_pass_serves_all_starts(blobs, monkeypatch):
    passes = []
    counted = clustering._cluster_sums
    monkeypatch.setattr(clustering, "_cluster_sums",
                        lambda points, columns, centres, key: passes.append(len(centres)) or counted(
                            points, columns, centres, key))
    clustering.fit_kmeans(blobs[1], ["x", "y"], [3, 5], starts=10)
    assert passes[0] == 20 and len(passes) <= 3
