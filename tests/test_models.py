"""Model jobs on the medium tables against NumPy brute force and their defining properties."""

from __future__ import annotations

import numpy as np
import pytest

from faresight.operators import density
from faresight.plans import models, profiles
from faresight.plans.features import plan_for
from faresight.plans.models import ModelPlan
from tests.helpers import duck_rows
from faresight.plans import profiles_sql

#: What the numeric columns of the feature table are.
MODEL_FEATURES = (
    "num_clicks",
    "num_sessions",
    "avg_session_duration",
    "avg_bags",
    "age",
    "gender",
    "married",
    "has_children",
    "home_country",
    "num_trips",
    "num_flights",
    "money_spent_hotel",
    "time_after_booking",
    "avg_km_flown",
    "avg_nights_per_trip",
)


@pytest.fixture(scope="module")
def plan(spark, sf01) -> ModelPlan:
    return ModelPlan(plan_for(spark, sf01, with_personas=True))


@pytest.fixture(scope="module")
def standardized(sf01) -> tuple[np.ndarray, np.ndarray]:
    cols, rows = duck_rows(sf01, profiles_sql.STANDARDIZED_FEATURES_SQL)
    rows = sorted(rows)
    return np.array([r[0] for r in rows]), np.array([r[1:] for r in rows], dtype=float)


@pytest.fixture(scope="module")
def scores(plan) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(tuple(r) for r in plan.scores.select("user_id", *plan.score_names).collect())
    return np.array([r[0] for r in rows]), np.array([r[1:] for r in rows], dtype=float)


def test_pca_matches_numpy(spark, plan, standardized):
    ids, x = standardized
    cov = np.cov(x, rowvar=False, bias=True)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    ratio = values / values.sum()
    got = {r["component"]: r for r in models.reduction.variance_table(spark, plan.pca).collect()}
    assert len(got) == 12
    for j in range(12):
        assert got[j]["ratio"] == pytest.approx(ratio[j], abs=1e-9)
        assert got[j]["cumulative"] == pytest.approx(ratio[: j + 1].sum(), abs=1e-9)
        assert got[j]["reaches_target"] == (got[j]["cumulative"] >= 0.95)
    for j in range(12):
        v = vectors[:, j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert plan.pca.components[j] == pytest.approx(v, abs=1e-7)
    loadings = models.reduction.loadings_table(spark, plan.pca).collect()
    assert len(loadings) == 180
    assert {r["feature"] for r in loadings} == set(MODEL_FEATURES)


def test_pca_scores_are_projections(plan, standardized, scores):
    ids, x = standardized
    sid, s = scores
    assert (ids == sid).all()
    want = (x - x.mean(axis=0)) @ plan.pca.components.T
    assert s == pytest.approx(want, abs=1e-7)


def test_kmeans_is_a_converged_partition(plan, scores):
    ids, s = scores
    labels = dict(tuple(r) for r in plan.kmeans.collect())
    lab = np.array([labels[i] for i in ids])
    k = lab.max() + 1
    assert sorted(set(lab)) == list(range(k)) and k == 9
    centres = np.array([s[lab == c].mean(axis=0) for c in range(k)])
    d = np.sqrt(((s[:, None, :] - centres[None, :, :]) ** 2).sum(-1))
    own = d[np.arange(len(ids)), lab]
    assert (own <= d.min(axis=1) * (1 + 1e-6) + 1e-12).all()
    firsts = [ids[lab == c].min() for c in range(k)]
    assert firsts == sorted(firsts)


def test_nearest_neighbors_match_brute_force(plan, scores):
    ids, s = scores
    d = np.sqrt(((s[:, None, :] - s[None, :, :]) ** 2).sum(-1))
    got = {(r["user_id"], r["rank"]): (r["neighbor_id"], r["distance"])
           for r in plan.neighbors.collect()}
    assert len(got) == 5 * len(ids)
    for i, uid in enumerate(ids):
        order = sorted(range(len(ids)), key=lambda j: (d[i, j], ids[j]))[:5]
        for rank, j in enumerate(order, start=1):
            nid, dist = got[(uid, rank)]
            assert nid == ids[j]
            assert dist == pytest.approx(d[i, j], abs=1e-9)


def test_dbscan_matches_brute_force_at_a_wider_radius(plan, scores):
    from tests.test_operators import _brute_dbscan

    ids, s = scores
    for eps, min_samples in ((0.4, 4), (2.0, 4)):
        want = _brute_dbscan(s, ids, eps, min_samples)
        got = density.dbscan(plan.scores, plan.score_names, eps, min_samples).collect()
        assert {r["user_id"]: (r["group_dbscan"], r["is_core"]) for r in got} == want


def test_segment_silhouette_matches_brute_force(spark, sf01, plan, scores):
    from tests.test_operators import _brute_silhouette

    ids, s = scores
    seg = dict(tuple(r) for r in plan.segments.collect())
    lab = np.array([seg[i] for i in ids])
    codes = np.unique(lab, return_inverse=True)[1]
    got = models.silhouette_by_segment(spark, sf01).first()
    assert got["silhouette"] == pytest.approx(_brute_silhouette(s, codes), abs=1e-9)
    assert got["users"] == len(ids) and got["segments"] == len(set(lab))
    sampled = models.sampled_silhouette_by_segment(spark, sf01).first()
    assert sampled["sampled"] == len(ids)
    assert sampled["silhouette"] == pytest.approx(got["silhouette"], abs=1e-9)


def test_segmented_table_columns_and_rows(plan, scores):
    ids, _ = scores
    seg = plan.segmented
    assert seg.columns == list(models.SEGMENTED_COLUMNS)
    rows = seg.collect()
    assert sorted(r["user_id"] for r in rows) == sorted(ids.tolist())
    assert all(0.0 <= r["value_score"] <= 100.0 for r in rows)
    assert all(r["cluster_name"] is not None for r in rows)


def test_k_distance_curve_is_sorted_fifth_distance(spark, sf01, plan):
    curve = models.k_distance_curve(spark, sf01).orderBy("position").collect()
    fifth = {r["user_id"]: r["distance"] for r in plan.neighbors.filter("rank = 5").collect()}
    assert [r["position"] for r in curve] == list(range(len(fifth)))
    want = sorted(fifth.items(), key=lambda kv: (kv[1], kv[0]))
    assert [(r["user_id"], r["k_distance"]) for r in curve] == want


def test_value_scores_lie_in_range(spark, sf01):
    rows = profiles.value_scores(spark, sf01).collect()
    assert all(0.0 <= r["value_score"] <= 100.0 for r in rows)


def test_kmeans_centres_are_member_means(spark, sf01, plan, scores):
    ids, s = scores
    labels = dict(tuple(r) for r in plan.kmeans.collect())
    lab = np.array([labels[i] for i in ids])
    got = {r["group_k_means"]: r for r in models.kmeans_centres(spark, sf01).collect()}
    assert sorted(got) == sorted(set(lab))
    for c, row in got.items():
        members = s[lab == c]
        assert row["users"] == len(members)
        centre = members.mean(axis=0)
        assert [row[f"pca_{j}"] for j in range(12)] == pytest.approx(list(centre), abs=1e-9)
        assert row["within_ss"] == pytest.approx(((members - centre) ** 2).sum(), rel=1e-9)


def test_cluster_summary_rows(spark, sf01):
    rows = models.cluster_summary_report(spark, sf01).collect()
    assert 1 <= len(rows) <= 9
    assert all(r["cluster_name"] is not None for r in rows)


def test_silhouette_sweep_is_repeatable(spark, sf001):
    sweep = {r["k"]: r for r in models.silhouette_sweep(spark, sf001).collect()}
    assert sorted(sweep) == list(range(2, 20))
    assert all(-1.0 <= r["silhouette"] <= 1.0 for r in sweep.values())
    single = models.kmeans_silhouette(spark, sf001).first()
    assert single["silhouette"] == pytest.approx(sweep[9]["silhouette"], abs=1e-12)


def test_cluster_reports_add_up(spark, sf01, plan):
    active = plan.features.count()
    cross = models.cluster_crosstabs(spark, sf01).collect()
    for dim in ("perk", "gender"):
        assert sum(r["users"] for r in cross if r["dimension"] == dim) == active
    demo = models.cluster_demographics(spark, sf01).collect()
    for kind in ("gender, has_children", "gender, has_children, home_country"):
        assert sum(r["users"] for r in demo if r["breakdown"] == kind) == active


def test_cluster_group_means_match_numpy(spark, sf01, plan):
    labels = dict(tuple(r) for r in plan.kmeans.collect())
    feats = {r["user_id"]: r for r in plan.features.collect()}
    got = {r["group_k_means"]: r for r in models.cluster_group_means(spark, sf01).collect()}
    for c, row in got.items():
        members = [feats[u] for u, lab in labels.items() if lab == c]
        assert row["users"] == len(members)
        for col in MODEL_FEATURES:
            assert row[col] == pytest.approx(np.mean([float(m[col]) for m in members]), rel=1e-9)
