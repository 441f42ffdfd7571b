"""Parameters of the segmentation job, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field


# Inputs of the weighted value score and their weights.
VALUE_SCORE_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("money_spent_hotel", 0.4),
    ("num_trips", 0.3),
    ("avg_session_duration", 0.2),
    ("num_clicks", 0.1),
)


@dataclass(frozen=True)
class SegmentationConfig:
    """Everything a run depends on besides the input tables.

    ``cutoff`` keeps sessions that start strictly after it; ``more_than`` is the
    number of such sessions a customer must exceed to join the cohort; ``as_of``
    is the day on which ages are taken.  ``features`` names the model features;
    unset, they are all numeric columns of the feature table but the customer key.
    """

    cutoff: str = "2023-01-04 00:00:00"
    as_of: str = "2025-07-10"
    more_than: int = 7
    sparse_percent: float = 5.0
    features: tuple[str, ...] | None = None
    pca_components: int = 12
    variance_target: float = 0.95
    k: int = 9
    kmeans_seed: int = 42
    kmeans_max_iter: int = 300
    kmeans_starts: int = 10
    layout_parts: int = 32
    sweep_ks: tuple[int, ...] = tuple(range(2, 20))
    neighbors_k: int = 5
    dbscan_eps: float = 0.4
    dbscan_min_samples: int = 4
    silhouette_sample: int = 10000
    value_weights: tuple[tuple[str, float], ...] = VALUE_SCORE_WEIGHTS
    click_bins: int = 100
    age_bins: int = 10
    extra: dict = field(default_factory=dict, compare=False, hash=False)
