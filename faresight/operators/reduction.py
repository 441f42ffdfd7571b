"""Principal component analysis as one aggregation plus a projection.

The covariance matrix of ``d`` features needs only ``d`` sums and
``d (d + 1) / 2`` sums of products, all gathered by one partially aggregated
pass over the rows.  The ``d x d`` eigenproblem is solved on the driver; its
size depends on the number of features, never on the number of rows.  Scores
are then plain column arithmetic inside codegen.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class PcaModel:
    """Fitted components: ``components[j]`` is the unit eigenvector of component j."""

    features: tuple[str, ...]
    means: np.ndarray
    eigenvalues: np.ndarray      # all d, descending
    components: np.ndarray       # k x d

    @property
    def k(self) -> int:
        return int(self.components.shape[0])

    def explained_ratio(self) -> np.ndarray:
        total = float(self.eigenvalues.sum())
        if total <= 0:
            return np.zeros(self.k)
        return self.eigenvalues[: self.k] / total


def covariance(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Population covariance matrix, means and row count from one aggregation."""
    d = len(columns)
    x = [F.col(c).cast("double") for c in columns]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i]).alias(f"s{i}") for i in range(d)]
    aggs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("cannot fit components on an empty table")
    sums = np.array([row[f"s{i}"] for i in range(d)], dtype=float)
    means = sums / n
    cov = np.empty((d, d))
    for i in range(d):
        for j in range(i, d):
            value = row[f"p{i}_{j}"] / n - means[i] * means[j]
            cov[i, j] = cov[j, i] = value
    return cov, means, n


def fit_pca(df: DataFrame, columns: Sequence[str], k: int) -> PcaModel:
    """Top ``k`` eigenvectors of the covariance matrix, by eigenvalue descending.

    Each component's sign is fixed so its entry of largest magnitude is positive.
    """
    cov, means, _ = covariance(df, columns)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order].T
    for j in range(vectors.shape[0]):
        lead = int(np.argmax(np.abs(vectors[j])))
        if vectors[j, lead] < 0:
            vectors[j] = -vectors[j]
    k = min(k, len(columns))
    return PcaModel(tuple(columns), means, values, vectors[:k].copy())


def score_columns(model: PcaModel, prefix: str = "pca_") -> list:
    """Column expressions for the centred projection on each component."""
    out = []
    for j in range(model.k):
        total = None
        for i, c in enumerate(model.features):
            term = (F.col(c).cast("double") - F.lit(float(model.means[i]))) \
                * F.lit(float(model.components[j, i]))
            total = term if total is None else total + term
        out.append(total.alias(f"{prefix}{j}"))
    return out


def project(df: DataFrame, model: PcaModel, key: str = "user_id") -> DataFrame:
    """``key`` plus the scores ``pca_0`` ... ``pca_{k-1}`` of every row."""
    return df.select(F.col(key), *score_columns(model))


def variance_table(spark: SparkSession, model: PcaModel, target: float = 0.95) -> DataFrame:
    """Explained-variance ratio per component, running total, and whether it reaches ``target``."""
    ratio = model.explained_ratio()
    cumulative = np.cumsum(ratio)
    rows = [(j, float(ratio[j]), float(cumulative[j]), bool(cumulative[j] >= target))
            for j in range(model.k)]
    schema = T.StructType([
        T.StructField("component", T.IntegerType(), False),
        T.StructField("ratio", T.DoubleType(), False),
        T.StructField("cumulative", T.DoubleType(), False),
        T.StructField("reaches_target", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def loadings_table(spark: SparkSession, model: PcaModel) -> DataFrame:
    """Absolute weight of each feature in each component: ``(feature, component, abs_weight)``."""
    rows = [(f, j, float(abs(model.components[j, i])))
            for i, f in enumerate(model.features) for j in range(model.k)]
    schema = T.StructType([
        T.StructField("feature", T.StringType(), False),
        T.StructField("component", T.IntegerType(), False),
        T.StructField("abs_weight", T.DoubleType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def score_names(k: int, prefix: str = "pca_") -> list[str]:
    return [f"{prefix}{j}" for j in range(k)]
