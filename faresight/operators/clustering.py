"""k-means on score columns, with clusters numbered by their smallest member key.

Many fits, for several k and several random starts each, run side by side.  First
each start is fitted on a bounded sample, one task per start.  Then the centres
of all fits move together: one pass over the table adds up every fit's clusters,
and only these sums (one row per cluster) reach the driver.  Passes go on until no
centre moves.  As the sample has done most of the way, a few passes do.

The sample is drawn by a hash of the key and centres are rounded after each pass,
so the same table gives the same clusters on every run and any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.operators.distributed import cut_lineage

#: Points that the starts are fitted on.
SAMPLED_POINTS = 10_000
#: Points whose distances to all centres are held at once.
SLICE_ROWS = 2048


def stable_layout(points: DataFrame, key: str = "user_id", parts: int = 32) -> DataFrame:
    """Hash-partitions on ``key``, sorts within partitions and checkpoints."""
    return cut_lineage(points.repartition(parts, key).sortWithinPartitions(key))


@dataclass(frozen=True)
class KMeansFit:
    """``centres[i]`` belongs to cluster ``numbers[i]``; ``cost`` is the sum of squared distances."""

    centres: np.ndarray
    numbers: np.ndarray
    cost: float

    def label(self, points: np.ndarray) -> np.ndarray:
        return self.numbers[squared_distances(points, self.centres).argmin(axis=1)]

    def by_number(self) -> np.ndarray:
        """The centres in the order of their clusters' numbers."""
        return self.centres[np.argsort(self.numbers)]


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each is computed alike wherever its point stands, so ties stay ties."""
    total = np.zeros((len(points), len(centres)))
    for p, c in zip(points.T, centres.T):
        total += (p[:, None] - c) ** 2
    return total


def _spread_centres(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Up to ``k`` distinct points, drawn in proportion to their squared distance from those before.

    Of a few draws, the one that leaves the smallest sum of distances counts.
    """
    centres = points[[rng.integers(len(points))]]
    nearest = squared_distances(points, centres)[:, 0]
    while len(centres) < k and nearest.sum() > 0:
        drawn = rng.choice(len(points), size=2 + int(np.log(k)), p=nearest / nearest.sum())
        left = np.minimum(nearest[:, None], squared_distances(points, points[drawn]))
        best = left.sum(axis=0).argmin()
        centres, nearest = np.vstack([centres, points[drawn[best]]]), left[:, best]
    return centres


def _fit_sample(points: np.ndarray, k: int, seed: int, max_iter: int) -> np.ndarray:
    centres = _spread_centres(points, k, np.random.default_rng(seed))
    for _ in range(max_iter):
        own = squared_distances(points, centres).argmin(axis=1)
        members = np.eye(len(centres))[own]
        counts = members.sum(axis=0)[:, None]
        moved = np.where(counts > 0, members.T @ points / np.maximum(counts, 1), centres)
        if np.allclose(moved, centres, rtol=0, atol=1e-12):
            break
        centres = moved
    return centres


def _starts(points: DataFrame, columns: Sequence[str], fits: Sequence[tuple[int, int]], max_iter: int,
            key: str) -> tuple[list[np.ndarray], float]:
    """The centres of each fit ``(k, seed)`` on a sample, and the sample's largest coordinate."""
    spark = points.sparkSession
    sample = (points.orderBy(F.xxhash64(key), key).limit(SAMPLED_POINTS).select(*columns)
              .toPandas().to_numpy(dtype=float))
    if not len(sample):
        return [], 0.0

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centres = [_fit_sample(sample, k, seed, max_iter).ravel() for k, seed in zip(batch["k"], batch["seed"])]
            yield pd.DataFrame({"fit": batch["fit"], "centres": centres})

    todo = spark.createDataFrame([(i, *f) for i, f in enumerate(fits)], "fit int, k int, seed int")
    found = todo.repartition(len(fits)).mapInPandas(fit, "fit int, centres array<double>").collect()
    return ([np.array(r["centres"]).reshape(-1, len(columns)) for r in sorted(found)],
            float(np.abs(sample).max()))


def _no_members(k: int, width: int) -> dict[str, np.ndarray]:
    return {"n": np.zeros(k, dtype=np.int64), "cost": np.zeros(k), "sums": np.zeros((k, width)),
            "first": np.full(k, np.iinfo(np.int64).max), "far": np.full(k, -1.0), "point": np.zeros((k, width))}


def _add_members(total: dict[str, np.ndarray], x: np.ndarray, keys: np.ndarray, distances: np.ndarray) -> None:
    """Adds points to the totals of their nearest centres, all members of a cluster at once."""
    cluster = distances.argmin(axis=1)
    order = np.argsort(cluster, kind="stable")
    nearest = distances[order, cluster[order]]
    starts = np.flatnonzero(np.diff(cluster[order], prepend=-1))
    ends = np.append(starts[1:], len(order))
    present = cluster[order[starts]]
    total["n"][present] += ends - starts
    total["cost"][present] += np.add.reduceat(nearest, starts)
    total["sums"][present] += np.add.reduceat(x[order], starts)
    total["first"][present] = np.minimum(total["first"][present], np.minimum.reduceat(keys[order], starts))
    farther = np.maximum.reduceat(nearest, starts) > total["far"][present]
    for c, start, end in zip(present[farther], starts[farther], ends[farther]):
        at = start + nearest[start:end].argmax()
        total["far"][c], total["point"][c] = nearest[at], x[order[at]]


def _cluster_sums(points: DataFrame, columns: Sequence[str], centres: Mapping[int, np.ndarray],
                  key: str) -> dict[int, pd.DataFrame]:
    """For every fit: size, sums, squared distances, smallest key and farthest member of each cluster."""
    sums = [f"sum{i}" for i in range(len(columns))]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {fit: _no_members(*own.shape) for fit, own in centres.items()}
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                some = batch.iloc[at:at + SLICE_ROWS]
                x, keys = some[list(columns)].to_numpy(dtype=float), some[key].to_numpy()
                for fit, own in centres.items():
                    _add_members(totals[fit], x, keys, squared_distances(x, own))
        for fit, total in totals.items():  # once a partition, however many its points
            some = np.flatnonzero(total["n"])
            yield pd.DataFrame({"fit": fit, "cluster": some, "point": pd.Series(list(total["point"][some]), dtype=object),
                                **{c: total[c][some] for c in ("n", "cost", "first", "far")},
                                **dict(zip(sums, total["sums"][some].T))})

    found = (points.select(key, *columns)
             .mapInPandas(add, "fit int, cluster int, n long, cost double, first long, far double, "
                               f"point array<double>, {', '.join(f'{s} double' for s in sums)}")
             .groupBy("fit", "cluster")
             .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), F.min("first").alias("first"),
                  F.max(F.struct("far", "point")).alias("farthest"), *[F.sum(s).alias(s) for s in sums])
             .toPandas())
    return {fit: rows.sort_values("cluster") for fit, rows in found.groupby("fit")}


def fit_kmeans(points: DataFrame, columns: Sequence[str], ks: Sequence[int], seed: int = 42, starts: int = 1,
               max_iter: int = 300, tol: float = 1e-9, key: str = "user_id") -> dict[int, KMeansFit]:
    """For each of ``ks`` the best of ``starts`` fits, which have the seeds from ``seed`` on.

    A fit ends when no centre moves by more than ``tol`` (relative to the
    largest coordinate), so each centre is its members' mean and every point is
    nearest its own.  A cluster that loses all members starts again at the point
    farthest from its centre.  Fewer distinct points than k make fewer clusters,
    an empty table makes none.
    """
    fits = [(k, seed + i) for k in ks for i in range(starts)]
    centres, largest = _starts(points, columns, fits, max_iter, key)
    step = tol * max(largest, 1.0)
    moving = {i: np.round(c / step) * step for i, c in enumerate(centres)}
    best: dict[int, KMeansFit] = {}
    for turn in range(max_iter):
        if not moving:
            break
        for i, rows in _cluster_sums(points, columns, moving, key).items():
            k, own = fits[i][0], rows["cluster"].to_numpy()
            means = rows.filter(regex=r"^sum\d+$").to_numpy() / rows["n"].to_numpy()[:, None]
            moved = np.round(means / step) * step
            far = rows.loc[rows["farthest"].map(lambda f: f["far"]).idxmax(), "farthest"]
            last = turn + 1 == max_iter
            if len(moved) < k and far["far"] > step and not last:
                moving[i] = np.vstack([moved, far["point"]])
            elif not last and (len(own) < len(moving[i]) or (moved != moving[i]).any()):
                moving[i] = moved
            else:
                cost = float(rows["cost"].sum())
                if k not in best or cost < best[k].cost * (1 - 1e-9):
                    numbers = rows["first"].rank().to_numpy().astype(np.int32) - 1
                    best[k] = KMeansFit(moving[i][own], numbers, cost)
                del moving[i]
    return {k: best.get(k, KMeansFit(np.empty((0, len(columns))), np.empty(0, dtype=np.int32), 0.0)) for k in ks}


def with_clusters(points: DataFrame, columns: Sequence[str], fits: Mapping[str, KMeansFit]) -> DataFrame:
    """``points`` with a column for each of ``fits``: the number of the row's cluster."""
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[list(columns)].to_numpy(dtype=float)
            yield batch.assign(**{name: fit.label(x) for name, fit in fits.items()})

    kinds = [f"`{c}` {kind}" for c, kind in points.dtypes] + [f"`{name}` int" for name in fits]
    return points.mapInPandas(label, ", ".join(kinds))
