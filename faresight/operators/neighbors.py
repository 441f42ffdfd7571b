"""Exact k nearest neighbours (the point itself included) and the sorted k-distance curve.

Space is cut into boxes of about equally many points, each time along the axis
on which the points spread most.  A point first meets the others of its own
block, which bounds how far its k-th neighbour can be, and is then compared only
with boxes that begin within that distance.  The result is exact at any size.

Boxes with more than ``block_rows`` points are split into blocks by a hash of
the key, and neighbouring blocks make up a few regions of equal size.  A point
travels once to each region in reach, not to each of its boxes, so what is sent
grows with the number of points only.  The NumPy kernel keeps, per point and
region, only the ``k`` best candidates (ties broken by the smaller key), and a
window over each point's candidates picks the final ``k``.  The
curve numbers points by a global order through range partitioning and partition
offsets, not an unpartitioned window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.operators.distributed import cut_lineage, with_positions
from faresight.operators.pairwise import as_matrix, block_count, pairwise_distances, spread_pairs

BLOCK_ROWS = 1024
#: About so many points at most tell where to cut; they make at most 2^13 boxes.
SAMPLED_POINTS = 100_000
MAX_DEPTH = 13
#: Regions at least; there are more only where one would have over ``REGION_ROWS`` points.
LEAST_REGIONS = 16
REGION_ROWS = 500_000
#: Tasks that share the searches of a region; each gets all the region's points.
SHARES = 16

_CANDIDATES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])
_SEARCHES = "box_group int, share int, ids array<long>, vecs array<double>, bounds array<double>"


def best_k(ids_a: np.ndarray, ids_b: np.ndarray, dist: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest ``b`` points of every ``a`` point, ties by smaller ``b`` key."""
    na, nb = dist.shape
    kk = min(k, nb)
    if na == 0 or kk == 0:
        return pd.DataFrame({"user_id": [], "neighbor_id": [], "distance": []})
    part = np.argpartition(dist, kk - 1, axis=1)[:, :kk]
    threshold = np.take_along_axis(dist, part, axis=1).max(axis=1)
    tied = (dist <= threshold[:, None]).sum(axis=1) > kk
    rows_a, rows_b = [np.repeat(np.arange(na), kk)], [part.reshape(-1)]
    keep = ~np.repeat(tied, kk)
    rows_a[0], rows_b[0] = rows_a[0][keep], rows_b[0][keep]
    for i in np.nonzero(tied)[0]:
        cand = np.nonzero(dist[i] <= threshold[i])[0]
        order = np.lexsort((ids_b[cand], dist[i, cand]))[:kk]
        rows_a.append(np.full(len(order), i))
        rows_b.append(cand[order])
    ia, ib = np.concatenate(rows_a), np.concatenate(rows_b)
    return pd.DataFrame({"user_id": ids_a[ia], "neighbor_id": ids_b[ib],
                         "distance": dist[ia, ib]})


@dataclass(frozen=True)
class BoxTree:
    """Cuts as a full binary tree: node ``i`` leads to ``2 i + 1``, or ``2 i + 2`` above its cut."""

    axes: np.ndarray
    cuts: np.ndarray
    depth: int

    def box_of(self, x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), dtype=np.int64)
        for _ in range(self.depth):
            at = 2 * at + 1 + (x[np.arange(len(x)), self.axes[at]] > self.cuts[at])
        return at - (2 ** self.depth - 1)


def cut_space(sample: np.ndarray, boxes: int) -> BoxTree:
    """Halves the sample again and again until there are at least ``boxes`` parts."""
    depth = min(MAX_DEPTH, math.ceil(math.log2(max(1, boxes))))
    nodes = 2 ** depth - 1
    axes, cuts = np.zeros(nodes, dtype=np.int64), np.zeros(nodes)
    parts = {0: sample}
    for node in range(nodes):
        part = parts.pop(node)
        if len(part):
            axes[node] = np.ptp(part, axis=0).argmax()
            values = part[:, axes[node]]
            middle = np.median(values)
            # Where most values are equal and the largest, the cut goes below them.
            lower = values[values < middle] if middle == values.max() else []
            cuts[node] = max(lower) if len(lower) else middle
        above = part[:, axes[node]] > cuts[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[~above], part[above]
    return BoxTree(axes, cuts, depth)


def _near(x: np.ndarray, low: np.ndarray, high: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which points have the box between two corners within their bounds."""
    gap = np.maximum(np.maximum(low - x, x - high), 0)
    return np.sqrt(np.einsum("ij,ij->i", gap, gap)) <= bounds


def _kth(dist: np.ndarray, k: int) -> np.ndarray:
    """How far each point's ``k``-th neighbour can be, with room for rounding."""
    if dist.shape[1] < k:
        return np.full(len(dist), np.inf)
    return np.partition(dist, k - 1, axis=1)[:, k - 1] * (1 + 1e-9)


def _searches(regions: dict[int, list[tuple[np.ndarray, np.ndarray]]], width: int, k: int):
    """Sends each block's points once to every region with a box (low and high corner) they may need."""
    names = [c.split()[0] for c in _SEARCHES.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                x, ids = as_matrix(row.vecs, width), np.asarray(row.ids, dtype=np.int64)
                bounds = _kth(pairwise_distances(x, x), k)
                out = []
                for region, boxes in regions.items():
                    near = np.zeros(len(x), dtype=bool)
                    for low, high in boxes:
                        near[~near] = _near(x[~near], low, high, bounds[~near])
                    if near.any():
                        out.append((region, row.block % SHARES, ids[near], x[near].reshape(-1), bounds[near]))
                yield pd.DataFrame(out, columns=names)
    return run


def _kernel(width: int, k: int):
    def search(ids: np.ndarray, x: np.ndarray, bounds: np.ndarray, blocks: list) -> pd.DataFrame:
        found = []
        for b_ids, b, low, high in blocks:
            near = _near(x, low, high, bounds)
            if near.any():
                dist = pairwise_distances(x[near], b)
                found.append(best_k(ids[near], b_ids, dist, k))
                bounds[near] = np.minimum(bounds[near], _kth(dist, k))
        if not found:
            return best_k(ids[:0], ids[:0], np.empty((0, 0)), k)
        every = pd.concat(found)
        every = every[every["distance"].to_numpy() <= bounds[np.searchsorted(ids, every["user_id"])]]
        every = every.sort_values(["user_id", "distance", "neighbor_id"])
        return every[every.groupby("user_id").cumcount() < k]

    def run(searches: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        blocks = []
        for row in targets.itertuples(index=False):
            b = as_matrix(row.vecs, width)
            blocks.append((np.asarray(row.ids, dtype=np.int64), b, b.min(axis=0), b.max(axis=0)))
        out = [search(np.asarray(row.ids, dtype=np.int64), as_matrix(row.vecs, width), np.array(row.bounds), blocks)
               for row in searches.itertuples(index=False)]  # ids ascend
        return pd.concat(out) if out else pd.DataFrame(columns=_CANDIDATES.names)
    return run


def _top_k(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy("distance", "neighbor_id")
    return (cands.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance"))


def nearest_neighbors(points: DataFrame, columns: Sequence[str], k: int = 5,
                      key: str = "user_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(user_id, rank, neighbor_id, distance)``: ranks 1..k over all points, self included."""
    width = len(columns)
    base = cut_lineage(points.select(F.col(key).cast("long").alias("id"), F.array(
        *[F.col(c).cast("double") for c in columns]).alias("v")))
    n = base.count()
    drawn = (F.pmod(F.xxhash64("id", F.lit(31)), F.lit(1_000_000))
             < F.lit(1_000_000 * SAMPLED_POINTS / max(n, SAMPLED_POINTS)))
    sample = base.filter(drawn).select("v").toPandas()["v"].tolist()
    tree = cut_space(np.array(sample, dtype=float).reshape(-1, width), math.ceil(n / block_rows))

    @F.pandas_udf("int")
    def box_of(v: pd.Series) -> pd.Series:
        return pd.Series(tree.box_of(np.array(v.tolist(), dtype=float).reshape(-1, width)))

    boxed = cut_lineage(base.withColumn("box", box_of("v")))
    earlier = Window.orderBy("box").rowsBetween(Window.unboundedPreceding, -1)
    corners = (boxed.groupBy("box")  # at most 2^MAX_DEPTH rows
               .agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("subs"),
                    F.array(*[F.min(F.col("v")[i]) for i in range(width)]).alias("low"),
                    F.array(*[F.max(F.col("v")[i]) for i in range(width)]).alias("high"))
               .withColumn("first", F.coalesce(F.sum("subs").over(earlier), F.lit(0)).cast("int")))
    boxes = corners.collect()
    n_blocks, n_regions = sum(r["subs"] for r in boxes), max(LEAST_REGIONS, block_count(n, REGION_ROWS))
    regions: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for r in boxes:
        for region in {(r["first"] + i) * n_regions // n_blocks for i in range(r["subs"])}:
            regions.setdefault(region, []).append((np.array(r["low"]), np.array(r["high"])))
    sub = F.pmod(F.xxhash64("id", F.lit(37)), F.col("subs")).cast("int")
    blocks = cut_lineage(
        boxed.join(F.broadcast(corners.select("box", "subs", "first")), "box")
        .groupBy((F.col("first") + sub).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("id", "v"))).alias("rows"))
        .select("block", F.col("rows.id").alias("ids"), F.flatten("rows.v").alias("vecs")))
    searches = blocks.mapInPandas(_searches(regions, width, k), _SEARCHES)
    region = F.floor(F.col("block").cast("long") * n_regions / max(n_blocks, 1)).cast("int")
    targets = blocks.select(region.alias("box_group"), "ids", "vecs",
                            F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    met = (spread_pairs(searches, "box_group", "share").groupBy("box_group", "share")
           .cogroup(spread_pairs(targets, "box_group", "share").groupBy("box_group", "share")))
    return _top_k(met.applyInPandas(_kernel(width, k), _CANDIDATES), k)


def k_distance_curve(neighbors: DataFrame, k: int = 5) -> DataFrame:
    """Each point's distance at rank ``k``, ordered ascending (ties by key), with its position."""
    kth = neighbors.filter(F.col("rank") == k).select("user_id",
                                                      F.col("distance").alias("k_distance"))
    ranked = with_positions(kth, ["k_distance", "user_id"])
    return ranked.select("position", "user_id", "k_distance")
