"""Blocked pairwise work over points: the shared machinery of silhouette, neighbours and DBSCAN.

Points are packed into blocks of bounded size (``block_rows``), each block one
row holding its keys and a flattened coordinate array.  Work is then done per
*pair of blocks* by a vectorised NumPy kernel inside ``mapInPandas``; the
kernel emits only per-point results (sums, top-k candidates, counts), never
the point pairs themselves, so no shuffle carries pairs.

Which block pairs meet is the caller's choice: every pair once (the exact
silhouette needs all distances), only adjacent grid cells (DBSCAN, where nothing
beyond ``eps`` matters), or only boxes within reach (nearest neighbours).  A block that would grow
past ``block_rows`` is split into salted sub-blocks, so a dense region or a
group holding a third of all points becomes many bounded tasks.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 2048
#: Tasks for block pairs to each shuffle partition; several even out their unequal work.
TASKS_PER_PARTITION = 4


def pairwise_distances(a: np.ndarray, b: np.ndarray, chunk: int = 256) -> np.ndarray:
    """Exact Euclidean distances ``|a_i - b_j|`` computed from differences, in chunks."""
    out = np.empty((a.shape[0], b.shape[0]))
    for start in range(0, a.shape[0], chunk):
        diff = a[start:start + chunk, None, :] - b[None, :, :]
        out[start:start + chunk] = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
    return out


class SquaredDistances:
    """Squared distances between two sets of points, a slice at a time, by matrix products.

    ``|a|^2 - 2 a b + |b|^2`` is one product, many times faster than differences
    and in single precision faster still, but loses digits where points nearly coincide.  ``rough`` so
    gives a bound on its error as well, and ``exact`` the true values of the few
    pairs for which that matters.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, precision: type = np.float32):
        centre = b.mean(axis=0) if len(b) else 0.0
        self.a, self.b = a, b
        near_a, near_b = a - centre, b - centre
        self._aa, self._bb = (np.einsum("ij,ij->i", x, x) for x in (near_a, near_b))
        self._left = np.column_stack([-2 * near_a, self._aa, np.ones(len(a))]).astype(precision)
        self._right = np.vstack([near_b.T, np.ones(len(b)), self._bb]).astype(precision)
        self._unit = (a.shape[1] + 5) * float(np.finfo(precision).eps)
        self._room = np.empty(0, dtype=precision)

    def rough(self, i: slice, j: slice) -> tuple[np.ndarray, float]:
        """The squares of ``a[i]`` to ``b[j]``, and how far each may be off; the next call reuses the array."""
        left, right = self._left[i], self._right[:, j]
        size = len(left) * right.shape[1]
        if len(self._room) < size:
            self._room = np.empty(size, dtype=self._room.dtype)
        out = np.matmul(left, right, out=self._room[:size].reshape(len(left), -1))
        return out, self._unit * (self._aa[i].max() + self._bb[j].max())

    def errors(self, i: slice, j: slice) -> np.ndarray:
        """How far the rough square of each pair of ``a[i]`` and ``b[j]`` may be off."""
        off_a, off_b = (self._unit * x.astype(self._room.dtype) for x in (self._aa[i], self._bb[j]))
        return off_a[:, None] + off_b

    def exact(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The squares of the pairs ``a[i[0]], b[j[0]]``, ``a[i[1]], b[j[1]]`` and so on."""
        diff = self.a[i] - self.b[j]
        return np.einsum("ij,ij->i", diff, diff)


def slices(n: int, rows: int) -> list[slice]:
    return [slice(at, min(at + rows, n)) for at in range(0, n, rows)]


def within(a: np.ndarray, b: np.ndarray, radius: float, rows: int = 256) -> np.ndarray:
    """Whether ``|a_i - b_j| <= radius``, exactly: pairs too close to call are computed from differences."""
    near = np.zeros((len(a), len(b)), dtype=bool)
    if near.size:
        squares = SquaredDistances(a, b)
        for i in slices(len(a), rows):
            for j in slices(len(b), DEFAULT_BLOCK_ROWS):
                rough, error = squares.rough(i, j)
                rough -= radius ** 2
                near[i, j] = rough <= 0
                at_i, at_j = np.divmod(np.flatnonzero(np.abs(rough, out=rough) <= float(error)), rough.shape[1])
                at_i, at_j = at_i + i.start, at_j + j.start
                near[at_i, at_j] = np.sqrt(squares.exact(at_i, at_j)) <= radius
    return near


def block_count(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def pack_blocks(points: DataFrame, key: str, columns: Sequence[str], block: Column,
                extras: Sequence[str] = ()) -> DataFrame:
    """Groups points by ``block`` into one row per block.

    Output columns: ``block``, ``ids`` (array of keys), ``vecs`` (row-major
    flattened coordinates) and one ``x_<name>`` array per extra integer column.
    Each block must already be bounded in size by construction of ``block``.
    """
    row = F.struct(F.col(key).cast("long").alias("id"),
                   F.array(*[F.col(c).cast("double") for c in columns]).alias("v"),
                   *[F.col(e).cast("int").alias(e) for e in extras])
    grouped = points.select(block.alias("block"), row.alias("r")).groupBy("block") \
                    .agg(F.collect_list("r").alias("rs"))
    return grouped.select(
        "block",
        F.transform("rs", lambda r: r["id"]).alias("ids"),
        F.flatten(F.transform("rs", lambda r: r["v"])).alias("vecs"),
        *[F.transform("rs", _field(e)).alias(f"x_{e}") for e in extras])


def _field(name: str):
    return lambda r: r[name]


def hashed_block(key: str, n_blocks: int, salt: int = 17) -> Column:
    """A block number in ``[0, n_blocks)`` from a hash of the key (spreads any key set)."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(n_blocks)).cast("int")


def all_pairs(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Every unordered pair of blocks ``(a <= b)`` once, self-pairs included.

    Block ``a`` is sent to partners ``a .. n_blocks - 1`` and met there with an
    equi-join on the partner number; each result row holds both blocks.
    """
    left = blocks.select(*[F.col(c).alias(f"a_{c}") for c in blocks.columns])
    left = left.withColumn("_partner", F.explode(F.sequence(F.col("a_block"),
                                                            F.lit(n_blocks - 1))))
    right = blocks.select(*[F.col(c).alias(f"b_{c}") for c in blocks.columns])
    pairs = left.join(right, F.col("_partner") == F.col("b_block")).drop("_partner")
    return spread_pairs(pairs, "a_block", "b_block")


def spread_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Spreads block pairs over tasks: the join alone would give a block all its partners.

    The number of tasks follows the session's shuffle partitions, not the
    number of pairs, so it stays the same however many points there are.
    """
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(TASKS_PER_PARTITION * partitions, *columns)


def as_matrix(flat, width: int) -> np.ndarray:
    arr = np.asarray(flat, dtype=float)
    return arr.reshape(-1, width) if width else arr.reshape(-1, 0)
