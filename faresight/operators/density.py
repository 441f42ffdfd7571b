"""DBSCAN over score columns, with a grid so only nearby points ever meet.

Neighbours within ``eps`` lie in grid cells (side ``eps`` on the first few
axes) that differ by at most one step per gridded axis, since dropping axes
never increases a distance.  Each cell is one block, split into salted
sub-blocks when it holds more than ``block_rows`` points; block pairs are formed
by equi-joins on cell and sub-block.

Pass 1 counts each point's neighbours (itself included) to find the cores.
Pass 2 links cores inside each block pair by local connected components and
emits one ``(core, local representative)`` edge per core, plus each border
point's adjacent cores.  Global components come from alternating
large-star and small-star rounds, checkpointed each round.  Clusters are
numbered by their smallest core key; a border point takes the smallest label
among its adjacent cores; everything else is noise (-1).
"""

from __future__ import annotations

import itertools
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.operators.distributed import cut_lineage, with_positions
from faresight.operators.pairwise import (
    DEFAULT_BLOCK_ROWS,
    as_matrix,
    pack_blocks,
    spread_pairs,
    within,
)


def _cell_blocks(points: DataFrame, columns: Sequence[str], eps: float, grid_dims: int,
                 key: str, block_rows: int, extras: Sequence[str] = ()) -> DataFrame:
    g = min(grid_dims, len(columns))
    coords = [F.floor(F.col(c) / F.lit(eps)).cast("long") for c in columns[:g]]
    celled = points.withColumn("_cell", F.array(*coords))
    sizes = celled.groupBy("_cell").agg(F.count(F.lit(1)).alias("_size"))
    salted = (celled.join(sizes, "_cell")
              .withColumn("_sub", F.pmod(F.xxhash64(F.col(key), F.lit(29)),
                                         F.ceil(F.col("_size") / F.lit(block_rows))).cast("int")))
    blocks = pack_blocks(salted, key, columns, F.struct("_cell", "_sub"), extras)
    return blocks.select(F.col("block._cell").alias("cell"), F.col("block._sub").alias("sub"),
                         *[c for c in blocks.columns if c != "block"])


def _adjacent_pairs(blocks: DataFrame, g: int) -> DataFrame:
    """Unordered pairs of blocks in the same or adjacent cells, each pair once.

    Bare block names are paired first, each cell with itself and the half of
    its neighbours that follow it.  The points are then joined by cell and
    sub-block, so those of a dense cell come from many tasks.
    """
    offsets = [o for o in itertools.product((-1, 0, 1), repeat=g) if o >= (0,) * g]
    offs = F.array(*[F.array(*[F.lit(x).cast("long") for x in o]) for o in offsets])
    a, b = (blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in "ab")
    names = (a.select("a_cell", "a_sub", F.explode(F.transform(
                 offs, lambda o: F.zip_with(F.col("a_cell"), o, lambda c, d: c + d))).alias("b_cell"))
             .join(b.select("b_cell", "b_sub"), "b_cell")
             .filter((F.col("a_cell") != F.col("b_cell")) | (F.col("a_sub") <= F.col("b_sub"))))
    pairs = names.join(a, ["a_cell", "a_sub"]).join(b, ["b_cell", "b_sub"])
    for side in "ab":
        pairs = pairs.withColumn(f"{side}_block", F.to_json(F.struct(
            F.col(f"{side}_cell").alias("cell"), F.col(f"{side}_sub").alias("sub"))))
    return spread_pairs(pairs, "a_block", "b_block")


_COUNTS = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType())])


def _count_kernel(width: int, eps: float):
    """Counts neighbours in pairs of blocks, and emits only the points that have some, once a batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ids, counts = [], []
            for row in pdf.itertuples(index=False):
                near = within(as_matrix(row.a_vecs, width), as_matrix(row.b_vecs, width), eps)
                for own, axis in ((row.a_ids, 1), (row.b_ids, 0))[:1 if row.a_block == row.b_block else 2]:
                    n = np.count_nonzero(near, axis=axis)
                    some = np.flatnonzero(n)
                    if len(some):
                        ids.append(np.asarray(own, dtype=np.int64)[some])
                        counts.append(n[some])
            if ids:
                yield pd.DataFrame({"id": np.concatenate(ids), "n": np.concatenate(counts)})
    return run


_LINKS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
])


def _linked_components(ids_a: np.ndarray, ids_b: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points with a link between two sets, and the smallest key of each one's component."""
    some_a, some_b = near.any(axis=1), near.any(axis=0)
    near, ids = near[np.ix_(some_a, some_b)], (ids_a[some_a], ids_b[some_b])
    label_a, label_b = ids
    back = np.ascontiguousarray(near.T)
    big = np.iinfo(np.int64).max
    while near.size:
        new_a = np.minimum(label_a, np.where(near, label_b, big).min(axis=1))
        new_b = np.minimum(label_b, np.where(back, new_a, big).min(axis=1))
        if np.array_equal(new_a, label_a) and np.array_equal(new_b, label_b):
            break
        label_a, label_b = new_a, new_b
    return np.concatenate(ids), np.concatenate([label_a, label_b])


def _link_kernel(width: int, eps: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                same = row.a_block == row.b_block
                a = as_matrix(row.a_vecs, width)
                ids_a = np.asarray(row.a_ids, dtype=np.int64)
                core_a = np.asarray(row.a_x_core, dtype=bool)
                if same:
                    b, ids_b, core_b = a, ids_a, core_a
                else:
                    b = as_matrix(row.b_vecs, width)
                    ids_b = np.asarray(row.b_ids, dtype=np.int64)
                    core_b = np.asarray(row.b_x_core, dtype=bool)
                near = within(a, b, eps)
                if not near.any():
                    continue
                # Core-core links: components over the cores of both blocks.
                linked, rep = _linked_components(ids_a[core_a], ids_b[core_b], near[np.ix_(core_a, core_b)])
                if len(linked):
                    out.append(pd.DataFrame({"kind": "core", "src": linked, "dst": rep}))
                # Border points: non-cores next to a core of the other block.
                for ids_x, core_x, ids_y, core_y, m in (
                        (ids_a, core_a, ids_b, core_b, near),
                        (ids_b, core_b, ids_a, core_a, near.T)):
                    sub = m[np.ix_(~core_x, core_y)]
                    bi, cj = np.nonzero(sub)
                    if len(bi):
                        out.append(pd.DataFrame({"kind": "border",
                                                 "src": ids_x[~core_x][bi],
                                                 "dst": ids_y[core_y][cj]}))
                    if same:
                        break
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


#: A node with more than this share of all links is a hub; so there are at most as many hubs as its inverse.
HUB_SHARE = 1 / 1000


def _with_smallest(links: DataFrame, count: int) -> DataFrame:
    """``(src, dst, m)``: every link with the smallest ``dst`` of its ``src``.

    A hub's links would all meet in one task of a join, so the few hubs are
    broadcast and only the other nodes' links are shuffled.
    """
    smallest = links.groupBy("src").agg(F.min("dst").alias("m"), F.count(F.lit(1)).alias("n"))
    is_hub = F.col("n") > count * HUB_SHARE
    hubs = smallest.filter(is_hub).select("src", F.col("m").alias("hub_m"))
    marked = links.join(F.broadcast(hubs), "src", "left")
    others = (marked.filter("hub_m is null").join(smallest.filter(~is_hub), "src").select("src", "dst", "m"))
    return others.unionByName(marked.filter("hub_m is not null").select("src", "dst", F.col("hub_m").alias("m")))


def _large_star(edges: DataFrame, count: int) -> DataFrame:
    """Links every neighbour larger than a node to the smallest id around that node."""
    return (_with_smallest(_both_ways(edges), 2 * count).filter(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "m").alias("dst")))


def _small_star(edges: DataFrame, count: int) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    smaller = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    starred = _with_smallest(smaller.filter("src != dst"), count)
    return (starred.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
            .unionByName(starred.filter("dst = m").select("src", F.col("m").alias("dst"))))


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Distinct links without loops, and their count with two checksums that tell two sets of links apart."""
    kept = cut_lineage(edges.filter(F.col("src") != F.col("dst")).distinct())
    return kept, tuple(kept.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")),
                                F.bit_xor(F.xxhash64(F.lit(1), "dst", "src"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, component)`` where component is the smallest id in the node's component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    every component into a star around its smallest id in O(log^2 n) rounds;
    each round's edges are checkpointed so lineage stays short.
    """
    current, state = _written(edges.select("src", "dst"))
    for _ in range(max_rounds):
        large, middle = _written(_large_star(current, state[0]))
        current, after = _written(_small_star(large, middle[0]))
        if after == state:
            break
        state = after
    else:
        raise RuntimeError("connected components did not converge")
    centre = (_both_ways(current).groupBy("src").agg(F.min("dst").alias("m"))
              .select(F.col("src").alias("id"), F.least("src", "m").alias("component")))
    return (nodes.select("id").distinct().join(centre, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def dbscan(points: DataFrame, columns: Sequence[str], eps: float, min_samples: int,
           key: str = "user_id", grid_dims: int = 3,
           block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``(user_id, group_dbscan, is_core)`` for every point; noise is -1."""
    width = len(columns)
    g = min(grid_dims, width)
    base = cut_lineage(points.select(key, *columns))
    blocks = cut_lineage(_cell_blocks(base, columns, eps, g, key, block_rows))
    counts = (_adjacent_pairs(blocks, g).mapInPandas(_count_kernel(width, eps), _COUNTS)
              .groupBy("id").agg(F.sum("n").alias("n")))
    flagged = base.join(counts.withColumnRenamed("id", key), key, "left") \
                  .withColumn("core", F.coalesce(F.col("n"), F.lit(0)) >= F.lit(min_samples))
    flagged = cut_lineage(flagged.select(key, "core", *columns))
    if flagged.filter("core").limit(1).count() == 0:
        # No core point: every point is noise, and there is nothing to link.
        return flagged.select(key, F.lit(-1).alias("group_dbscan"), F.col("core").alias("is_core"))
    blocks2 = cut_lineage(_cell_blocks(flagged, columns, eps, g, key, block_rows, extras=["core"]))
    links = cut_lineage(_adjacent_pairs(blocks2, g).mapInPandas(_link_kernel(width, eps),
                                                                _LINKS))
    cores = flagged.filter("core").select(F.col(key).alias("id"))
    comps = connected_components(cores, links.filter(F.col("kind") == "core"))
    numbered = with_positions(comps.select("component").distinct(), ["component"], "cluster")
    core_labels = comps.join(numbered, "component").select("id", "cluster")
    border = (links.filter(F.col("kind") == "border")
              .join(core_labels.withColumnRenamed("id", "dst"), "dst")
              .groupBy("src").agg(F.min("cluster").alias("bcluster")))
    out = (flagged.select(key, "core")
           .join(core_labels.withColumnRenamed("id", key), key, "left")
           .join(border.withColumnRenamed("src", key), key, "left"))
    label = F.coalesce(F.col("cluster"), F.col("bcluster"), F.lit(-1)).cast("int")
    return out.select(key, label.alias("group_dbscan"), F.col("core").alias("is_core"))
