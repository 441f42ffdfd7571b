"""Hard negatives for contrastive training: near vectors of another label.

A row's score is the inner product of whole-numbered vectors.  For each anchor
the best rows of its own label are its positives; its hard negatives are the best
rows of other labels whose scores lie in a window below each positive's score.

Rows are indexed by a multiway hyperplane tree.  Each node has several split
points, and a row goes down to the nearest.  For each split point the node holds
how near and how far the rows of each child are.  With one coordinate more, all
rows get the same length, so a window of scores is a ring of distances around the
anchor.  A child whose distances to some split point can't meet that ring is left
out.  Rows of the remaining leaves are scored exactly.

The tree is fitted on a bounded sample of rows and then holds all of them, and
the distances it stores are those of all rows.  Large leaves are split by a hash of
the key, so a vector with very many copies fills many blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faresight.llm.storage import saved
from faresight.operators.pairwise import spread_pairs

#: Products are summed as doubles, which are exact below this.
EXACT = float(1 << 53)


@dataclass(frozen=True)
class MiningSettings:
    """``scale``: what components are multiplied with before they are rounded down.

    A negative's score lies between ``lowest`` and ``highest`` percent of its
    positive's.  The tree is fitted on ``fitted`` rows; a block holds at most
    about ``block_rows`` rows or ``block_anchors`` anchors.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    lowest: int = 50
    highest: int = 95
    splits: int = 8
    fitted: int = 8192
    block_rows: int = 2048
    block_anchors: int = 1024


class HyperplaneTree:
    """The split points, children and distance ranges of every node; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, longest: float, splits: int, leaf_rows: float):
        self.longest = longest  # the largest squared length of any row
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a leaf is the complement of its number
        self.leaves = 0
        self._grow(self.lifted(sample), splits, max(leaf_rows, 1))
        self.near = np.full((len(self.points), splits, splits), np.inf)
        self.far = np.full_like(self.near, -np.inf)

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Rows with one coordinate more, which gives all the same length."""
        rest = np.sqrt(np.maximum(self.longest - np.einsum("ij,ij->i", rows, rows), 0.0))
        return np.column_stack([rows, rest])

    def _grow(self, rows: np.ndarray, splits: int, leaf_rows: float) -> int:
        points = rows[:1]
        if len(rows) > leaf_rows:
            nearest = ((rows - points[0]) ** 2).sum(axis=1)
            while len(points) < splits and nearest.max() > 0:
                points = np.vstack([points, rows[np.argmax(nearest)]])  # far from all others
                nearest = np.minimum(nearest, ((rows - points[-1]) ** 2).sum(axis=1))
        if len(points) < 2 and self.points:
            self.leaves += 1
            return ~(self.leaves - 1)
        node = len(self.points)
        self.points.append(points)
        self.children.append([])
        own = self._distances(rows, node).argmin(axis=1)
        for j in range(len(points)):
            self.children[node].append(self._grow(rows[own == j], splits, leaf_rows))
        return node

    def _distances(self, rows: np.ndarray, node: int) -> np.ndarray:
        points = self.points[node]
        squares = (rows ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * rows @ points.T
        return np.sqrt(np.maximum(squares, 0.0))

    def place(self, rows: np.ndarray, measure: bool = False) -> np.ndarray:
        """Each row's leaf; with ``measure`` the nodes' ranges come to cover the rows."""
        lifted, leaf = self.lifted(rows), np.zeros(len(rows), dtype=np.int32)
        todo = [(0, np.arange(len(rows)))]
        while todo:
            node, who = todo.pop()
            distances = self._distances(lifted[who], node)
            nearest = distances.argmin(axis=1)
            for j, child in enumerate(self.children[node]):
                mine = nearest == j
                if not mine.any():
                    continue
                if measure:
                    n = distances.shape[1]
                    self.near[node, :n, j] = np.minimum(self.near[node, :n, j], distances[mine].min(axis=0))
                    self.far[node, :n, j] = np.maximum(self.far[node, :n, j], distances[mine].max(axis=0))
                if child < 0:
                    leaf[who[mine]] = ~child
                else:
                    todo.append((child, who[mine]))
        return leaf

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold rows scoring from ``low`` to ``high``, and for which anchors.

        Both have a column per window; a window with ``low`` above ``high`` is empty.
        """
        lengths = (anchors ** 2).sum(axis=1)[:, None] + self.longest
        slack = 1e-6 * np.sqrt(lengths) + 1e-6
        inner = np.sqrt(np.maximum(lengths - 2 * high, 0.0)) - slack
        outer = np.sqrt(np.maximum(lengths - 2 * np.maximum(low, -lengths), 0.0)) + slack
        inner[low > high] = np.inf
        lifted = np.column_stack([anchors, np.zeros(len(anchors))])
        todo = [(0, np.arange(len(anchors)))]
        while todo:
            node, who = todo.pop()
            distances = self._distances(lifted[who], node)[:, None, :]
            within, beyond = inner[who][:, :, None], outer[who][:, :, None]
            least, most = np.maximum(distances - beyond, within - distances), distances + beyond
            n = distances.shape[2]
            for j, child in enumerate(self.children[node]):
                meets = (least <= self.far[node, :n, j]) & (most >= self.near[node, :n, j])
                mine = who[(meets.all(axis=2) & (inner[who] < np.inf)).any(axis=1)]
                if len(mine) and child < 0:
                    yield ~child, mine
                elif len(mine):
                    todo.append((child, mine))


@dataclass(frozen=True)
class Rows:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids, labels, vectors) -> "Rows":
        matrix = np.frombuffer(b"".join(vectors), dtype="<i4").reshape(len(ids), -1).astype(float)
        return cls(np.asarray(ids), np.asarray(labels), matrix)


def best_in_windows(anchors: Rows, low: np.ndarray, high: np.ndarray, rows: Rows, same: bool,
                    most: int) -> pd.DataFrame:
    """Per anchor and window the ``most`` best rows of the same label, or of others, ties by smaller id."""
    scores = anchors.vectors @ rows.vectors.T
    fits = (anchors.labels[:, None] == rows.labels) == same
    if same:
        fits &= anchors.ids[:, None] != rows.ids
    found = []
    for window in range(low.shape[1]):
        a, b = np.nonzero(fits & (scores >= low[:, window, None]) & (scores <= high[:, window, None]))
        order = np.lexsort((rows.ids[b], -scores[a, b], a))
        a, b = a[order], b[order]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        a, b = a[rank < most], b[rank < most]
        found.append(pd.DataFrame({"anchor": a, "window": np.int32(window), "id": rows.ids[b],
                                   "score": scores[a, b].astype(np.int64)}))
    return pd.concat(found, ignore_index=True)


def whole_vectors(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``(id, label, vec)`` of the rows that take part, components scaled and rounded down."""
    x = F.col(vector)
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return (rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & x.isNotNull() & usable)
            .groupBy(F.col(key).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label).alias("label"), whole.alias("vec"))).alias("row"))
            .select("id", "row.label", "row.vec"))


def _fit(rows: DataFrame, settings: MiningSettings, count: int, width: int, longest: float):
    """The tree, and the rows it was fitted on, which tell early how good an anchor's best are."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(settings.fitted).toPandas()
    known = Rows(sample["id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["vec"], width))
    leaf_rows = settings.block_rows * len(known.ids) / max(count, 1)
    return HyperplaneTree(known.vectors, longest, settings.splits, leaf_rows), known


def _matrix(vectors, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        matrix[i, :len(v)] = v
    return matrix


def _measured(placed: DataFrame, tree: HyperplaneTree) -> None:
    """Fills the tree's distance ranges from all rows."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tree.place(Rows.of(batch["id"], batch["label"], batch["vec"]).vectors, measure=True)
        node, point, child = np.nonzero(tree.near < np.inf)
        yield pd.DataFrame({"node": node, "point": point, "child": child,
                            "near": tree.near[node, point, child], "far": tree.far[node, point, child]})

    ranges = (placed.mapInPandas(measure, "node int, point int, child int, near double, far double")
              .groupBy("node", "point", "child").agg(F.min("near").alias("near"), F.max("far").alias("far")))
    found = ranges.toPandas()  # as many rows as the tree has ranges
    at = tuple(found[c].to_numpy() for c in ("node", "point", "child"))
    tree.near[at], tree.far[at] = found["near"], found["far"]


def _search(anchors: DataFrame, blocks: DataFrame, tree: HyperplaneTree, known: Rows, same: bool,
            most: int, settings: MiningSettings) -> DataFrame:
    """``(anchor, window, id, score, rank)``: the ``most`` best rows in each of the anchors' windows.

    ``anchors`` has ``id, label, vec`` and as many numbers in ``low`` and ``high`` for every row.
    """
    def windows(row) -> tuple[Rows, np.ndarray, np.ndarray]:
        return (Rows.of(row.ids, row.labels, row.vecs),
                *(np.array(x, dtype=float).reshape(len(row.ids), -1) for x in (row.low, row.high)))

    def narrow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                own, low, high = windows(row)
                # The best that the sample has bound from below what counts at all.
                sampled = best_in_windows(own, low, high, known, same, most)
                worst = sampled.groupby(["anchor", "window"])["score"].agg(["size", "min"]).reset_index()
                worst = worst[worst["size"] == most]
                low[worst["anchor"], worst["window"]] = worst["min"]
                for leaf, who in tree.reached(own.vectors, low, high):
                    yield pd.DataFrame({"leaf": leaf, "ids": [own.ids[who]], "labels": [own.labels[who]],
                                        "vecs": [[row.vecs[i] for i in who]],
                                        "low": [low[who].ravel()], "high": [high[who].ravel()]})

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                own, low, high = windows(row)
                found = best_in_windows(own, low, high, Rows.of(row.b_ids, row.b_labels, row.b_vecs), same, most)
                yield found.assign(anchor=own.ids[found["anchor"]])

    parts = max(1, -(-anchors.count() // settings.block_anchors))
    packed = (anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
              .agg(F.collect_list(F.struct("id", "label", "vec", "low", "high")).alias("rows"))
              .select("part", F.col("rows.id").alias("ids"), F.col("rows.label").alias("labels"),
                      F.col("rows.vec").alias("vecs"), F.flatten("rows.low").alias("low"),
                      F.flatten("rows.high").alias("high")))
    kind = packed.schema["labels"].dataType.simpleString()
    searches = saved(packed.drop("part").mapInPandas(
        narrow, f"leaf int, ids array<long>, labels {kind}, vecs array<binary>, "
                "low array<double>, high array<double>"), "searches")
    pairs = searches.join(blocks, "leaf").withColumn("search", F.xxhash64("ids"))
    found = spread_pairs(pairs, "leaf", "sub", "search").mapInPandas(
        score, "anchor long, window int, id long, score long")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", settings: MiningSettings = MiningSettings()) -> DataFrame:
    """For every anchor and each of its positives, the hard negatives in order.

    ``anchor`` tells from ``key`` which rows are anchors.  Columns: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.  An anchor's
    positives are its best other rows of the same label.  Equal scores are ordered
    by smaller key.  An anchor without positives, or a positive without rows in its
    window, has no row.

    Rows take part if they have a key, a label and a vector of finite numbers.
    Repeated rows count once; of different rows with one key the smallest by label,
    then vector, counts.  Shorter vectors are filled up with zeros.  Vectors whose
    scores would not be exact raise ``ValueError``.
    """
    spark = rows.sparkSession
    whole = saved(whole_vectors(rows, key, vector, label, settings.scale), "vectors")
    squares = F.aggregate("vec", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    count, width, longest = whole.agg(F.count(F.lit(1)), F.max(F.size("vec")), F.max(squares)).first()
    if not count:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    if longest >= EXACT:
        raise ValueError("vectors are too long for exact scores")
    tree, known = _fit(whole, settings, count, max(width, 1), longest)
    width = known.vectors.shape[1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = _matrix(batch["vec"], width)
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"],
                                "vec": [v.tobytes() for v in matrix.astype("<i4")], "leaf": tree.place(matrix)})

    kind = whole.schema["label"].dataType.simpleString()
    placed = saved(whole.mapInPandas(place, f"id long, label {kind}, vec binary, leaf int"), "placed")
    _measured(placed, tree)
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / settings.block_rows).alias("subs"))
    blocks = saved(placed.join(F.broadcast(sizes), "leaf")  # one row a leaf, which the sample bounds
                   .groupBy("leaf", F.pmod(F.xxhash64(F.lit(1), "id"), F.col("subs")).alias("sub"))
                   .agg(F.collect_list(F.struct("id", "label", "vec")).alias("rows"))
                   .select("leaf", "sub", F.col("rows.id").alias("b_ids"), F.col("rows.label").alias("b_labels"),
                           F.col("rows.vec").alias("b_vecs")), "blocks")
    anchors = placed.withColumnRenamed("id", key).filter(anchor).withColumnRenamed(key, "id").drop("leaf")
    wide = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    positives = saved(_search(anchors.withColumn("low", wide[0]).withColumn("high", wide[1]), blocks, tree, known,
                              True, settings.positives, settings), "positives")
    # Each positive is one window; missing ones are empty.
    low, high = (F.ceil(F.col("score") * settings.lowest / 100), F.floor(F.col("score") * settings.highest / 100))
    by_anchor = positives.groupBy(F.col("anchor").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", low.cast("double").alias("low")))).alias("lows"),
        F.map_from_entries(F.collect_list(F.struct("rank", high.cast("double").alias("high")))).alias("highs"))
    ranks = range(1, settings.positives + 1)
    windows = anchors.join(by_anchor, "id").select(
        "id", "label", "vec",
        F.array(*[F.coalesce(F.try_element_at("lows", F.lit(r)), F.lit(1.0)) for r in ranks]).alias("low"),
        F.array(*[F.coalesce(F.try_element_at("highs", F.lit(r)), F.lit(0.0)) for r in ranks]).alias("high"))
    negatives = _search(windows, blocks, tree, known, False, settings.negatives, settings)
    of = positives.select(F.col("anchor"), (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                          F.col("score").alias("positive_score"))
    return negatives.join(of, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
