"""Hard negatives against all scores.  All vectors here are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from faresight.llm.hard_negatives import HyperplaneTree, MiningSettings, hard_negatives

SMALL = MiningSettings(fitted=80, block_rows=20, block_anchors=7, splits=4)


def from_all_scores(rows, every, settings=SMALL):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    whole = np.floor(np.array([r[1] for r in rows]) * settings.scale).astype(int)
    found = set()
    for i in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:settings.positives]:
            fits = [j for j in order if labels[j] != labels[i]
                    and settings.lowest * scores[p] <= 100 * scores[j] <= settings.highest * scores[p]]
            found |= {(ids[i], ids[p], rank, ids[j], scores[p], scores[j])
                      for rank, j in enumerate(fits[:settings.negatives], 1)}
    return found


def _rows(n, seed=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    vectors = centres[rng.integers(6, size=n)] + 0.4 * rng.normal(size=(n, 8))
    vectors[n // 2:n // 2 + n // 3] = vectors[0]  # a third are copies, so scores tie
    return [(i, [float(np.float32(x)) for x in v], int(rng.integers(4))) for i, v in enumerate(vectors)]


def test_equals_all_scores(spark):
    rows = _rows(500)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 9 == 0, settings=SMALL).collect()]
    assert len(got) == len(set(got)) and set(got) == from_all_scores(rows, 9)


def test_tree_leaves_out_far_leaves_only():
    rows = np.array([r[1] for r in _rows(400, 8)]) * 100
    tree = HyperplaneTree(rows[:150], (rows ** 2).sum(axis=1).max(), 4, 5)
    leaf = tree.place(rows, measure=True)
    anchors, scores = rows[:40], rows[:40] @ rows.T
    low, high = np.quantile(scores, 0.9, axis=1)[:, None], np.quantile(scores, 0.97, axis=1)[:, None]
    reached = {(a, number) for number, who in tree.reached(anchors, low, high) for a in who}
    needed = {(a, leaf[b]) for a, b in zip(*np.nonzero((scores >= low) & (scores <= high)))}
    assert needed <= reached and len(reached) < 0.8 * 40 * tree.leaves


def test_odd_rows(spark):
    rows = _rows(60)
    nan, endless = float("nan"), float("inf")
    odd = [(100, None, 1), (101, [nan] * 8, 1), (102, [None] + [1.0] * 7, 1), (103, [endless] * 8, 2),
           (104, [1.0] * 8, None), (None, [1.0] * 8, 1), rows[3], rows[3]]
    schema = "vec_id long, embedding array<float>, label int"
    anchor = F.col("vec_id") % 5 == 0
    table = spark.createDataFrame(rows + odd, schema).withColumn("leaf", F.lit("a column of the same name"))
    assert {tuple(r) for r in hard_negatives(table, anchor, settings=SMALL).collect()} == from_all_scores(rows, 5)
    assert hard_negatives(table.limit(0), anchor).count() == 0
    assert hard_negatives(spark.createDataFrame([(5, [1.0], 1)], schema), anchor).count() == 0
    with pytest.raises(ValueError):
        hard_negatives(spark.createDataFrame([(5, [1e9], 1)], schema), anchor)
