"""Hard negatives against sorting all rows for every anchor."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendroll.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, row string, score double"


def by_sorting(rows, is_anchor, positives=5, negatives=10):
    kept = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, label in rows]
    ids, labels, vectors = np.array([r[0] for r in kept]), np.array([r[1] for r in kept]), np.array([r[2] for r in kept])
    out = []
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        scores = vectors @ vectors[a]
        order = [j for j in np.lexsort((ids, -scores)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:positives]:
            fits = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            out += [(ids[a], ids[p], r, ids[j], scores[p], scores[j]) for r, j in enumerate(fits[:negatives], 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in clusters, with one vector in a third of the rows, a zero vector and a label of one row."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    vectors = [(centres[i % 12] + 0.3 * rng.normal(size=6)).tolist() for i in range(500)]
    vectors += [vectors[0]] * 250 + [[0.0] * 6]
    return [(i, v, int(rng.integers(3))) for i, v in enumerate(vectors)] + [(5000, vectors[3], 9)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 1.0) for i, v, label in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("leaf", [8, 4096])
def test_equals_sorting(spark, rows, leaf, monkeypatch):
    monkeypatch.setattr(mining, "LEAF", leaf)
    got = mining.hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == by_sorting(rows, lambda i: i % 10 == 0)


def test_rows_that_take_no_part(spark, rows):
    odd = [(None, rows[0][1], 1), (9001, None, 1), (9002, rows[0][1], None), (9003, [float("nan")] * 6, 1), (9004, [float("inf")] * 6, 1)]
    odd += [(9005, [None] * 6, 1), (9006, [1.0], 1), (9007, [], 1), *rows[:40]]
    got = mining.hard_negatives(frame(spark, rows + odd), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == by_sorting(rows, lambda i: i % 50 == 0)


def test_nothing_to_find(spark, rows):
    assert mining.hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    assert mining.hard_negatives(frame(spark, rows), F.lit(False)).count() == 0
    assert mining.hard_negatives(frame(spark, rows[:1]), F.lit(True)).count() == 0


def test_ranges_rule_leaves_out():
    """In clustered rows most leaves are left out, and none that holds a row in the window."""
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * (np.repeat(rng.normal(size=(64, 8)), 50, axis=0) + 0.05 * rng.normal(size=(3200, 8))))
    tree = mining.HyperplaneTree.build(vectors, (vectors**2).sum(axis=1).max(), 2)
    for node, gaps, child in tree.descend(tree.lift(vectors)):
        for v, j in set(zip(node.tolist(), child.tolist(), strict=True)):
            own = gaps[(node == v) & (child == j)]
            tree.low[v, :, j], tree.high[v, :, j] = own.min(axis=0), own.max(axis=0)
    anchors, leaves = vectors[::40], tree.leaf(vectors)
    scores = anchors @ vectors.T
    low, high = np.sort(scores, axis=1)[:, -30], np.sort(scores, axis=1)[:, -10]
    found = tree.reached(anchors, low, high)
    a, b = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    assert found[a, leaves[b]].all() and found.mean() < 0.3
