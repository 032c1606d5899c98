"""Hard-negative mining with a multiway hyperplane tree.

Every node of the tree has a few split points, and a row belongs to the
nearest of them.  Each split point keeps the range of its distances to the
rows of every sibling.  A search for rows whose score lies in a window is a
search for rows in an annulus around the anchor; a sibling whose ranges do
not meet the annulus is left out, and the leaves that remain are compared
exactly.

Rows get one more coordinate that makes all of them equally long, so an inner
product is a distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendroll.llm.common import map_batches, written
from lendroll.session import ship_package

POSITIVES, NEGATIVES = 5, 10
#: Share of the positive's score that a hard negative has, in percent.
LEAST, MOST = 30, 90
STEPS = 256
FANOUT = 8
LEAF = 4096
#: The tree's split points are chosen among about this many rows; ranges and leaves cover all rows.
SAMPLE = 16384
ANCHORS_AT_ONCE = 256
#: Integers up to here are exact as doubles.
EXACT = 2.0**53
WIDE = 1e300


@dataclass
class HyperplaneTree:
    """Split points of a complete tree, and the ranges of their distances to each sibling's rows.

    ``points[v, i]`` is the ``i``-th split point of node ``v``, whose children
    are the nodes ``v * FANOUT + 1`` and following; ``low[v, i, j]`` and
    ``high[v, i, j]`` bound its distance to the rows of child ``j``.
    """

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    square: float
    depth: int

    @classmethod
    def build(cls, sample: np.ndarray, square: float, depth: int, seed: int = 11) -> HyperplaneTree:
        nodes = (FANOUT**depth - 1) // (FANOUT - 1)
        shape = (nodes, FANOUT, FANOUT)
        tree = cls(np.zeros((nodes, FANOUT, sample.shape[1] + 1)), np.full(shape, np.inf), np.full(shape, -np.inf), square, depth)
        draw, rows = np.random.default_rng(seed), {0: tree.lift(sample)}
        for node in range(nodes):
            own = rows.pop(node)
            if len(own):
                tree.points[node] = spread_points(own[draw.permutation(len(own))[: 4 * FANOUT]])
            child = distances(own, tree.points[node]).argmin(axis=1)
            rows |= {node * FANOUT + 1 + j: own[child == j] for j in range(FANOUT)}
        return tree

    def lift(self, vectors: np.ndarray, anchor: bool = False) -> np.ndarray:
        """The vectors with the coordinate that makes rows equally long; an anchor's is zero."""
        rest = np.zeros(len(vectors)) if anchor else np.sqrt(np.maximum(0, self.square - (vectors**2).sum(axis=1)))
        return np.column_stack([vectors, rest])

    def descend(self, lifted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per level: the node of each row, its distances to the split points, and its child."""
        node = np.zeros(len(lifted), int)
        for _ in range(self.depth):
            gaps = np.empty((len(lifted), FANOUT))
            for v in np.unique(node):
                gaps[node == v] = distances(lifted[node == v], self.points[v])
            child = gaps.argmin(axis=1)
            yield node, gaps, child
            node = node * FANOUT + 1 + child

    def leaf(self, vectors: np.ndarray, anchor: bool = False) -> np.ndarray:
        leaf = np.zeros(len(vectors), np.int32)
        for _, _, child in self.descend(self.lift(vectors, anchor)):
            leaf = leaf * FANOUT + child
        return leaf.astype(np.int32)

    def reached(self, anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Which leaves may hold a row whose score with the anchor lies between ``lows`` and ``highs``."""
        lifted, length = self.lift(anchors, anchor=True), (anchors**2).sum(axis=1) + self.square
        near, far = (np.sqrt(np.maximum(0, length - 2 * np.clip(s, -WIDE, WIDE))) for s in (highs, lows))
        slack = 1e-6 * (1 + np.sqrt(length))[:, None]
        alive = {0: np.arange(len(anchors))}
        for _ in range(self.depth):
            below = {}
            for v, rows in alive.items():
                gaps = distances(lifted[rows], self.points[v])[:, :, None]
                nearest = np.maximum(gaps - self.high[v], self.low[v] - gaps).max(axis=1)
                farthest = (gaps + self.high[v]).min(axis=1)
                go = (nearest <= far[rows, None] + slack[rows]) & (farthest >= near[rows, None] - slack[rows])
                below |= {v * FANOUT + 1 + j: rows[go[:, j]] for j in range(FANOUT)}
            alive = below
        found, first = np.zeros((len(anchors), FANOUT**self.depth), bool), (FANOUT**self.depth - 1) // (FANOUT - 1)
        for v, rows in alive.items():
            found[rows, v - first] = True
        return found


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T))


def spread_points(rows: np.ndarray) -> np.ndarray:
    """``FANOUT`` of the rows, each as far as possible from those chosen before."""
    chosen = [0]
    for _ in range(FANOUT - 1):
        chosen.append(int(distances(rows, rows[chosen]).min(axis=1).argmax()))
    return rows[chosen]


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def measured(tree: HyperplaneTree, rows: DataFrame) -> HyperplaneTree:
    """The tree with its ranges taken from all ``rows``; only one range per pair of siblings reaches the driver."""
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def ranges(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        vectors = matrix(batch.column(0))
        for node, gaps, child in shared.value.descend(shared.value.lift(vectors)):
            cell = node * FANOUT + child
            order = np.argsort(cell, kind="stable")
            cells, starts = np.unique(cell[order], return_index=True)
            low, high = (f.reduceat(gaps[order], starts, axis=0) for f in (np.minimum, np.maximum))
            yield {"cell": np.repeat(cells, FANOUT), "point": np.tile(np.arange(FANOUT), len(cells)), "low": low.ravel(), "high": high.ravel()}

    found = map_batches(rows.select("vector"), ranges, "cell long, point long, low double, high double")
    found = found.groupBy("cell", "point").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow().to_pydict()
    cell, point = np.array(found["cell"], int), np.array(found["point"], int)
    tree.low[cell // FANOUT, point, cell % FANOUT] = found["low"]
    tree.high[cell // FANOUT, point, cell % FANOUT] = found["high"]
    return tree


def compare(visits: DataFrame, blocks: DataFrame, same: bool, k: int) -> DataFrame:
    """``(anchor_id, slot, other_id, score)``: of each block the best ``k`` and ties in every visiting anchor's windows."""

    def run(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        for row in range(len(batch)):
            anchors, labels, asked, windows, ids, others, vectors = (batch.column(i)[row].values for i in range(7))
            spans = np.diff(windows.offsets.to_numpy())
            of = np.repeat(np.arange(len(anchors)), spans)
            slot, low, high = (windows.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
            scores = (matrix(asked) @ matrix(vectors).T)[of]
            ids, alike = ids.to_numpy(), labels.to_numpy()[of][:, None] == others.to_numpy()
            fits = (alike == same) & (scores >= low[:, None]) & (scores <= high[:, None]) & (anchors.to_numpy()[of][:, None] != ids)
            scores[~fits] = -np.inf
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(of), -np.inf)
            a, b = np.nonzero(fits & (scores >= floor[:, None]))
            yield {"anchor_id": anchors.to_numpy()[of][a], "slot": slot[a], "other_id": ids[b], "score": scores[a, b].astype(np.int64)}

    bundles = visits.groupBy("leaf", "part", "bundle").agg(F.collect_list(F.struct("anchor_id", "label", "vector", "windows")).alias("a"))
    pairs = bundles.join(blocks, ["leaf", "part"]).select("a.anchor_id", "a.label", "a.vector", "a.windows", "ids", "labels", "vectors")
    return map_batches(pairs, run, "anchor_id long, slot long, other_id long, score long")


def best_in_windows(asks: DataFrame, blocks: DataFrame, parts: DataFrame, tree: HyperplaneTree, same: bool, k: int) -> DataFrame:
    """The ``k`` highest scores in each window of ``asks``: ``(anchor_id, slot, rank, other_id, score)``, ties to the smaller key.

    ``asks`` has ``(anchor_id, label, vector, windows)``, a window being
    ``(slot, low, high)``.  An anchor looks in its own leaf first; what it
    finds there raises the lower ends of its windows for the other leaves.
    """
    shared = asks.sparkSession.sparkContext.broadcast(tree)

    @F.arrow_udf("int")
    def home(vectors: pa.Array) -> pa.Array:
        return pa.array(shared.value.leaf(matrix(vectors), anchor=True))

    @F.arrow_udf("array<int>")
    def others(vectors: pa.Array, own: pa.Array, windows: pa.Array) -> pa.Array:
        of = np.repeat(np.arange(len(vectors)), np.diff(windows.offsets.to_numpy()))
        low, high = (windows.flatten().field(i).to_numpy(zero_copy_only=False) for i in (1, 2))
        go = np.zeros((len(vectors), FANOUT**shared.value.depth), bool)
        for at in range(0, len(of), 4096):
            part = slice(at, at + 4096)
            np.logical_or.at(go, of[part], shared.value.reached(matrix(vectors)[of[part]], low[part], high[part]))
        go[np.arange(len(go)), own.to_numpy()] = False
        return pa.array([np.flatnonzero(g) for g in go], pa.list_(pa.int32()))

    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    asks = asks.withColumn("home", home("vector"))
    # At most one row per leaf.
    to_parts = lambda visits: visits.join(F.broadcast(parts), "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    first = written(ranked(compare(to_parts(asks.withColumn("leaf", F.col("home"))), blocks, same, k)), "home-leaf")
    least = first.where(F.col("rank") == k).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", F.col("score").cast("double")))).alias("least"))
    raised = F.transform("windows", lambda w: F.struct(w.slot.alias("slot"), F.coalesce(F.try_element_at("least", w.slot), w.low).alias("low"), w.high.alias("high")))
    further = asks.join(least, "anchor_id", "left").withColumn("windows", raised)
    visits = further.withColumn("leaf", F.explode(others("vector", "home", "windows")))
    return ranked(first.drop("rank").union(compare(to_parts(visits), blocks, same, k)))


def whole_steps(vector: str, steps: int) -> Column:
    """Components in whole ``steps``, rounded down; NULL if any is missing or not finite."""
    good = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST,
    steps: int = STEPS, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Components are rounded down to whole ``steps`` of 1, and a score is the
    integer inner product with the anchor.  An anchor's positives are its
    ``positives`` best other rows of the same label.  A positive's negatives
    are the first ``negatives`` rows of other labels that score between
    ``least`` and ``most`` percent of the positive.  All results are exact;
    ties go to the smaller key, and what there are fewer of is returned whole.

    Rows take no part if key, label or vector is NULL, if a component is NULL
    or not finite, or if the vector is not of the most common length.  Rows
    that repeat a key count once, by the smallest label and vector.  Without
    anchors or pairs the result is empty; other columns are ignored.  Scores
    beyond 2**53 would not be exact, and vectors that long raise an error.
    """
    session = vectors.sparkSession
    ship_package(session)
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole_steps(vector, steps).alias("vector"), is_anchor.alias("asks")).alias("row")
    ).where("id IS NOT NULL AND row.label IS NOT NULL AND row.vector IS NOT NULL")
    rows = written(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "labelled-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    common = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("square")).orderBy(F.desc("n"), "size").first()
    if common is None or not common.size:
        return session.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if common.square >= EXACT:
        raise ValueError("the vectors are too long for exact scores; use fewer steps")
    rows = rows.where(F.size("vector") == common.size)
    # Of equal rows only the smallest keys can be among the best, the anchor itself apart.
    copies = Window.partitionBy("label", "vector").orderBy("id")
    held = rows.select("id", "label", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives, negatives) + 1).drop("copy")
    drawn = F.pmod(F.xxhash64("id", F.lit("split points")), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / common.n))
    sample = matrix(held.where(drawn).select("vector").toArrow().column(0).combine_chunks()) if common.n else np.zeros((0, common.size))
    depth = int(np.ceil(np.log(max(1, min(common.n / LEAF, len(sample) / 32))) / np.log(FANOUT)))
    tree = measured(HyperplaneTree.build(sample.reshape(-1, common.size), common.square, depth), held)
    shared = session.sparkContext.broadcast(tree)

    @F.arrow_udf("int")
    def leaf(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.leaf(matrix(column)))

    placed = written(held.withColumn("leaf", leaf("vector")), "vectors-by-leaf")
    parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF).cast("int").alias("parts"))
    blocks = written(
        placed.join(F.broadcast(parts), "leaf").groupBy("leaf", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"))
        .agg(F.collect_list(F.struct("id", "label", "vector")).alias("rows"))
        .select("leaf", "part", F.col("rows.id").alias("ids"), F.col("rows.label").alias("labels"), F.col("rows.vector").alias("vectors")),
        "leaf-blocks",
    )
    anchors = rows.where("asks").select(F.col("id").alias("anchor_id"), "label", "vector")
    bundles = max(1, anchors.count() // ANCHORS_AT_ONCE)
    anchors = anchors.withColumn("bundle", F.pmod(F.xxhash64("anchor_id"), F.lit(bundles)).cast("int"))
    window = lambda slot, low, high: F.struct(slot.cast("long").alias("slot"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    everything = F.array(window(F.lit(0), F.lit(-WIDE), F.lit(WIDE)))
    near = written(best_in_windows(anchors.withColumn("windows", everything), blocks, parts, tree, True, positives), "positives")
    bounds = near.groupBy("anchor_id").agg(
        F.collect_list(window(F.col("rank"), F.ceil(F.col("score") * F.lit(least) / 100), F.floor(F.col("score") * F.lit(most) / 100))).alias("windows")
    )
    far = best_in_windows(anchors.join(bounds, "anchor_id"), blocks, parts, tree, False, negatives)
    chosen = near.select("anchor_id", F.col("rank").cast("long").alias("slot"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
