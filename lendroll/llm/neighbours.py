"""Approximate nearest neighbours by inner product: stable projections in a kd-tree.

Vectors get one more coordinate that makes all of them equally long, so the
largest inner product is the smallest distance.  Random normal directions
map them to a few dimensions, where a squared distance divided by the true
one follows a chi-square distribution.  A kd-tree cuts that space into
leaves; a query visits its own leaf first, then the others in reach, and
stops where the chi-square test says that a closer vector would, with the
stated confidence, have been projected nearer than the leaves still left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendroll.llm.common import map_batches, read_table, written
from lendroll.session import ship_package

NEIGHBOURS = 20
DIRECTIONS = 8
CONFIDENCE = 0.97
LEAF = 4096
SAMPLE = 16384
QUERY_MODULUS = 20


def chi_square_quantile(degrees: int, confidence: float) -> float:
    """Wilson and Hilferty's approximation."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(confidence) * spread**0.5) ** 3


@dataclass
class ProjectedTree:
    """Directions of the projection, the longest norm, and the splits of a complete kd-tree."""

    directions: np.ndarray
    longest: float
    depth: int
    dims: np.ndarray
    cuts: np.ndarray

    @classmethod
    def build(cls, sample: np.ndarray, longest: float, depth: int, seed: int = 5) -> ProjectedTree:
        directions = np.random.default_rng(seed).normal(size=(sample.shape[1] + 1, DIRECTIONS))
        tree = cls(directions, longest, depth, np.zeros(2**depth, int), np.zeros(2**depth))
        groups = {1: tree.project(sample)}
        for node in range(1, 2**depth):
            points = groups.pop(node)
            tree.dims[node] = dim = int(np.argmax(points.std(axis=0))) if len(points) else 0
            tree.cuts[node] = cut = float(np.median(points[:, dim])) if len(points) else 0.0
            groups[2 * node], groups[2 * node + 1] = points[points[:, dim] < cut], points[points[:, dim] >= cut]
        return tree

    def project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        last = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)))
        return vectors @ self.directions[:-1] + last[:, None] * self.directions[-1]

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.dims[node]] >= self.cuts[node])
        return node - 2**self.depth

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Squared projected distance from each point to each leaf's box."""
        low = np.full((2 ** (self.depth + 1), DIRECTIONS), -np.inf)
        high = -low
        for node in range(1, 2**self.depth):
            for child in (2 * node, 2 * node + 1):
                low[child], high[child] = low[node], high[node]
            high[2 * node, self.dims[node]] = low[2 * node + 1, self.dims[node]] = self.cuts[node]
        out = np.zeros((len(points), 2**self.depth))
        for d in range(DIRECTIONS):
            below, above = low[2**self.depth :, d], high[2**self.depth :, d]
            out += np.maximum(0, np.maximum(below - points[:, d : d + 1], points[:, d : d + 1] - above)) ** 2
        return out


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vector: str) -> Column:
    """True for a vector with at least one non-zero and no NULL or non-finite component."""
    good = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(visits: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """``(query_id, vec_id, score)``: of each block, every visiting query's best ``k`` and ties, above its bound."""

    def run(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        for row in range(len(batch)):
            queries, bounds, asked, ids, vectors = (batch.column(i)[row].values for i in range(5))
            asked, vectors, ids = matrix(asked), matrix(vectors), ids.to_numpy()
            scores = asked @ vectors.T
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asked), -np.inf)
            q, v = np.nonzero(scores >= np.maximum(floor, bounds.to_numpy())[:, None] - 1e-9)
            # The same order of additions for every pair, so equal vectors tie exactly.
            yield {"query_id": queries.to_numpy()[q], "vec_id": ids[v], "score": (asked[q] * vectors[v]).sum(axis=1)}

    packed = visits.groupBy("leaf", "query_block").agg(F.collect_list(F.struct("query_id", "bound", "vector")).alias("q"))
    pairs = packed.join(blocks, "leaf").select("q.query_id", "q.bound", F.col("q.vector").alias("asked"), "ids", "vectors")
    return map_batches(pairs, run, "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products found for each query row, its own row apart.

    Every usable row is indexed; NULL vectors, zero vectors, those with NULL
    or non-finite components and those not of the most common length take no
    part.  Ties go to the smaller key; with fewer than ``k`` candidates all
    are returned; without queries or candidates the result is empty.  Keys
    are unique; other columns are ignored.

    Of equal vectors only the ``k + 1`` smallest keys can ever be returned, so
    only those are kept.  Leaves and queries meet in blocks of bounded size.
    """
    session = vectors.sparkSession
    ship_package(session)
    rows = vectors.where(usable(vector)).select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    if common is None:
        return session.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == common.length)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    held = rows.select("vec_id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    share = F.pmod(F.xxhash64("vec_id", F.lit("tree")), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / common.n))
    sample = np.array([r.vector for r in held.where(share).select("vector").collect()]).reshape(-1, common.length)
    depth = max(0, int(np.ceil(np.log2(max(1, min(common.n / LEAF, len(sample) / 32))))))
    tree = session.sparkContext.broadcast(ProjectedTree.build(sample, common.longest, depth))
    reach = chi_square_quantile(DIRECTIONS, CONFIDENCE)

    @F.arrow_udf("int")
    def leaf_of(points: pa.Array) -> pa.Array:
        return pa.array(tree.value.leaf(tree.value.project(matrix(points))), pa.int32())

    @F.arrow_udf("int")
    def home_of(points: pa.Array) -> pa.Array:
        return pa.array(tree.value.leaf(tree.value.project(matrix(points), query=True)), pa.int32())

    @F.arrow_udf("array<int>")
    def other_leaves(points: pa.Array, homes: pa.Array, bounds: pa.Array) -> pa.Array:
        asked = matrix(points)
        near = (asked**2).sum(axis=1) + tree.value.longest**2 - 2 * bounds.to_numpy()
        go = tree.value.gaps(tree.value.project(asked, query=True)) <= reach * np.maximum(near, 0)[:, None]
        go[np.arange(len(go)), homes.to_numpy()] = False
        return pa.array([np.flatnonzero(g) for g in go], pa.list_(pa.int32()))

    in_leaf = held.withColumn("leaf", leaf_of("vector"))
    parts = F.lit(max(1, int(common.n / 2**depth / LEAF)))
    blocks = written(
        in_leaf.groupBy("leaf", F.pmod(F.xxhash64("vec_id"), parts).alias("part"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("v")).select("leaf", F.col("v.vec_id").alias("ids"), F.col("v.vector").alias("vectors")),
        "vector-leaves",
    )
    query_blocks = F.lit(max(1, int(common.n / QUERY_MODULUS / LEAF)))
    queries = rows.where("asks").select(
        F.col("vec_id").alias("query_id"), "vector", F.pmod(F.xxhash64("vec_id"), query_blocks).alias("query_block"), home_of("vector").alias("leaf")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.where("query_id <> vec_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    first = written(ranked(search(queries.withColumn("bound", F.lit(float("-inf"))), blocks, k + 1)), "home-neighbours")
    bounds = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    # A query whose own leaf held fewer than k others has no bound yet and visits every leaf.
    least = F.coalesce("bound", F.lit(-2.0 * common.longest**2))
    further = queries.join(bounds, "query_id", "left").withColumn("bound", least)
    visits = further.withColumn("leaf", F.explode(other_leaves("vector", "leaf", "bound")))
    found = first.drop("rank").union(search(visits, blocks, k + 1))
    return ranked(found).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_MODULUS == 0)
