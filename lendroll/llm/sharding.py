"""Sharding by vector bin packing: bytes, tokens and rows balanced together.

Equal texts form a group, and a group stays in one shard unless it exceeds
what a shard can hold.  Small groups are bundled by a hash into a fixed number
of bundles; a group larger than a bundle is placed on its own, and only its
rows are numbered in several parts.  Only the totals of bundles and parts reach
the driver, which places each in the shard where the dot product of its vector
with the capacity still left is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendroll.llm.common import read_table, text_bytes, written

SHARDS = 16
BUNDLES = 8192


def place_bundles(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each row of ``sizes`` (one column per dimension), largest first.

    Every dimension is scaled to a total of one, so each shard starts with a
    capacity of ``1 / shards`` in each.  A bundle goes where its dot product
    with the residual capacity is highest, ties to the lower shard.
    """
    if not len(sizes):
        return np.zeros(0, np.int64)
    scaled = sizes / np.maximum(sizes.sum(axis=0), 1)
    left = np.full((shards, sizes.shape[1]), 1.0 / shards)
    chosen = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-scaled.max(axis=1), kind="stable"):
        chosen[i] = k = int(np.argmax(left @ scaled[i]))
        left[k] -= scaled[i]
    return chosen


def shard_documents(docs: DataFrame, shards: int = SHARDS, bundles: int = BUNDLES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size`` (UTF-8 bytes + 1), ``tokens``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    Rows with equal texts share a shard; only a text that alone exceeds a
    shard's part of the bytes, tokens or rows is split.
    ``slot`` numbers the rows of a shard from 0 without gaps.  NULL text is
    empty and has size 1; repeated rows each get their own slot; an empty
    table gives no rows.  Other columns are ignored.

    ``bundles`` bounds what the driver sees: at most that many hash bundles
    and three times as many parts of large groups.
    """
    raw = text_bytes(text)
    rows = written(docs.select(
        key,
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^ \t\n\x0B\f\r]+")).cast("long").alias("tokens"),
        F.crc32(raw).alias("text_crc32"),
        F.xxhash64(raw).alias("_group"),
    ), "text-sizes")
    dimensions = ("size", "tokens", "_rows")
    groups = rows.groupBy("_group").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("_rows"))
    totals = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in dimensions]).first()
    share = F.greatest(*[F.col(c) / F.lit(float(max(1, totals[c]))) for c in dimensions])
    large = groups.select("_group", F.ceil(share * bundles).cast("long").alias("_parts"), (share * shards <= 1).alias("_whole")).where("_parts > 1")
    # At most ``bundles`` groups per dimension hold more than a bundle's share, so this side is bounded.
    spread = rows.join(F.broadcast(large), "_group", "left").withColumn(
        "_bundle",
        F.when(F.col("_parts").isNull(), F.pmod("_group", F.lit(bundles)))
        .otherwise(F.xxhash64("_group", F.pmod(F.xxhash64(key), "_parts"))),
    ).withColumn("_unit", F.when(F.col("_whole"), F.col("_group")).otherwise(F.col("_bundle")))
    per_bundle = (
        spread.groupBy("_bundle", "_unit")
        .agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("_rows"))
        .orderBy("_bundle").toPandas()
    )
    units = per_bundle.groupby("_unit")[list(dimensions)].sum()
    per_bundle["shard"] = per_bundle["_unit"].map(dict(zip(units.index, place_bundles(units.to_numpy(float), shards), strict=True)))
    per_bundle["_base"] = per_bundle.groupby("shard")["_rows"].cumsum() - per_bundle["_rows"]
    placed = docs.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in per_bundle[["_bundle", "shard", "_base"]].itertuples(index=False)],
        "_bundle long, shard int, _base long",
    )
    order = Window.partitionBy("_bundle").orderBy(key, "text_crc32", "size")
    return (
        spread.withColumn("_n", F.row_number().over(order))
        .join(F.broadcast(placed), "_bundle")
        .select(key, "size", "tokens", "text_crc32", "shard", (F.col("_base") + F.col("_n") - 1).alias("slot"))
    )


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal size."""
    return shard_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens",
    )
