"""Reproducible exact-size sampling and stratified splitting.

Every row gets a pseudo-random 64-bit draw from a hash of ``(seed,
purpose, key)``.  The draw depends only on the row's key, never on
partitioning or file order, so the same seed always selects the same rows,
and every row is equally likely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_BUCKETS = 1024
#: A sample is cut by the leading bits of its draws.
RANGE_BITS = 12


def draw(key: str | Column, seed: int, purpose: str) -> Column:
    """A 64-bit hash of ``(seed, purpose, key)`` -- the row's random draw."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), k)


def uniform(key: str | Column, seed: int, purpose: str) -> Column:
    """A draw in (0, 1) from the hash: the top 52 bits plus a half, scaled."""
    h = draw(key, seed, purpose)
    top = F.shiftrightunsigned(h, 12).cast("double")
    return (top + F.lit(0.5)) / F.lit(float(2**52))


def sample_n(df: DataFrame, n: int, seed: int = 42, key: str = "SK_ID_CURR", purpose: str = "sample") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, none repeated, reproducible from ``seed``.

    Rows with the ``n`` smallest draws win (ties by key).  Rows are counted
    by ranges of the draw; ranges that fit are kept whole, and only the one in
    which the ``n``-th row falls is sorted.
    """
    h = "_draw"
    drawn = df.withColumn(h, draw(key, seed, purpose))
    place = F.shiftright(h, 64 - RANGE_BITS)
    left, last = int(n), None
    for r in drawn.groupBy(place.alias("r")).count().orderBy("r").collect():
        if r["count"] > left:
            last = r["r"]
            break
        left -= r["count"]
    if last is None:
        return df
    edge = drawn.where(place == last).orderBy(F.col(h), F.col(key)).limit(left)
    return drawn.where(place < last).unionByName(edge).drop(h)


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    test_size: float = 0.2,
    seed: int = 42,
    stratify: bool = True,
    rounding: str = "half_up",
) -> DataFrame:
    """Append boolean ``is_test``: exactly ``round(test_size x class rows)`` test rows per class.

    Within each class, rows are ranked by their draw; the lowest ranks are
    test rows.  Ranks are computed per (class, draw bucket) with a window
    and offset by the sizes of the earlier buckets (a table of at most
    ``classes x 1024`` rows), so no task holds a whole class.
    ``rounding='ceil'`` takes ``ceil`` instead of rounding half up.
    """
    stratum = F.col(label) if stratify else F.lit(0)
    h = draw(key, seed, "split")
    # Bucket = the top 10 bits of the draw, shifted to 0..1023 in draw order.
    tagged = df.withColumn("_stratum", stratum).withColumn("_h", h).withColumn(
        "_hb", (F.shiftright(F.col("_h"), 54) + F.lit(SPLIT_BUCKETS // 2)).cast("int")
    )
    per = tagged.groupBy("_stratum", "_hb").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy("_stratum").orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    w_tot = Window.partitionBy("_stratum")
    frac = F.lit(float(test_size))
    want = (
        F.ceil(F.col("_tot") * frac) if rounding == "ceil" else F.floor(F.col("_tot") * frac + F.lit(0.5))
    )
    offs = (
        per.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0)))
        .withColumn("_tot", F.sum("_n").over(w_tot))
        .withColumn("_want", want)
        .select("_stratum", "_hb", "_off", "_want")
    )
    w = Window.partitionBy("_stratum", "_hb").orderBy("_h", key)
    ranked = tagged.withColumn("_rn", F.row_number().over(w)).join(F.broadcast(offs), ["_stratum", "_hb"])
    return ranked.withColumn("is_test", (F.col("_off") + F.col("_rn")) <= F.col("_want")).drop(
        "_stratum", "_h", "_hb", "_rn", "_off", "_want"
    )
