"""Exact and approximate per-column quantiles, in long form.

Columns are unpivoted to ``(column, value)``.  An exact quantile is found in
two steps: a sketch of bounded size brackets it, then the values below the
bracket are counted and only those inside are ranked, each distinct value
once with its count.  No task holds a whole column, whatever its length.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendroll.functions import q

APPROX_ACCURACY = 10000
#: A bracket may be wider than an approximate quantile, as its values are ranked afterwards.
BRACKET_ACCURACY = 1000
#: Spark keeps sketches in a hash table for up to 128 groups; with more, each task sorts every value it reads.
SKETCHED_COLUMNS = 100


def long_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value)`` rows, value cast to double with NaN and infinities as NULL."""
    stack = ", ".join(f"'{c}', CAST({q(c)} AS DOUBLE)" for c in columns)
    raw = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column, value)")
    return raw.selectExpr(
        "column", "CASE WHEN isnan(value) OR abs(value) = CAST('Infinity' AS DOUBLE) THEN NULL ELSE value END AS value"
    )


def _sketched(df: DataFrame, columns: Sequence[str], *aggregates: Column) -> DataFrame:
    """``column`` and ``aggregates`` over its values, for each column with a value."""
    groups = [columns[i : i + SKETCHED_COLUMNS] for i in range(0, len(columns), SKETCHED_COLUMNS)]
    return reduce(DataFrame.unionByName, [
        long_numeric(df, group).where(F.col("value").isNotNull()).groupBy("column").agg(*aggregates) for group in groups
    ])


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], approx: bool = False
) -> DataFrame:
    """One row per column with a value: ``column`` and ``q``, the quantiles at ``probs``.

    Exact quantiles interpolate linearly at position ``(n - 1) p``.
    """
    if approx:
        arr = F.array(*[F.lit(float(p)) for p in probs])
        return _sketched(df, columns, F.percentile_approx("value", arr, APPROX_ACCURACY).alias("q"))
    long = long_numeric(df, columns).where(F.col("value").isNotNull())
    margin = 2.0 / BRACKET_ACCURACY
    edges = [e for p in probs for e in (max(0.0, p - margin), min(1.0, p + margin))]
    found = _sketched(
        df, columns, F.count("value").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"),
        F.percentile_approx("value", F.array(*map(F.lit, edges)), BRACKET_ACCURACY).alias("e"),
    )
    # The sketch is exact to a few ranks; up to that many rows, the bracket is the whole column.
    few = F.col("n") <= 2 * APPROX_ACCURACY
    # One bracket per column and quantile: bounded by the columns of the table.
    brackets = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("i"), ((F.col("n") - 1) * F.lit(float(p))).alias("at"),
            F.when(few | F.lit(edges[2 * i] == 0), F.col("least")).otherwise(F.col("e")[2 * i]).alias("lo"),
            F.when(few | F.lit(edges[2 * i + 1] == 1), F.col("most")).otherwise(F.col("e")[2 * i + 1]).alias("hi"),
        ) for i, p in enumerate(probs)
    ]))
    ranges = found.select("column", brackets.alias("b")).select("column", "b.*")
    near = long.join(F.broadcast(ranges), "column").where("value <= hi")
    # Everything below a bracket is one row of it, with the lowest order.
    counts = near.groupBy("column", "i", "at", F.when(F.col("value") >= F.col("lo"), F.col("value")).alias("v")).agg(F.count("*").alias("n"))
    upto = Window.partitionBy("column", "i").orderBy(F.col("v").asc_nulls_first())
    ranked = counts.withColumn("end", F.sum("n").over(upto))
    low, high = F.floor("at"), F.ceil("at")
    picked = ranked.groupBy("column", "i", "at").agg(
        F.min(F.when(F.col("end") > low, F.col("v"))).alias("a"), F.min(F.when(F.col("end") > high, F.col("v"))).alias("b")
    )
    value = F.when(low == high, F.col("a")).otherwise((high - F.col("at")) * F.col("a") + (F.col("at") - low) * F.col("b"))
    return picked.groupBy("column").agg(F.array_sort(F.collect_list(F.struct("i", value.alias("v")))).alias("s")).select("column", F.col("s.v").alias("q"))


def medians(df: DataFrame, columns: Sequence[str], approx: bool = False) -> dict[str, float | None]:
    """Exact median of each column over its non-NULL, finite values (``None`` when it has none).

    The result -- one number per column -- is returned to the driver, where
    it is used as a fill value in a later projection.
    """
    if not columns:
        return {}
    rows = column_quantiles(df, columns, [0.5], approx=approx).collect()
    found = {r["column"]: (r["q"][0] if r["q"] is not None else None) for r in rows}
    return {c: found.get(c) for c in columns}
