"""Distance between the distributions of two groups of rows, for every column at once.

All columns are melted into one long table of distinct values with their
counts.  Text columns need only these counts.  Numeric columns also need the
share of smaller values, which comes from running totals within each column;
those are cut into ranges of values, so no task holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendroll.functions import nan_to_null, q
from lendroll.operators.encoding import string_columns
from lendroll.operators.ordering import running_totals_within
from lendroll.session import write_once

SIGNIFICANT_DIGITS = 9


def rounded(x: str, digits: int = SIGNIFICANT_DIGITS) -> str:
    """SQL text: ``x`` to ``digits`` significant digits, so sums added in another order compare equal."""
    scale = f"pow(10D, {digits - 1} - floor(log10(abs({x}))))"
    return f"(CASE WHEN abs({x}) BETWEEN 1e-290D AND 1e290D THEN rint({x} * {scale}) / {scale} WHEN abs({x}) < 1e-290D THEN 0D ELSE {x} END)"


def value_counts(df: DataFrame, new: Column, columns: Sequence[str], numeric: bool) -> DataFrame:
    """``(column, value, known, new)``: rows of each group per value of each column; ``column`` is its place in ``columns``."""
    cells = F.expr("array(" + ", ".join(f"CAST({q(c)} AS DOUBLE)" if numeric else q(c) for c in columns) + ")")
    long = df.select(new.alias("_new"), F.posexplode(cells).alias("column", "value"))
    if numeric:
        long = long.withColumn("value", F.expr(nan_to_null("value"))).withColumn("value", F.expr(rounded("value")))
    return long.groupBy("column", "value").agg(F.count_if(~F.col("_new")).alias("known"), F.count_if(F.col("_new")).alias("new"))


def distances(counts: DataFrame, numeric: bool) -> DataFrame:
    """``(column, missing_known, missing_new, all_known, all_new, distance)``.

    Numeric: the largest difference between the groups' shares of values up
    to any number.  Text: half the sum of the differences between the shares
    of each value.
    """
    held = F.col("value").isNotNull()
    totals = counts.groupBy("column").agg(
        *[F.coalesce(F.sum(F.when(~held, F.col(g))), F.lit(0)).alias(f"missing_{g}") for g in ("known", "new")],
        *[F.sum(g).alias(f"all_{g}") for g in ("known", "new")],
    )
    found = counts.where(held)
    if numeric:
        found = running_totals_within(found, ["column"], "value", ["known", "new"], descending=False)
    share = lambda g: F.try_divide(F.col(f"cum_{g}" if numeric else g).cast("double"), F.col(f"all_{g}") - F.col(f"missing_{g}"))
    gap = F.abs(share("known") - share("new"))
    # One row per column.
    apart = found.join(F.broadcast(totals), "column").groupBy("column").agg((F.max(gap) if numeric else F.sum(gap) / 2).alias("distance"))
    return totals.join(apart, "column", "left")


def column_drift(df: DataFrame, new: Column, exclude: Sequence[str] = ()) -> DataFrame:
    """``feature``, ``missing_known_pct``, ``missing_new_pct`` and ``distance`` of every column but ``exclude``.

    ``new`` tells the two groups apart.  The distance lies between 0 (equal
    distributions) and 1 (no common range or value) and doesn't change when
    the groups are swapped.  It is NULL if a group has no value, and a share
    of missing values is NULL for a group without rows.  NaN is missing.
    """
    text = [c for c in string_columns(df) if c not in exclude]
    numeric = [c for c in df.columns if c not in exclude and c not in text]
    parts = []
    for columns in (numeric, text):
        if columns:
            names = F.array(*[F.lit(c) for c in columns])
            # Both the totals and the running totals need the counts; melting the whole table is most of the work.
            counts = write_once(value_counts(df, new, columns, columns is numeric), "value-counts")
            found = distances(counts, columns is numeric)
            share = lambda g: (100 * F.try_divide(F.col(f"missing_{g}").cast("double"), F.col(f"all_{g}"))).alias(f"missing_{g}_pct")
            parts.append(found.select(names[F.col("column")].alias("feature"), share("known"), share("new"), "distance"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
