"""Table profiling: the numbers behind an exploration dashboard, as DataFrames.

Per-column statistics are computed in long form (``stack`` to
``(column, value)`` and group by column), which spreads columns over
reducers; numeric and text columns are unpivoted separately.  Every result
is a small DataFrame produced by Spark aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendroll.functions import q
from lendroll.operators.quantiles import column_quantiles, long_numeric

NUMERIC_KINDS = ("double", "float", "integer", "long", "short", "byte")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() in NUMERIC_KINDS and f.name not in exclude]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in exclude]


def _null_cell(f) -> str:
    c = q(f.name)
    if f.dataType.typeName() in ("double", "float"):
        return f"(CASE WHEN {c} IS NULL OR isnan({c}) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"


def missing_cells_expr(df: DataFrame) -> str:
    """SQL text counting the NULL (or NaN) cells of one row."""
    return "(" + " + ".join(_null_cell(f) for f in df.schema.fields) + ")"


def dataset_summary(df: DataFrame) -> DataFrame:
    """One row: rows, columns, missing cells and duplicate rows (copies after the first).

    One grouping on every column (NULL equals NULL there) gives both the
    duplicate count and, weighted by group size, the missing cells; the map
    side pre-aggregates, so a row repeated many times costs little.
    """
    groups = df.groupBy(*[F.col(q(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    miss = missing_cells_expr(df)
    return groups.selectExpr("_n", f"{miss} AS _m").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.coalesce(F.sum(F.col("_n") * F.col("_m")), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (a per-partition top-n, then one small merge)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(int(n))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, approx: bool = False) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, min, quartiles, max, missing."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    long = long_numeric(df, columns)
    quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75], approx)
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return stats.join(quartiles.withColumnRenamed("q", "_q"), "column", "left").select(
        "column",
        F.col("count").cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
        "max",
        (F.col("_rows") - F.col("count")).cast("bigint").alias("missing"),
    )


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: distinct non-NULL values and the mode (ties to the smallest; 'N/A' if none).

    Two partial aggregations: counts per (column, value), then per column the
    largest count with the smallest value -- no per-column value map.
    """
    columns = list(columns) if columns is not None else text_columns(df)
    stack = ", ".join(f"'{c}', {q(c)}" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column, value)")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("column").agg(
        F.count("value").cast("bigint").alias("n_distinct"),
        F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))).alias("_best"),
    )
    return per.select("column", "n_distinct", F.coalesce(F.col("_best.v"), F.lit("N/A")).alias("mode"))


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between the minimum and maximum; the maximum falls in the last bin.

    A constant column puts every value in bin 0 with lower = upper.  Empty
    bins are included (generated from the one-row range, not the data).
    """
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    lo_hi = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    if lo is None:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, n bigint")
    w = (hi - lo) / bins
    b = (
        F.lit(0)
        if w == 0
        else F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(bins - 1))
    )
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper") if w else F.lit(lo).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    return out


def box_stats(df: DataFrame, column: str) -> DataFrame:
    """Exact quartiles, whiskers within 1.5 IQR and the outlier count of one column."""
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    found = column_quantiles(df, [column], [0.25, 0.5, 0.75]).first()
    if found is None:
        return df.sparkSession.createDataFrame(
            [(0, None, None, None, None, None, 0)],
            "n bigint, q1 double, median double, q3 double, lower_whisker double, upper_whisker double, n_outliers bigint",
        )
    q1, med, q3 = found["q"]
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    return vals.agg(
        F.count("v").cast("bigint").alias("n"),
        F.lit(q1).cast("double").alias("q1"),
        F.lit(med).cast("double").alias("median"),
        F.lit(q3).cast("double").alias("q3"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).cast("bigint").alias("n_outliers"),
    )


def target_balance(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Class counts, default rate in percent, and an imbalance grade (low < 10 <= moderate < 30 <= high)."""
    y = F.col(label)
    base = df.where(y.isNotNull()).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_labelled"),
        F.count_if(y == 1).cast("bigint").alias("n_default"),
        F.count_if(y == 0).cast("bigint").alias("n_non_default"),
    )
    rate = F.try_divide(F.col("n_default") * F.lit(100.0), F.col("n_labelled").cast("double"))
    return base.withColumn("default_rate_pct", F.when(F.col("n_labelled") > 0, rate)).withColumn(
        "grade",
        F.when(F.col("default_rate_pct").isNull(), F.lit(None).cast("string"))
        .when(F.col("default_rate_pct") < 10, "low")
        .when(F.col("default_rate_pct") < 30, "moderate")
        .otherwise("high"),
    )


def distinct_counts(df: DataFrame, columns: Sequence[str], approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """``(column, n)``: distinct non-NULL values per column (NaN as NULL), exact or HyperLogLog++.

    Both count in long form, so one aggregation serves any number of columns.
    """
    fields = {f.name: f.dataType.typeName() for f in df.schema.fields}
    num = [c for c in columns if fields[c] in NUMERIC_KINDS]
    txt = [c for c in columns if c not in num]
    parts = []
    if num:
        parts.append(long_numeric(df, num).where(F.col("value").isNotNull()).select("column", F.col("value").cast("string").alias("value")))
    if txt:
        stack = ", ".join(f"'{c}', CAST({q(c)} AS STRING)" for c in txt)
        parts.append(df.selectExpr(f"stack({len(txt)}, {stack}) AS (column, value)").where(F.col("value").isNotNull()))
    long = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if approx:
        counted = long.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("n"))
    else:
        counted = long.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(counted, "column", "left").select("column", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def low_cardinality_columns(df: DataFrame, target: str = "TARGET", limit: int = 20) -> DataFrame:
    """Non-target columns with fewer than ``limit`` distinct values.

    Screens every column with HyperLogLog++ (one pass, bounded memory) and
    counts exactly only the columns the screen leaves below ``2 x limit``,
    so high-cardinality columns never reach an exact distinct count.
    """
    cols = [c for c in df.columns if c != target]
    screen = distinct_counts(df, cols, approx=True, rsd=0.05).where(F.col("n") < 2 * limit).collect()
    survivors = [r["column"] for r in screen]
    if not survivors:
        return df.sparkSession.createDataFrame([], "column string, n_distinct bigint")
    exact = distinct_counts(df, survivors, approx=False)
    return exact.where(F.col("n") < limit).select("column", F.col("n").alias("n_distinct"))


def low_cardinality_screen_approx(df: DataFrame, rsd: float = 0.01, exact_below: int = 40) -> DataFrame:
    """Approximate distinct counts of every column (HyperLogLog++), exact where the estimate is small.

    Columns whose estimate is under ``exact_below`` are recounted exactly
    (they have few values, so that count is cheap), so no low-cardinality
    column is misclassified.  With the default ``rsd`` an error of 5 percent
    is over five standard errors away.
    """
    approx = distinct_counts(df, df.columns, approx=True, rsd=rsd)
    small = [r["column"] for r in approx.where(F.col("n") < exact_below).collect()]
    if not small:
        return approx.select("column", F.col("n").alias("approx_distinct"))
    exact = distinct_counts(df, small, approx=False).select("column", F.col("n").alias("_exact"))
    return approx.join(F.broadcast(exact), "column", "left").select(
        "column", F.coalesce("_exact", "n").cast("bigint").alias("approx_distinct")
    )


def default_rate_by_group(df: DataFrame, group: str, label: str = "TARGET") -> DataFrame:
    """Default rate (percent) and labelled count per value, highest rate first."""
    g, y = F.col(group), F.col(label)
    out = (
        df.where(g.isNotNull() & y.isNotNull())
        .groupBy(g.alias(group))
        .agg((F.avg(y) * 100.0).alias("default_rate_pct"), F.count(y).cast("bigint").alias("n_labelled"))
    )
    return out.orderBy(F.col("default_rate_pct").desc(), F.col(group).asc())


def _finite(c: str) -> str:
    x = f"CAST({q(c)} AS DOUBLE)"
    return f"(CASE WHEN isnan({x}) OR abs({x}) = CAST('Infinity' AS DOUBLE) THEN NULL ELSE {x} END)"


def _pair_corr(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per group: rows where both are finite, NULL when either is constant."""
    return long.groupBy(*keys).agg(
        F.expr("try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))").alias("corr")
    )


def target_correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """``(column, corr)``: correlation of each column with the target.

    Long form -- one ``(column, x, y)`` row per cell -- grouped by column:
    three aggregate buffers per column, spread over reducers, instead of one
    very wide aggregation.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, corr double")
    stack = ", ".join(f"'{c}', {_finite(c)}" for c in columns)
    long = df.selectExpr(f"{_finite(target)} AS y", f"stack({len(columns)}, {stack}) AS (column, x)")
    return _pair_corr(long, ["column"])


def top_target_correlations(df: DataFrame, target: str = "TARGET", key: str = "SK_ID_CURR", k: int = 10) -> DataFrame:
    """The ``k`` numeric columns with the largest absolute correlation with the target (nulls last)."""
    cols = numeric_columns(df, exclude=[target, key])
    corr = target_correlations(df, cols, target).select("column", F.abs("corr").alias("abs_corr"))
    return corr.orderBy(F.col("abs_corr").desc_nulls_last(), F.col("column").asc()).limit(k)


def correlation_matrix(df: DataFrame, target: str = "TARGET", key: str = "SK_ID_CURR", k: int = 20) -> DataFrame:
    """Pearson matrix (long form) of the target and the columns most correlated with it.

    Two passes: correlations with the target pick the ``k`` columns (target
    first, then by absolute correlation, ties by name, NULL last); a second
    pass stacks every unordered pair of the chosen columns and groups by pair.
    """
    cols = numeric_columns(df, exclude=[key])
    others = [c for c in cols if c != target]
    ranked = (
        target_correlations(df, others, target)
        .orderBy(F.abs("corr").desc_nulls_last(), F.col("column").asc())
        .limit(max(k - 1, 0))
        .collect()
    )
    chosen = (([target] if target in cols else []) + [r["column"] for r in ranked])[:k]
    pairs = [(a, b) for i, a in enumerate(chosen) for b in chosen[i:]]
    stack = ", ".join(f"'{a}', '{b}', {_finite(a)}, {_finite(b)}" for a, b in pairs)
    long = df.selectExpr(f"stack({len(pairs)}, {stack}) AS (column_a, column_b, x, y)")
    upper = _pair_corr(long, ["column_a", "column_b"])
    lower = upper.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "corr"
    )
    return upper.unionByName(lower)


def missingness_grade(df: DataFrame) -> DataFrame:
    """Missing cells as a share of all cells, graded high (> 20 %), moderate (> 5 %) or low."""
    n_cols = len(df.columns)
    base = df.selectExpr(f"{missing_cells_expr(df)} AS _m").agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("missing_cells"),
        (F.count(F.lit(1)) * F.lit(n_cols)).cast("bigint").alias("total_cells"),
    )
    pct = F.try_divide(F.col("missing_cells") * F.lit(100.0), F.col("total_cells").cast("double"))
    return base.withColumn("missing_pct", pct).withColumn(
        "grade",
        F.when(F.col("missing_pct") > 20, "high").when(F.col("missing_pct") > 5, "moderate").otherwise("low"),
    )


def skewness_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, skewness)`` bias-corrected; 0 for a constant column, NULL under three values."""
    long = long_numeric(df, columns).where(F.col("value").isNotNull())
    s = long.groupBy("column").agg(
        F.count("value").alias("n"), F.skewness("value").alias("g1"), F.var_pop("value").alias("m2")
    )
    n = F.col("n").cast("double")
    corrected = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    return s.select(
        "column",
        F.when(F.col("n") < 3, F.lit(None).cast("double")).when(F.col("m2") == 0, F.lit(0.0)).otherwise(corrected).alias("skewness"),
    )


def skew_screen(df: DataFrame, exclude: Sequence[str] = ("SK_ID_CURR", "TARGET"), threshold: float = 1.0) -> DataFrame:
    """Numeric columns whose absolute bias-corrected skewness exceeds ``threshold``."""
    cols = numeric_columns(df, exclude=exclude)
    return skewness_table(df, cols).where(F.abs("skewness") > threshold)
