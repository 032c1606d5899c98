"""Category encoders, imputers and scalers with a fit/transform split.

Text codes are a table ``(column, value, code)``, numbered and looked up by
Spark however many values a column has; the join is a broadcast while that
table is small.  Numeric columns need one number each (median, mean,
deviation), which reaches the driver.  Applying fitted state to a batch never
depends on the other rows in it.

Orders:

* *first-seen* -- codes in order of the smallest ordering key at which a
  value appears (:func:`first_seen_codes`);
* *sorted* -- codes in ascending Unicode code-point order (Spark compares
  strings as UTF-8 bytes, which is the same order) (:func:`sorted_codes`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendroll.functions import q, with_sql
from lendroll.operators.quantiles import long_numeric, medians
from lendroll.session import checkpoint, write_once

CODES = "column string, value string, code int"


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = (), kinds=("double", "float")) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() in kinds and f.name not in exclude]


def _long_strings(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    stack = ", ".join(f"'{c}', {q(c)}" for c in columns)
    return df.selectExpr(*[q(e) for e in extra], f"stack({len(columns)}, {stack}) AS (column, value)")


def fit_sorted(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-NULL values of each column, in ascending code-point order: the dictionaries a model keeps."""
    if not columns:
        return {}
    vals = _long_strings(df, columns).where(F.col("value").isNotNull()).distinct()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in vals.orderBy("column", "value").collect():
        out[r["column"]].append(r["value"])
    return out


def _numbered(values: DataFrame, order: Sequence[str]) -> DataFrame:
    """``(column, value, code)``: each column's values numbered from 0 along ``order``.

    Values are sorted in ranges and offset by the sizes of the ranges before,
    so no task holds a whole column.
    """
    ranged = checkpoint(values.repartitionByRange("column", *order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("column", "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        "column", "_range", (F.sum("_n").over(Window.partitionBy("column").orderBy("_range")) - F.col("_n")).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy("column", "_range").orderBy(*order))
    numbered = ranged.withColumn("_place", place).join(F.broadcast(before), ["column", "_range"])
    return write_once(numbered.select("column", "value", (F.col("_before") + F.col("_place") - 1).cast("int").alias("code")), "codes")


def sorted_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Code table of the non-NULL values of each column in code-point order."""
    if not columns:
        return df.sparkSession.createDataFrame([], CODES)
    return _numbered(_long_strings(df, columns).where(F.col("value").isNotNull()).distinct(), ["value"])


def first_seen_codes(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """Code table of the non-NULL values of each column, by the smallest ``order`` key where each appears."""
    if not columns:
        return df.sparkSession.createDataFrame([], CODES)
    seen = _long_strings(df, columns, extra=[order]).where(F.col("value").isNotNull())
    return _numbered(seen.groupBy("column", "value").agg(F.min(order).alias("_first")), ["_first", "value"])


def saved_codes(spark: SparkSession, dictionaries: dict[str, list[str]]) -> DataFrame:
    """Code table of the dictionaries that a model keeps."""
    return spark.createDataFrame([(c, v, i) for c, values in dictionaries.items() for i, v in enumerate(values)], CODES)


def apply_codes(
    df: DataFrame,
    codes: DataFrame,
    columns: Sequence[str],
    missing_code: int | None = None,
    unseen_code: int | None = None,
    cast: str = "int",
) -> DataFrame:
    """Replace each text column by the code of its value in the table ``codes``.

    NULL becomes ``missing_code``; a value without a code becomes
    ``unseen_code``.
    """
    out = df
    for column in columns:
        mine = codes.where(F.col("column") == column).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        known = F.when(F.col(q(column)).isNull(), F.lit(missing_code)).otherwise(F.coalesce("_code", F.lit(unseen_code)))
        out = out.join(mine, F.col(q(column)) == F.col("_value"), "left").withColumn(column, known.cast(cast)).drop("_value", "_code")
    return out


def factorize(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """Codes in order of first appearance along ``order``; NULL is -1."""
    return apply_codes(df, first_seen_codes(df, columns, order), columns, missing_code=-1)


def label_encode(df: DataFrame, columns: Sequence[str], token: str = "MISSING") -> DataFrame:
    """NULL becomes ``token``, then sorted codes (the token sorts among the real values)."""
    filled = impute_constant(df, columns, token)
    return apply_codes(filled, sorted_codes(filled, columns), columns)


def category_codes(df: DataFrame, columns: Sequence[str], missing_code: int | None = None) -> DataFrame:
    """Sorted codes of the non-NULL values; NULL becomes ``missing_code`` (NULL by default)."""
    return apply_codes(df, sorted_codes(df, columns), columns, missing_code=missing_code)


def impute_constant(df: DataFrame, columns: Sequence[str], token: str = "__missing__") -> DataFrame:
    """NULL text values become ``token``; everything else is unchanged."""
    return df.fillna(token, subset=list(columns)) if columns else df


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Exact median of each column's finite values; 0 for a column without any."""
    return {c: (0.0 if v is None else float(v)) for c, v in medians(df, columns).items()}


def impute_median(df: DataFrame, columns: Sequence[str], fills: dict[str, float] | None = None) -> DataFrame:
    """NULL and NaN become the column's exact median (fitted on ``df`` unless ``fills`` is given)."""
    fills = fit_medians(df, columns) if fills is None else fills
    exprs = {
        c: f"CASE WHEN {q(c)} IS NULL OR isnan({q(c)}) THEN CAST({fills[c]!r} AS DOUBLE) ELSE CAST({q(c)} AS DOUBLE) END"
        for c in columns
    }
    return with_sql(df, exprs)


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column (one aggregation)."""
    if not columns:
        return {}
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = df.agg(*aggs).first()
    return {c: (r[f"m_{c}"] or 0.0, r[f"s_{c}"] or 0.0) for c in columns}


def fit_filled_scales(df: DataFrame, columns: Sequence[str], fills: dict[str, float]) -> dict[str, tuple[float, float]]:
    """:func:`fit_scales` of the columns as they are once missing and non-finite values have their fill.

    The fill is one more value with a known count, so the columns are summed
    up as they are, all in one aggregation over ``(column, value)``.
    """
    if not columns:
        return {}
    found = long_numeric(df, columns).groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("held"), F.avg("value").alias("mean"), F.var_pop("value").alias("var"),
        F.min("value").alias("least"), F.max("value").alias("most"),
    )
    out = dict.fromkeys(columns, (0.0, 0.0))
    for r in found.collect():
        fill, share = fills[r["column"]], r["held"] / r["n"]
        values = {r["least"], r["most"]} - {None} | ({fill} if share < 1 else set())
        if len(values) == 1:
            out[r["column"]] = (values.pop(), 0.0)
            continue
        mean = share * (r["mean"] if r["held"] else fill) + (1 - share) * fill
        spread = share * (r["var"] + (r["mean"] - mean) ** 2) + (1 - share) * (fill - mean) ** 2
        out[r["column"]] = (mean, spread**0.5)
    return out


def standard_scale(df: DataFrame, columns: Sequence[str], scales: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """z = (x - mean) / population deviation; a constant column gives 0."""
    scales = fit_scales(df, columns) if scales is None else scales
    exprs = {}
    for c in columns:
        m, s = scales[c]
        exprs[c] = "CAST(0 AS DOUBLE)" if not s else f"({q(c)} - CAST({m!r} AS DOUBLE)) / CAST({s!r} AS DOUBLE)"
    return with_sql(df, exprs)


def one_hot_positions(
    df: DataFrame, columns: Sequence[str], key: str, codes: DataFrame | None = None, token: str = "__missing__",
) -> DataFrame:
    """Long form ``(key, column, category_index, n_categories)`` of a one-hot encoding.

    Text columns are filled with ``token`` first; categories are the sorted
    distinct values; an unseen value has a NULL index (all indicators 0).
    """
    filled = impute_constant(df.select(key, *columns), columns, token)
    codes = sorted_codes(filled, columns) if codes is None else codes
    sizes = {r["column"]: r["count"] for r in codes.groupBy("column").count().collect()}
    coded = apply_codes(filled, codes, columns)
    stack = ", ".join(f"'{c}', {q(c)}, {sizes.get(c, 0)}" for c in columns)
    return coded.selectExpr(
        q(key), f"stack({len(columns)}, {stack}) AS (column, category_index, n_categories)"
    ).selectExpr(q(key), "column", "CAST(category_index AS INT) AS category_index", "CAST(n_categories AS INT) AS n_categories")

