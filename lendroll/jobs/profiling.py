"""Profiling jobs: the tables behind the exploration views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.operators import profiling as P
from lendroll.sources import read_table


def _train(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "application_train")


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows of installments_payments."""
    return P.dataset_summary(read_table(spark, root, "installments_payments"))


def preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` applicants in key order."""
    return P.preview(_train(spark, root), "SK_ID_CURR", n)


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric column of application_train: count, mean, deviation, min, exact quartiles, max, missing."""
    return P.describe_numeric(_train(spark, root))


def describe_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`describe_numeric` with sketch-based quartiles for very large tables."""
    return P.describe_numeric(_train(spark, root), approx=True)


def describe_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Per text column: distinct values and the mode."""
    return P.describe_categorical(_train(spark, root))


def histogram(spark: SparkSession, root: str, column: str = "EXT_SOURCE_2", bins: int = 20) -> DataFrame:
    return P.histogram(_train(spark, root), column, bins)


def box_stats(spark: SparkSession, root: str, column: str = "AMT_INCOME_TOTAL") -> DataFrame:
    return P.box_stats(_train(spark, root), column)


def target_balance(spark: SparkSession, root: str) -> DataFrame:
    return P.target_balance(_train(spark, root), "TARGET")


def low_cardinality_columns(spark: SparkSession, root: str) -> DataFrame:
    return P.low_cardinality_columns(_train(spark, root), "TARGET", 20)


def low_cardinality_screen_approx(spark: SparkSession, root: str) -> DataFrame:
    return P.low_cardinality_screen_approx(_train(spark, root))


def default_rate_by_group(spark: SparkSession, root: str, group: str = "NAME_EDUCATION_TYPE") -> DataFrame:
    return P.default_rate_by_group(_train(spark, root), group, "TARGET")


def correlation_matrix(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return P.correlation_matrix(_train(spark, root), "TARGET", "SK_ID_CURR", k)


def top_target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return P.top_target_correlations(_train(spark, root), "TARGET", "SK_ID_CURR", 10)


def missingness_grade(spark: SparkSession, root: str) -> DataFrame:
    return P.missingness_grade(_train(spark, root))


def skew_screen(spark: SparkSession, root: str) -> DataFrame:
    return P.skew_screen(_train(spark, root))


def profile_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One long report over the full feature table: (section, column, metric, value).

    The feature table is written once to the shared checkpoint folder so
    that the sections read it instead of recomputing it.
    """
    from lendroll.plans.feature_tables import build_full_feature_table
    from lendroll.session import checkpoint

    table = checkpoint(build_full_feature_table(spark, root))
    parts = []

    def add(section: str, df: DataFrame, column: str | None, metrics: list[str]):
        col = F.col(column) if column else F.lit(None).cast("string")
        # All metrics of a section in one row first: apart, each would read the whole table again.
        cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])
        parts.append(df.select(F.lit(section).alias("section"), col.alias("column"), F.inline(cells)))

    add("summary", P.dataset_summary(table), None, ["n_rows", "n_columns", "missing_cells", "duplicate_rows"])
    add("missingness", P.missingness_grade(table), None, ["missing_pct", "grade"])
    add("numeric", P.describe_numeric(table, approx=True), "column", ["count", "mean", "std", "min", "q50", "max", "missing"])
    add("text", P.describe_categorical(table), "column", ["n_distinct", "mode"])
    add("skew", P.skew_screen(table), "column", ["skewness"])
    add("target_correlation", P.top_target_correlations(table), "column", ["abs_corr"])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
