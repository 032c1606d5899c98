"""Expression helpers that encode the library's value rules.

Spark runs with ANSI mode on, where ``/`` raises on a zero divisor, and
where ``NaN > 0`` is true.  The helpers below pin down the semantics every
feature relies on:

* missing values are SQL NULL; NaN read from a file is turned into NULL
  before any comparison (:func:`nan_to_null`);
* "safe" ratios give NULL for a zero divisor (:func:`safe_div`);
* "IEEE" ratios give a signed infinity for x/0 and NULL for 0/0, so that an
  infinite ratio can reach a later min/max/mean exactly as a floating-point
  pipeline would (:func:`ieee_div`); :func:`finite` removes infinities after
  aggregation;
* flags are 0/1 integers where a missing input gives 0 (:func:`flag`);
* row statistics skip NULL cells (:func:`row_mean`, :func:`row_std`, ...).

Helpers take and return **Spark SQL expression text** (column names go
through :func:`q`).  A wide feature projection is then a single
``selectExpr`` call: the JVM parses each column once, instead of the
Python client building every sub-expression node by node, which dominates
planning time for tables with hundreds of columns.  Everything stays a
native Catalyst expression inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = "CAST('Infinity' AS DOUBLE)"


def q(name: str) -> str:
    """Quote a column name for SQL text (names may hold dots or spaces)."""
    return "`" + name.replace("`", "``") + "`"


def col(sql: str) -> Column:
    """A Column from SQL expression text."""
    return F.expr(sql)


def nan_to_null(x: str) -> str:
    """NaN becomes NULL; every other value passes through."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def finite(x: str) -> str:
    """NULL for NaN, +inf and -inf; the value otherwise."""
    return f"(CASE WHEN isnan({x}) OR abs({x}) = {INF} THEN NULL ELSE {x} END)"


def safe_div(a: str, b: str) -> str:
    """a / b, NULL when b is 0 or either side is NULL."""
    return f"try_divide(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))"


def ieee_div(a: str, b: str) -> str:
    """a / b with floating-point semantics: x/0 is +-inf by the sign of x, 0/0 is NULL."""
    return (
        f"(CASE WHEN ({b}) <> 0 THEN try_divide(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) "
        f"WHEN ({b}) = 0 AND ({a}) > 0 THEN {INF} "
        f"WHEN ({b}) = 0 AND ({a}) < 0 THEN -{INF} END)"
    )


def flag(cond: str) -> str:
    """1 when ``cond`` is true, 0 when false or NULL (never NULL itself)."""
    return f"(CASE WHEN {cond} THEN 1 ELSE 0 END)"


def row_count(cols: Sequence[str]) -> str:
    """Number of non-NULL cells among ``cols``."""
    return "(" + " + ".join(f"(CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END)" for c in cols) + ")"


def row_sum(cols: Sequence[str]) -> str:
    """Sum of the non-NULL cells; 0 when all are NULL."""
    return "(" + " + ".join(f"coalesce(CAST({c} AS DOUBLE), 0D)" for c in cols) + ")"


def row_mean(cols: Sequence[str]) -> str:
    """Mean of the non-NULL cells; NULL when all are NULL."""
    return f"try_divide({row_sum(cols)}, CAST({row_count(cols)} AS DOUBLE))"


def row_max(cols: Sequence[str]) -> str:
    """Largest non-NULL cell (``greatest`` skips NULL)."""
    return "greatest(" + ", ".join(f"CAST({c} AS DOUBLE)" for c in cols) + ")"


def row_std(cols: Sequence[str]) -> str:
    """Sample standard deviation of the non-NULL cells; NULL under two values.

    Two-pass form (mean first, then squared deviations) for numerical
    stability; written with a lambda over an array so the mean is computed
    once per row.
    """
    arr = "filter(array(" + ", ".join(f"CAST({c} AS DOUBLE)" for c in cols) + "), v -> v IS NOT NULL)"
    return (
        f"(aggregate({arr}, named_struct('n', 0, 's', 0D), "
        f"(acc, v) -> named_struct('n', acc.n + 1, 's', acc.s + v), "
        f"acc -> CASE WHEN acc.n >= 2 THEN sqrt(aggregate({arr}, 0D, (t, v) -> t + (v - acc.s / acc.n) * (v - acc.s / acc.n)) / (acc.n - 1)) END))"
    )


def _project(df: DataFrame, wrap, names: set[str] | None) -> DataFrame:
    exprs = []
    for f in df.schema.fields:
        c = q(f.name)
        if f.dataType.typeName() in ("double", "float") and (names is None or f.name in names):
            exprs.append(f"{wrap(c)} AS {c}")
        else:
            exprs.append(c)
    return df.selectExpr(*exprs)


def clean_doubles(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in every double/float column (or the listed ones).

    Applied to raw inputs so that comparisons and aggregates treat NaN as
    missing, the way the lender's files intend.
    """
    return _project(df, nan_to_null, set(columns) if columns is not None else None)


def scrub_nonfinite(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace +-inf and NaN by NULL in every floating column (or the listed ones)."""
    return _project(df, finite, set(columns) if columns is not None else None)


def with_sql(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Append (or replace) columns given as ``name -> SQL text`` in one projection."""
    out = [f"{columns[c]} AS {q(c)}" if c in columns else q(c) for c in df.columns]
    out += [f"{sql} AS {q(name)}" for name, sql in columns.items() if name not in df.columns]
    return df.selectExpr(*out)
