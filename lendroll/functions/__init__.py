"""SQL-expression helpers shared by every job (null, zero and infinity rules)."""

from lendroll.functions.exprs import (
    INF,
    clean_doubles,
    col,
    finite,
    flag,
    ieee_div,
    nan_to_null,
    q,
    row_count,
    row_max,
    row_mean,
    row_std,
    row_sum,
    safe_div,
    scrub_nonfinite,
    with_sql,
)

__all__ = [
    "INF",
    "clean_doubles",
    "col",
    "finite",
    "flag",
    "ieee_div",
    "nan_to_null",
    "q",
    "row_count",
    "row_max",
    "row_mean",
    "row_std",
    "row_sum",
    "safe_div",
    "scrub_nonfinite",
    "with_sql",
]
