"""Fused per-key rollups with conditional slices.

A *spec* is an ordered list of ``(column, functions)``; a *slice* is an
output prefix plus an optional row predicate (SQL text).  :func:`rollup`
turns the whole spec, for every slice, into **one**
``groupBy(key).agg(...)``: a single shuffle whose map side pre-aggregates
(partial aggregation), so a key that owns a large share of the rows costs
no more than any other key after the map stage.  Only different values are
counted apart, and joined to the result.

Output columns are named ``<prefix><COLUMN>_<FUNCTION>``, upper case.

Semantics (all functions skip NULL input values):

* ``count`` -- number of non-NULL values of the column in the slice;
* ``mean``, ``min``, ``max`` -- NULL when no value remains;
* ``sum`` -- 0 when the slice has rows but every value is NULL;
* ``nunique`` -- number of distinct non-NULL values (:func:`rollup_sql`, which
  streams use, keeps them in a set that stays small when a column has few
  values per key).

A key with no row in a conditional slice gets NULL in **every** column of
that slice, count and sum included -- the result of rolling the filtered
rows up separately and left-joining them back, computed without the extra
pass and join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendroll.functions import q

Spec = Sequence[tuple[str, Sequence[str]]]

_AGG = {
    "count": "count({x})",
    "mean": "avg({x})",
    "min": "min({x})",
    "max": "max({x})",
    "sum": "coalesce(sum({x}), 0)",
    "nunique": "CAST(size(collect_set({x})) AS BIGINT)",
}


@dataclass(frozen=True)
class Slice:
    """An output prefix and the rows it covers, as a SQL predicate (``None`` covers every row)."""

    prefix: str
    where: str | None = None


def aggregate_sql(fn: str, column: str, where: str | None = None) -> str:
    """SQL text of one aggregate over ``column`` restricted to the rows matching ``where``."""
    if fn not in _AGG:
        raise ValueError(f"unknown aggregate {fn!r}")
    x = q(column)
    if where is None:
        return _AGG[fn].format(x=x)
    inner = _AGG[fn].format(x=f"(CASE WHEN {where} THEN {x} END)")
    return f"(CASE WHEN count_if({where}) > 0 THEN {inner} END)"


def output_names(spec: Spec, prefix: str) -> list[str]:
    return [f"{prefix}{col}_{fn.upper()}" for col, fns in spec for fn in fns]


def rollup_sql(spec: Spec, slices: Sequence[Slice]) -> list[str]:
    """``<aggregate> AS <name>`` texts of :func:`rollup`, in output order."""
    out = []
    for sl in slices:
        for col, fns in spec:
            for fn in fns:
                out.append(f"{aggregate_sql(fn, col, sl.where)} AS {q(f'{sl.prefix}{col}_{fn.upper()}')}")
    return out


def rollup_columns(spec: Spec, slices: Sequence[Slice]) -> list[Column]:
    """The aggregate expressions of :func:`rollup`, for fusing into a larger ``agg``."""
    return [F.expr(s) for s in rollup_sql(spec, slices)]


def rollup(
    df: DataFrame,
    key: str,
    spec: Spec,
    slices: Sequence[Slice],
    extra: Sequence[str] = (),
) -> DataFrame:
    """Roll ``df`` up to one row per non-NULL ``key`` in a single aggregation.

    ``extra`` appends further ``<aggregate SQL> AS <name>`` texts to the same ``agg``.

    Different values are counted apart, from one row per key and value: with
    a set among the aggregates, Spark sorts all rows by key instead of adding
    them up in a hash table.
    """
    rows = df.where(F.col(key).isNotNull())
    plain = [(c, [f for f in fns if f != "nunique"]) for c, fns in spec]
    held = [f"count_if({sl.where or 'true'}) > 0 AS _held{i}" for i, sl in enumerate(slices)]
    counted = [c for c, fns in spec if "nunique" in fns]
    out = rows.groupBy(F.col(key)).agg(*map(F.expr, rollup_sql(plain, slices) + list(extra) + (held if counted else [])))
    if not counted:
        return out
    names = {}
    for c in counted:
        values = rows.where(F.col(q(c)).isNotNull()).groupBy(key, q(c)).agg(*[F.expr(f"count_if({sl.where or 'true'}) > 0 AS _in{i}") for i, sl in enumerate(slices)])
        found = {f"{sl.prefix}{c}_NUNIQUE": i for i, sl in enumerate(slices)}
        out = out.join(values.groupBy(key).agg(*[F.count_if(f"_in{i}").alias(name) for name, i in found.items()]), key, "left")
        names |= found
    order = [name for sl in slices for name in output_names(spec, sl.prefix)]
    rest = [c for c in out.columns if c not in order and c != key and not c.startswith("_held")]
    number = lambda c: f"CASE WHEN _held{names[c]} THEN coalesce({q(c)}, 0) END AS {q(c)}" if c in names else q(c)
    return out.selectExpr(q(key), *map(number, order + rest))
