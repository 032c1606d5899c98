"""Checks of the links between tables: child rows whose parent is missing, and parents without children.

Both sides are reduced to their distinct keys before they meet, so a key that
owns many child rows costs no more than any other.  Child rows are then held
against the missing keys alone, of which there are few in a sound data set.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendroll.functions import q
from lendroll.session import write_once


class Link(NamedTuple):
    """``column`` of ``child`` names a row of ``parent``, where the key has the same name."""

    child: str
    column: str
    parent: str


def unmatched_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """``(key, n_rows)`` of keys found on one side only: ``n_rows`` child rows, or NULL for a parent without any.

    Child rows without a key are counted under NULL.
    """
    used = child.groupBy(F.col(q(column)).alias("key")).agg(F.count(F.lit(1)).alias("n_rows"))
    known = parent.select(F.col(q(column)).alias("parent_key")).where("parent_key IS NOT NULL").distinct()
    both = used.join(known, F.col("key") == F.col("parent_key"), "full")
    return both.where("key IS NULL OR parent_key IS NULL").select(F.coalesce("key", "parent_key").alias("key"), "n_rows")


def link_report(link: Link, child: DataFrame, unmatched: DataFrame) -> DataFrame:
    """One row on a link: child rows, orphan rows, distinct orphan keys, and parents without a child row."""
    orphan = F.col("n_rows").isNotNull()
    found = unmatched.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
        F.count_if(orphan & F.col("key").isNotNull()).cast("bigint").alias("n_orphan_keys"),
        F.count_if(~orphan).cast("bigint").alias("n_childless_parents"),
    )
    names = [F.lit(v).alias(k) for k, v in zip(("child", "link_column", "parent"), link, strict=True)]
    # Both sides are single-row aggregates.
    rows = child.agg(F.count(F.lit(1)).alias("n_rows"))
    return rows.crossJoin(found).select(*names, "n_rows", "n_orphan_rows", "n_orphan_keys", "n_childless_parents")


def part_orphans(child: DataFrame, unmatched: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``child`` in two parts with its columns unchanged: rows whose parents all exist, and the others.

    ``unmatched`` holds the :func:`unmatched_keys` of each link column.  A row
    that lacks two parents is in the second part once.
    """
    marked, missing = child, []
    for i, (column, keys) in enumerate(unmatched.items()):
        orphan_keys = keys.where("n_rows IS NOT NULL AND key IS NOT NULL").select(F.col("key").alias(f"_key{i}"))
        marked = marked.join(orphan_keys, F.col(q(column)) == F.col(f"_key{i}"), "left")
        missing.append(F.col(q(column)).isNull() | F.col(f"_key{i}").isNotNull())
    orphan = reduce(lambda a, b: a | b, missing)
    columns = [F.col(q(c)) for c in child.columns]
    return marked.where(~orphan).select(*columns), marked.where(orphan).select(*columns)


def check_links(tables: dict[str, DataFrame], links: Sequence[Link]) -> tuple[DataFrame, dict[str, tuple[DataFrame, DataFrame]]]:
    """The report on all ``links``, and every child table parted by :func:`part_orphans`."""
    reports, unmatched = [], {}
    for link in links:
        keys = write_once(unmatched_keys(tables[link.child], tables[link.parent], link.column), "unmatched-keys")
        unmatched.setdefault(link.child, {})[link.column] = keys
        reports.append(link_report(link, tables[link.child], keys))
    parts = {child: part_orphans(tables[child], keys) for child, keys in unmatched.items()}
    return reduce(DataFrame.unionByName, reports), parts
