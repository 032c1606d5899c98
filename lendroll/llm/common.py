"""Shared pieces of the corpus operators: table access, tokens, written intermediate tables."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.session import output_dir, ship_package


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def words(text: bytes | None) -> list[bytes]:
    """A-Z lower-cased words of UTF-8 text, split at ASCII white space (as ``bytes`` methods do)."""
    return text.lower().split() if text else []


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame written as Parquet into the shared output folder and read back.

    Cuts the lineage at a place that outlives any executor; nothing is
    recomputed when a later stage fails.
    """
    spark = df.sparkSession
    path = output_dir(spark, name) + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(column: str | Column = "text") -> Column:
    """UTF-8 bytes of a text column, NULL as empty."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.cast("string"), F.lit("")).cast("binary")


def release_memory() -> None:
    """Gives back to the machine what this Python worker no longer uses.

    Workers outlive their tasks, and several wait beside each running one, so
    what they keep would add up in an executor's memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
        if trim:
            trim(0)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[dict[str, object]]], schema: str) -> DataFrame:
    """``mapInArrow`` for a function from one batch to column dictionaries, in the order of ``schema``."""
    ship_package(df.sparkSession)
    target = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in function(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow
                )
            release_memory()

    return df.mapInArrow(run, target)


def remainder(key: str, modulus: int) -> Column:
    """``crc32`` of the key written as text, modulo ``modulus``: a fold that no row order can change."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def lookup(rows: DataFrame, table: DataFrame, on: list[str], share: int = 1024) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` that holds each key once, whatever the number of rows per key.

    Fewer than ``share`` keys can hold more than one in ``share`` rows; their
    entries are broadcast, so no task gets all rows of a frequent key.
    """
    least = rows.count() / share
    frequent = F.broadcast(rows.groupBy(*on).count().where(F.col("count") > least).select(*on))
    often = rows.join(F.broadcast(table.join(frequent, on, "left_semi")), on)
    return often.unionByName(rows.join(frequent, on, "left_anti").join(table, on))
