"""Table readers and writers with declared-schema checks.

Every source table is read lazily; the only eager work is schema
resolution, so a missing file, a missing required column or a column of
an incompatible type fails the job before any output is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendroll.sources.schemas import LENDING_TABLES, REQUIRED, TABLE_SCHEMAS

# Type widenings accepted when a file holds a narrower type than declared.
_WIDENS = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"float", "int", "bigint", "smallint", "tinyint"},
}


class SchemaError(ValueError):
    """A table is missing, lacks a required column, or holds one of another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` from folder ``root`` (``<root>/<name>.parquet``).

    With ``check`` the declared columns are verified and cast to their
    declared types; other columns pass through.
    """
    try:
        df = spark.read.parquet(table_path(root, name))
    except AnalysisException as exc:
        raise SchemaError(f"table {name!r} not found under {root}: {exc}") from exc
    if check and name in TABLE_SCHEMAS:
        df = conform(df, name, TABLE_SCHEMAS[name], REQUIRED.get(name, []))
    return df


def conform(
    df: DataFrame,
    name: str,
    declared: Sequence[tuple[str, str]],
    required: Sequence[str],
) -> DataFrame:
    """Check ``required`` columns exist and every declared column present has a compatible type.

    Compatible narrower types are widened (``int`` to ``bigint``, integers
    to ``double``); anything else raises :class:`SchemaError`.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c in required if c not in actual]
    if missing:
        raise SchemaError(f"table {name!r} lacks required columns {missing}")
    casts = {}
    for col, typ in declared:
        if col not in actual:
            continue
        have = actual[col]
        if have == typ:
            continue
        if have in _WIDENS.get(typ, set()):
            casts[col] = F.col(f"`{col}`").cast(typ)
        else:
            raise SchemaError(f"table {name!r} column {col!r} is {have}, expected {typ}")
    return df.withColumns(casts) if casts else df


def load_applications(spark: SparkSession, root: str) -> DataFrame:
    """Both application files as one applicant table.

    Columns are matched by name; ``TARGET`` is NULL for rows of the test
    file and ``is_train`` tells the files apart.  Values are not cleaned.
    """
    train = read_table(spark, root, "application_train").withColumn("is_train", F.lit(True))
    test = read_table(spark, root, "application_test")
    if "TARGET" in test.columns:
        raise SchemaError("application_test must not carry TARGET")
    test = test.withColumn("TARGET", F.lit(None).cast("int")).withColumn("is_train", F.lit(False))
    return train.unionByName(test, allowMissingColumns=True)


def load_lending_tables(spark: SparkSession, root: str, names: Sequence[str] = LENDING_TABLES) -> dict[str, DataFrame]:
    """Resolve and check every lending table; fails before any job runs if one is unusable."""
    return {n: read_table(spark, root, n) for n in names}


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name, row count (copies included) and column count.

    The counts are computed by Spark (one aggregate per table, unioned).
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"),
            F.col("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spark_schema(declared: Sequence[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(c, T._parse_datatype_string(t), True) for c, t in declared])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file with header: empty fields are NULL, ``inf``/``-inf`` are infinities.

    With no schema the types are inferred (ad-hoc files only).
    """
    reader = spark.read.options(header=True, escape='"', multiLine=True, positiveInf="inf", negativeInf="-inf")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, NULL as an empty field, replacing earlier output."""
    df.write.mode("overwrite").options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
