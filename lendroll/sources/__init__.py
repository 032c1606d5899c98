"""Readers and writers for the lender's tables, with declared schemas."""

from lendroll.sources.schemas import LENDING_TABLES, REQUIRED, TABLE_SCHEMAS
from lendroll.sources.tables import (
    SchemaError,
    conform,
    load_applications,
    load_lending_tables,
    read_csv,
    read_table,
    write_csv,
)

__all__ = [
    "LENDING_TABLES",
    "REQUIRED",
    "TABLE_SCHEMAS",
    "SchemaError",
    "conform",
    "load_applications",
    "load_lending_tables",
    "read_csv",
    "read_table",
    "write_csv",
]
