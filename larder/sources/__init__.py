"""Declared schemas, extract readers and table sinks."""

from larder.sources.extracts import (
    RawTables,
    load_raw_tables,
    read_csv,
    read_extract,
    read_raw_table,
    stack_extracts,
    table_path,
)
from larder.sources.tables import literal_table, materialize_table, named_view, write_table

__all__ = [
    "RawTables",
    "load_raw_tables",
    "read_csv",
    "read_extract",
    "read_raw_table",
    "stack_extracts",
    "table_path",
    "write_table",
]
