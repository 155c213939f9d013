"""Readers and writers for raw extracts, clean tables and report results."""

from basketry.sources.tables import (
    RawTables,
    read_clean_csv,
    read_clean_tables,
    read_csv_table,
    read_raw_csv,
    read_raw_tables,
    read_results,
    read_table,
    write_clean_csv,
    write_csv,
    write_table,
)

__all__ = [
    "RawTables",
    "read_clean_csv",
    "read_csv_table",
    "read_raw_csv",
    "write_clean_csv",
    "read_clean_tables",
    "read_raw_tables",
    "read_table",
    "read_results",
    "write_csv",
    "write_table",
]
