"""Readers for the booking tables and writers for the exports."""

from faresight.sources.tables import (
    TABLE_SCHEMAS,
    TravelTables,
    load_tables,
    load_tables_jdbc,
    read_table,
    run_sql,
)

__all__ = [
    "TABLE_SCHEMAS",
    "TravelTables",
    "load_tables",
    "load_tables_jdbc",
    "read_table",
    "run_sql",
]
