"""Readers for the raw extracts and sinks for stage and warehouse tables."""

from barrelhouse.sources.raw import RAW_SCHEMAS, RawTables, load_raw_tables, read_raw_table

__all__ = ["RAW_SCHEMAS", "RawTables", "load_raw_tables", "read_raw_table"]
