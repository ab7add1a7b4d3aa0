"""Readers: raw report tables, the unit registration list, zip archives and report lines."""

from bidlake.sources.tables import RAW_TABLES, read_raw, table_path

__all__ = ["RAW_TABLES", "read_raw", "table_path"]
