"""Schemas, readers, sinks and the distributed repair of raw CSV exports."""

from tiffin.sources.tables import SCHEMAS, LISTING_COLUMNS, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "LISTING_COLUMNS", "read_table", "stream_table", "table_path"]
