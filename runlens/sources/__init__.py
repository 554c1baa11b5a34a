"""Sources and sinks: typed Parquet scans and the CSV report format."""

from runlens.sources.tables import distinct_rows, load_tables, table_path, typed_scan

__all__ = ["distinct_rows", "load_tables", "table_path", "typed_scan"]
