"""Table schemas, readers and sinks."""

from tidegraph.sources.tables import SCHEMAS, read_table, read_tables, table_path

__all__ = ["SCHEMAS", "read_table", "read_tables", "table_path"]
