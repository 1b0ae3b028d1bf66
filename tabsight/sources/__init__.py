"""Table sources and sinks."""

from tabsight.sources.tables import SCHEMAS, read_table, read_csv, literal_table, write_table

__all__ = ["SCHEMAS", "read_table", "read_csv", "literal_table", "write_table"]
