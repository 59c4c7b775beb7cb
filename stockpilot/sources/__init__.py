"""Sources and sinks: Parquet tables, CSV and JSON files, workbooks and commit markers."""
from .tables import read_feeds, read_table, table_path

__all__ = [ "read_feeds",
           "read_table", "table_path"]
