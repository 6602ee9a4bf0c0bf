"""Sources and sinks: warehouse tables, shared work folders, file sinks, catalog, JDBC."""

from lakeledger.sources.tables import Tables, checkpoint_root, read_table, run_folder, table_path

__all__ = ["Tables", "checkpoint_root", "read_table", "run_folder", "table_path"]
