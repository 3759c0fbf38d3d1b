"""Sources and sinks: raw table scans, declared schemas, CSV exchange."""

from supplyflow.sources.tables import RawTables, conform, job_folder, storage_root, table_path

__all__ = ["RawTables", "conform", "job_folder", "storage_root", "table_path"]
