"""Readers and writers: the Parquet table folder, and the raw file formats of each workload."""

from kestrel.sources.tables import read_table, stream_table, table_path

__all__ = ["read_table", "stream_table", "table_path"]
