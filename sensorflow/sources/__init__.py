"""Readers for the landed tables, as batch or streaming DataFrames."""

from sensorflow.sources.tables import read_table, read_table_stream, table_path

__all__ = ["read_table", "read_table_stream", "table_path"]
