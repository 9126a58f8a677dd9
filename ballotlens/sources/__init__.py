"""Readers and writers: input tables, ingestion jobs and published JSON."""

from ballotlens.sources.tables import Tables, read_table, read_tables, table_path

__all__ = ["Tables", "read_table", "read_tables", "table_path"]
