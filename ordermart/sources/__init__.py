"""Readers and writers for CSV exports, databases, Parquet directories and the catalog."""
