"""Readers and writers for CSV extracts, Parquet tables, updatable tables and small text files."""
