"""Readers and writers for Parquet folders, catalog and JDBC tables, and CSV and JSON files."""
