"""Readers and writers for the lake's Parquet tables, zip archives and plain text files."""
