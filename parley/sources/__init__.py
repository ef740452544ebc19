"""Readers and writers: Parquet tables, word lists, text, CSV and JSON files."""
