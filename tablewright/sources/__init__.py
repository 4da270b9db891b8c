"""Readers: Parquet tables, CSV files and chunk sets, text lines."""
