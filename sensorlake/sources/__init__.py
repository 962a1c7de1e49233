"""Readers and writers: Parquet tables, CSV files, serving tables."""
