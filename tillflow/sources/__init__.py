"""Readers and writers: Parquet tables, feed and dimension CSVs, published tables."""
