"""Readers and writers: Parquet tables, delimited files, text lines, versioned tables."""
