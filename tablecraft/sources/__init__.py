"""Readers and writers: parquet tables, text lines, delimited files, output folders."""
