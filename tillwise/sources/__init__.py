"""Readers and writers: CSV files, workbooks, Parquet tables and versioned output."""
