"""Schemas, readers and writers for Parquet tables, workbooks and CSV reports."""
