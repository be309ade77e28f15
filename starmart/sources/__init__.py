"""Readers and writers: raw Parquet tables, table stores, CSV, databases and HTML pages."""
