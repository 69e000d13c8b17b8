"""Readers and writers for Parquet and JSON tables, page files, the catalog and JDBC databases."""
