"""Readers and writers: Parquet tables, CSV files, relational databases and scratch space."""
