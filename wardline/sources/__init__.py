"""Readers and writers for text files, Parquet datasets, SQL tables, CSV and scratch storage."""
