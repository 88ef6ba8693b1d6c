"""Readers and writers: ZIP bundles, Parquet tables, CSV reports and relational databases."""
