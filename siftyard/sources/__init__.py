"""Readers and writers for Parquet tables, CSV, JSON files and bulk change files."""
