"""Readers and writers for Parquet tables, CSV and JSON feeds, GeoJSON and raw text lines."""
