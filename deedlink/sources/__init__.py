"""Readers: Parquet tables, CSV files, ZIP archives, HTML pages, JSON
manifests, monthly update lines and fetched files."""
