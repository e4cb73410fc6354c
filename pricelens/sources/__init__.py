"""Scans and sinks: parquet tables, saved CSV listings, catalog and XML responses."""
