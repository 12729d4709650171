"""Ingestion, storage layout and data quality checks for the bronze archive."""
