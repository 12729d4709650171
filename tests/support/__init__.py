"""Shared test utilities: row builders, an edge-case dataset and comparison helpers."""
