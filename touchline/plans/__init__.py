"""Batch jobs. Each module contains DataFrame transformations and the jobs that run them on a data directory."""
