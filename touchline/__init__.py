"""Football match analytics on Spark: ingestion, history tables, a win probability model and live streams."""

__version__ = "0.2.0"
