"""Structured Streaming jobs and batch checks for the live event feed."""
