"""Data sources and sinks: input tables, raw landing files and the warehouse."""
