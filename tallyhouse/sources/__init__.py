"""Data sources and sinks: Parquet tables, directory trees, exports and databases."""
