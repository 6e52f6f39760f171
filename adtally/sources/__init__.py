"""Data sources and sinks: Parquet tables, databases, message topics, CSV and JSON files."""
