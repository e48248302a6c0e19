"""Data sources and sinks: Parquet tables, topics and relational databases."""
