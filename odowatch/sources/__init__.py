"""Data sources and sinks: Parquet, JDBC, CSV and incremental batch tables."""
