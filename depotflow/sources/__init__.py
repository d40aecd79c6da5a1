"""Typed source readers and sinks: Parquet tables, staged CSV, JDBC and target loads."""
