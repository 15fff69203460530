"""Readers and writers for CSV, Parquet, JDBC and the warehouse directory."""
