"""Output sinks: Parquet tables and their catalog entries."""
