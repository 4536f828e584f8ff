"""Data quality checks and profiling for landed data."""
