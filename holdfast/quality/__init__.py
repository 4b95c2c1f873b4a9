"""Data quality checks and profiling for raw data, labels and features."""
