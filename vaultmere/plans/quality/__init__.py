"""Data quality checks, profiling and reconciliation."""
