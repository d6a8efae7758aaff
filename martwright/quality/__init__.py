"""Data quality checks and profiling for the source extract and the mart."""
