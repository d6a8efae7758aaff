"""Read, validate and inspect landed sales CSV files before a load."""
