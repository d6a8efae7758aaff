"""Data mart maintenance: incremental loads, merges and repairs."""
