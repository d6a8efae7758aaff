"""Structured Streaming loads that recover from restarts and never drop late-arriving data."""
