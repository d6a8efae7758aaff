"""Readers and writers for input tables, warehouse tables and scratch storage."""
