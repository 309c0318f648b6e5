"""Readers and writers for input tables, landing zones, CSV files and warehouse tables."""
