"""Data sources and sinks: source tables, lake tables, warehouses and scratch storage."""
