"""Readers and writers for input tables, published tables, landing zone files and exports."""
