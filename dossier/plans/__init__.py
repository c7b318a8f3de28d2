"""Batch jobs. Each job takes storage paths, processes the data and publishes its result atomically."""
