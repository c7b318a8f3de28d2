"""Structured Streaming jobs that consume the change feed or a landing folder."""
