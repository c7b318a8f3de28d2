"""Keep a wide, searchable table in sync with a source of JSON profile documents, using Spark."""

__version__ = "0.1.0"
