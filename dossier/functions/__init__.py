"""Column expressions: JSON access, text analysis and metrics."""
