"""DuckDB reference SQL for the CSV round trip."""

EXPORT_CSV = "SELECT * FROM profiles_flat"
