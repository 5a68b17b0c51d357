"""Sources and sinks: Parquet tables, delivered CSV extracts, layer tables and views."""
