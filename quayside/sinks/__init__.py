"""Data sinks: Parquet tables, a relational database and CSV exports for partners."""
