"""Data sources: Parquet tables, landing folders and the CSV files they contain."""
