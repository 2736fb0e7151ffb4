"""Data sources: Parquet tables, a directory of CSV exports, and uploaded CSV files."""
