"""Data sources and sinks: Parquet tables, the warehouse, CSV and XLSX files."""
