"""I/O for CSV files, Parquet tables, SQL databases and scratch space."""
