"""Readers and writers: Parquet extracts, landed CSV records, CSV files and JDBC."""
