"""Scans, sinks and file formats: CSV, Parquet, landed CSV lines, external tables and JDBC."""
