"""Readers for the incident exports: Parquet tables, uploaded CSV lines and CSV files."""
