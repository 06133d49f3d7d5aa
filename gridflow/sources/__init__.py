"""Readers and writers for Parquet tables, CSV files, whole-file deliveries and exports."""
