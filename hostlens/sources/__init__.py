"""Readers and writers for log files, rating files, Parquet tables and factor models."""
