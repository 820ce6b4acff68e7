"""Readers and writers: Parquet datasets, CSV exports, message topics and catalog tables."""
