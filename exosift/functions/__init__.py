"""Spark SQL expression builders and small scalar helpers."""
