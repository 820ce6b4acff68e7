"""Classify planets by habitability on Spark, from CSV exports to a stream of predictions."""

__version__ = "0.1.0"
