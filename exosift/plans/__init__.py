"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each ``*_sql`` module holds DuckDB reference SQL for the queries in the corresponding Spark module.
The tests compare their results.
"""
