"""Helpers for a data directory containing one Parquet file or directory per table."""

import math

from pyspark.sql import DataFrame

from exosift.storage import Location

_SMALL_INPUT_BYTES = 32 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def repartition_small_input(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition by `key` to increase parallelism when the input at `path` is small.

    Spark cannot split a Parquet row group, so a small file is usually scanned by a single task.
    Larger inputs, and those that already have enough files, are not shuffled.
    """
    spark = df.sparkSession
    num_files, size_bytes = Location(spark, path).usage()
    num_partitions = min(
        math.ceil(size_bytes / _MIN_BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_partitions, key)
        if num_partitions > num_files and size_bytes < _SMALL_INPUT_BYTES
        else df
    )
