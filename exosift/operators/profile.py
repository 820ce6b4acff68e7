"""Per-column statistics. Each takes one scan and shuffles one row per column per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.functions.sql import constant, quote
from exosift.operators.reshape import melt, melt_as_doubles, reindex_by_column
from exosift.schema import FLOATING_TYPES, INTEGRAL_TYPES, column_role

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def describe_columns(df: DataFrame) -> DataFrame:
    """List every column with its position, type and role, plus the table's ``row_count``."""
    metadata = [
        {
            "column_name": name,
            "column_no": position,
            "data_type": data_type,
            "column_role": column_role(name, data_type),
        }
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    row_type = "struct<column_name string, column_no int, data_type string, column_role string>"
    count_df = df.agg(F.count("*").alias("row_count"))
    return count_df.selectExpr(
        f"inline({constant(metadata, f'array<{row_type}>')})", "row_count"
    )


def count_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``null_count`` and ``nan_count`` for columns of any type."""
    types = dict(df.dtypes)

    def nan_flag_expr(name: str) -> str:
        is_nan = f"isnan({quote(name)})" if types[name] in FLOATING_TYPES else "false"
        return f"IF({quote(name)} IS NULL, NULL, {is_nan})"

    missing_df = melt(df, map(nan_flag_expr, columns)).where("value IS NOT FALSE")
    counts_df = missing_df.groupBy("column_no").agg(
        F.count_if(F.isnull("value")).alias("null_count"),
        F.count("value").alias("nan_count"),
    )
    return reindex_by_column(counts_df, columns, ["null_count", "nan_count"]).drop(
        "column_no"
    )


def aggregate_numeric_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Summarise numeric columns of batch or streaming data, per `by` group and ``column_no``.

    Missing values contribute only to ``missing_count``. The mean is clamped to [min, max], so
    floating-point error cannot make the mean of a constant column differ from its value.
    """
    min_value = F.min("value")
    max_value = F.max("value")
    return (
        melt_as_doubles(df, columns, by)
        .groupBy(*by, "column_no")
        .agg(
            F.count_if(F.isnull("value")).alias("missing_count"),
            F.count("value").alias("value_count"),
            F.least(F.greatest(F.avg("value"), min_value), max_value).alias(
                "mean_value"
            ),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
        )
    )


def summarize_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `aggregate_numeric_columns` output with ``column_name`` and ``fill_value`` added.

    The fill value is the mean, truncated toward zero for integer columns.
    """
    types = dict(df.dtypes)
    is_integral = constant(
        [types[name] in INTEGRAL_TYPES for name in columns], "array<boolean>"
    )
    fill_expr = f"IF({is_integral}[column_no], mean_value - mean_value % 1, mean_value) AS fill_value"
    summary_df = aggregate_numeric_columns(df, columns)
    reindexed_df = reindex_by_column(
        summary_df, columns, ["missing_count", "value_count"]
    )
    return reindexed_df.selectExpr("*", fill_expr)


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, the exact ``value_count`` and a HyperLogLog ``distinct_estimate``."""
    # Hash the values first, because the sketch would skip empty strings.
    hashes = (
        f"IF({quote(name)} IS NULL, NULL, xxhash64({quote(name)}))" for name in columns
    )
    sketch = F.hll_sketch_agg(F.col("value").cast("bigint"), _SKETCH_BITS)
    estimates_df = (
        melt(df, hashes)
        .groupBy("column_no")
        .agg(
            F.count("value").alias("value_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )
    count_columns = ["value_count", "distinct_estimate"]
    return reindex_by_column(estimates_df, columns, count_columns).drop("column_no")
