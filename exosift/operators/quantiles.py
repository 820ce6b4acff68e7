"""Exact and approximate quantiles of many columns at once, without sorting the data.

The quantile for a fraction f of n values is the value at rank ceil(f * n) in ascending order.
No interpolation is applied, and missing values are ignored.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from exosift.functions.sql import array, double
from exosift.operators.reshape import melt_as_doubles, create_small_dataframe

OUTER_QUARTILES = (0.25, 0.75)

# 64 buckets per power of two. The offset exceeds the exponent of every double, so the
# bucket index has the sign of the value and is monotonically non-decreasing.
_COARSE_BUCKET = (
    "CAST(sign(value) * (least(log2(abs(value)), 1025) + 1100) * 64 AS INT)"
)
_FINE_BUCKET = "CAST((value - low) / (high - low) * 65536 AS INT)"

# Search interval for a quantile: the target has rank `place` among the values in [`low`, `high`].
_BRACKET_SCHEMA = {
    "column_no": "int",
    "fraction": "double",
    "value_count": "bigint",
    "place": "bigint",
    "low": "double",
    "high": "double",
}


class Quantiles(NamedTuple):
    """A column's non-missing value count and its quantiles, which are None if the count is 0."""

    value_count: int
    values: tuple[float | None, ...]


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float] = OUTER_QUARTILES,
    rank_error: float = 0.0,
) -> dict[str, Quantiles]:
    """Compute exact quantiles, or approximations within `rank_error` * n ranks of them.

    The first scan builds a logarithmic histogram, which brackets every quantile. Each later
    scan splits the unresolved brackets into 65,536 buckets, until a bracket holds one distinct
    value or is within the error. This takes at most five scans; in practice two or three for exact
    results, and one for approximations. Only bucket counts are shuffled, and their number is
    bounded by the precision of a double, regardless of data size or skew.
    """
    spark = df.sparkSession
    melted_df = melt_as_doubles(df, columns).where("value IS NOT NULL")
    brackets = _collect_quantile_brackets(
        _histogram(melted_df, ["column_no"], _COARSE_BUCKET)
        .withColumn("value_count", F.sum("size").over(Window.partitionBy("column_no")))
        .selectExpr("*", f"explode({array(map(double, fractions))}) AS fraction")
        .selectExpr("*", "greatest(ceil(fraction * value_count), 1) AS place")
    )
    value_counts = {bracket.column_no: bracket.value_count for bracket in brackets}
    estimates = {}
    while True:
        estimates |= {
            (bracket.column_no, bracket.fraction): bracket.low for bracket in brackets
        }
        unresolved = {
            bracket
            for bracket in brackets
            if bracket.low < bracket.high
            and bracket.place - 1 > rank_error * bracket.value_count
        }
        if not unresolved:
            break
        joined_df = melted_df.join(
            F.broadcast(create_small_dataframe(spark, unresolved, _BRACKET_SCHEMA)),
            "column_no",
        )
        group_columns = ["column_no", "fraction", "value_count", "place"]
        histogram_df = _histogram(
            joined_df.where("value BETWEEN low AND high"), group_columns, _FINE_BUCKET
        )
        brackets = _collect_quantile_brackets(histogram_df)
    return {
        name: Quantiles(
            value_counts.get(i, 0),
            tuple(estimates.get((i, fraction)) for fraction in fractions),
        )
        for i, name in enumerate(columns)
    }


def _histogram(
    melted_df: DataFrame, group_columns: Sequence[str], bucket_expr: str
) -> DataFrame:
    """Return each bucket's ``size``, its min and max, and the count of values ``below`` it."""
    buckets_df = melted_df.groupBy(
        *group_columns, F.expr(bucket_expr).alias("bucket")
    ).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*group_columns).orderBy("bucket")
    )
    return buckets_df.withColumn("below", cumulative_count - F.col("size"))


def _collect_quantile_brackets(histogram_df: DataFrame) -> list[Row]:
    """Collect the bucket containing the target rank for each column and fraction."""
    relative_rank_df = histogram_df.withColumn("place", F.expr("place - below"))
    return (
        relative_rank_df.where("place BETWEEN 1 AND size")
        .select(*_BRACKET_SCHEMA)
        .collect()
    )


def build_quartile_table(
    spark: SparkSession, quartiles: Mapping[str, Quantiles]
) -> DataFrame:
    """Build a DataFrame of ``column_name``, ``value_count``, ``q1``, ``q3`` and ``iqr``."""
    rows = [
        (name, result.value_count, *result.values) for name, result in quartiles.items()
    ]
    fields = {
        "column_name": "string",
        "value_count": "bigint",
        "q1": "double",
        "q3": "double",
    }
    return create_small_dataframe(spark, rows, fields).selectExpr("*", "q3 - q1 AS iqr")
