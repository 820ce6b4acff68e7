"""Outlier detection with bounds based on the interquartile range (IQR).

All bounds are computed before any row is removed, so column order does not matter.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exosift.functions.sql import constant, double, quote
from exosift.operators.quantiles import Quantiles
from exosift.operators.reshape import melt_as_doubles, reindex_by_column


class OutlierBounds(NamedTuple):
    """A column's inclusive lower and upper bounds. Both are None if it has no values."""

    low: float | None
    high: float | None


def compute_iqr_bounds(
    quartiles: Mapping[str, Quantiles], multiplier: float = 1.5
) -> dict[str, OutlierBounds]:
    """Compute each column's bounds at `multiplier` times the IQR below Q1 and above Q3."""
    bounds = {}
    for name, (value_count, (q1, q3)) in quartiles.items():
        if value_count:
            bounds[name] = OutlierBounds(
                q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
            )
        else:
            bounds[name] = OutlierBounds(None, None)
    return bounds


def within_bounds(bounds: Mapping[str, OutlierBounds]) -> Column:
    """Return a condition that is true only where every column is within its bounds.

    Missing values do not pass. Simple comparisons allow predicate pushdown to a Parquet scan.
    """
    predicates = [
        f"{quote(name)} >= {double(low)} AND {quote(name)} <= {double(high)}"
        for name, (low, high) in bounds.items()
    ]
    return F.expr(" AND ".join(predicates) or "true")


def count_outliers_by_column(
    df: DataFrame, bounds: Mapping[str, OutlierBounds], valued: Column
) -> DataFrame:
    """Count the rows outside each column's bounds, independently of the other columns.

    Returns ``column_name``, ``low_fence``, ``high_fence``, ``below_count``, ``above_count`` and
    ``valued_count``, the number of outlier rows that satisfy the `valued` condition.
    """
    columns = list(bounds)
    low = (
        constant([bound.low for bound in bounds.values()], "array<double>")
        + "[column_no]"
    )
    high = (
        constant([bound.high for bound in bounds.values()], "array<double>")
        + "[column_no]"
    )
    outlier_counts_df = (
        melt_as_doubles(df.withColumn("_valued", valued), columns, ["_valued"])
        .selectExpr("*", f"value < {low} AS below", f"value > {high} AS above")
        .where("below OR above")
        .groupBy("column_no")
        .agg(
            F.count_if("below").alias("below_count"),
            F.count_if("above").alias("above_count"),
            F.count_if("_valued").alias("valued_count"),
        )
    )
    count_columns = ["below_count", "above_count", "valued_count"]
    return reindex_by_column(outlier_counts_df, columns, count_columns).selectExpr(
        "column_name", f"{low} AS low_fence", f"{high} AS high_fence", *count_columns
    )
