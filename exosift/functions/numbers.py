"""Expressions over numeric columns. A value is *missing* if it is null or NaN."""

from collections.abc import Sequence

from exosift.functions.sql import array, double, quote
from exosift.schema import FLOATING_TYPES


def as_double(name: str) -> str:
    """Cast the column to double, preserving null and NaN."""
    return f"CAST({quote(name)} AS DOUBLE)"


def double_or_null(name: str) -> str:
    """Cast the column to double, replacing NaN with null."""
    return f"nanvl({as_double(name)}, NULL)"


def fill_missing(name: str, data_type: str, fill_expr: str) -> str:
    """Replace missing values with `fill_expr`, preserving the column's type.

    For integer columns, the fill value is truncated toward zero.
    """
    value = double_or_null(name) if data_type in FLOATING_TYPES else quote(name)
    return f"coalesce(CAST({value} AS {data_type}), CAST({fill_expr} AS {data_type}))"


def bucket_index(name: str, splits: Sequence[float | None]) -> str:
    """Return the number of splits strictly below the column's value, or null if it is missing."""
    return " + ".join(
        f"CAST({double_or_null(name)} > {double(split)} AS INT)" for split in splits
    )


def argmax(values: Sequence[str]) -> str:
    """Return the zero-based index of the largest expression, using the lowest index on ties."""
    return (
        f"CAST(array_position({array(values)}, array_max({array(values)})) - 1 AS INT)"
    )
