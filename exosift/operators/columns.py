"""Column selection, casting and packing. None of these operations shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exosift.functions.numbers import as_double
from exosift.functions.sql import array, quote
from exosift.schema import (
    CLASSES,
    ERROR_BAR_MARKER,
    LABEL,
    UNUSED_COLUMNS,
    Fields,
    column_role,
)


def drop_unused(
    df: DataFrame,
    columns: Iterable[str] = UNUSED_COLUMNS,
    substring: str = ERROR_BAR_MARKER,
) -> DataFrame:
    """Drop the given columns, if present, and any column whose name contains `substring`."""
    return df.drop(*columns, *(name for name in df.columns if substring in name))


def select_by_role(df: DataFrame, *roles: str) -> DataFrame:
    """Select the columns that have one of the given roles (see `schema.column_role`)."""
    return df.selectExpr(
        *(
            quote(name)
            for name, data_type in df.dtypes
            if column_role(name, data_type) in roles
        )
    )


def replace_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Set columns to SQL expressions. Existing columns keep their order; new ones are appended."""
    projection = {name: quote(name) for name in df.columns} | expressions
    return df.selectExpr(
        *(f"{expr} AS {quote(name)}" for name, expr in projection.items())
    )


def cast_columns(df: DataFrame, types: Fields) -> DataFrame:
    """Cast columns to the given types, preserving nulls."""
    casts = {
        name: f"CAST({quote(name)} AS {data_type})" for name, data_type in types.items()
    }
    return replace_columns(df, casts)


def to_double_array(columns: Sequence[str]) -> Column:
    """Pack numeric columns into one array of doubles, preserving nulls and NaNs."""
    return F.expr(array(map(as_double, columns)))


def to_string_array(columns: Sequence[str]) -> Column:
    """Pack string columns into one array, preserving nulls."""
    return F.expr(array(map(quote, columns)))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep the rows whose label is one of the known classes."""
    return df.where(F.col(LABEL).isin(*CLASSES))


def preview(df: DataFrame, key: str, rows: int = 20) -> DataFrame:
    """Return the first rows ordered by `key`, which must be non-null.

    The key is scanned alone first to find a cutoff, so the full scan can skip most row groups.
    """
    lowest_keys = df.select(key).orderBy(key).take(rows)
    filtered_df = df.where(F.col(key) <= lowest_keys[-1][key]) if lowest_keys else df
    return filtered_df.orderBy(key).limit(rows)
