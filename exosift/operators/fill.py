"""Imputation of missing values (null and NaN) in numeric columns.

Fill values are computed once per column and applied as literals, so they work for both batch and
streaming DataFrames. An entirely missing column has a fill value of None and stays null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.functions.numbers import fill_missing
from exosift.functions.sql import double, quote
from exosift.operators.columns import replace_columns
from exosift.operators.joins import BROADCAST_BYTES, salted_join
from exosift.operators.profile import aggregate_numeric_columns
from exosift.operators.quantiles import compute_quantiles
from exosift.schema import INTEGRAL_TYPES
from exosift.storage import materialize

FillValues = Mapping[str, float | None]

IMPUTED_SUFFIX = "_imputed"

_BYTES_PER_MEAN = 8
_BYTES_PER_GROUP = 64


def compute_mean_fill_values(
    df: DataFrame, columns: Sequence[str], default: float | None = None
) -> FillValues:
    """Compute each column's mean, truncated toward zero for integer types; `default` if none."""
    types = dict(df.dtypes)
    fill_values = dict.fromkeys(columns, default)
    for column_no, mean in _compute_means(df, columns).dropna().collect():
        name = columns[column_no]
        fill_values[name] = float(int(mean)) if types[name] in INTEGRAL_TYPES else mean
    return fill_values


def compute_median_fill_values(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute each column's exact lower median."""
    medians = compute_quantiles(df, columns, [0.5])
    return {name: median.values[0] for name, median in medians.items()}


def fill_gaps(df: DataFrame, fill_values: FillValues, suffix: str = "") -> DataFrame:
    """Impute missing values in the original columns or, given a `suffix`, in new copies."""
    types = dict(df.dtypes)
    return replace_columns(
        df,
        {
            name + suffix: fill_missing(name, types[name], double(value))
            for name, value in fill_values.items()
        },
    )


def fill_constant(
    df: DataFrame, columns: Sequence[str], value: float = 0.0
) -> DataFrame:
    """Fill missing values in the given columns with a constant."""
    return fill_gaps(df, dict.fromkeys(columns, value))


def fill_with_group_means(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    row_key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Fill missing values with the mean of the row's `by` group, or 0 if it has no values.

    The table of means grows with the number of groups, so its size is estimated and a salted
    join is used if it is too large to broadcast.
    """
    means_expr = (
        "sort_array(collect_list(struct(column_no, mean_value))).mean_value AS _means"
    )
    means_df = materialize(
        _compute_means(df, columns, by).groupBy(*by).agg(F.expr(means_expr)), "means"
    )
    size_bytes = means_df.count() * (_BYTES_PER_GROUP + _BYTES_PER_MEAN * len(columns))
    if size_bytes <= broadcast_bytes:
        joined_df = df.join(F.broadcast(means_df), list(by), "left")
    else:
        joined_df = salted_join(df, means_df, by, row_key)
    types = dict(df.dtypes)
    fill_exprs = {
        name: fill_missing(name, types[name], f"coalesce(_means[{column_no}], 0)")
        for column_no, name in enumerate(columns)
    }
    return replace_columns(joined_df, fill_exprs).selectExpr(*map(quote, df.columns))


def _compute_means(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return aggregate_numeric_columns(df, columns, by).select(
        *by, "column_no", "mean_value"
    )
