"""Feature selection using Pearson's chi-square test of independence from the label."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.functions.chi_square import survival_function
from exosift.functions.numbers import bucket_index
from exosift.functions.sql import double
from exosift.operators.columns import replace_columns
from exosift.operators.correlation import Correlations
from exosift.operators.quantiles import compute_quantiles
from exosift.operators.reshape import (
    melt_as_doubles,
    melt_as_strings,
    create_small_dataframe,
)

FEATURE_COUNT = 15

_MIN_P_VALUE = 1e-9

# Types that cast to double losslessly. Columns of other types are compared as strings.
_EXACT_AS_DOUBLE = ("tinyint", "smallint", "int", "float", "double")


class ChiSquareResult(NamedTuple):
    """The chi-square test result for one column."""

    column_name: str
    chi_square: float
    dof: int
    p_value: float

    @property
    def rank_key(self) -> tuple[float, float, str]:
        """Sort by p-value. On large tables most are 0, so chi-square / dof breaks ties."""
        reduced_chi_square = self.chi_square / self.dof if self.dof else 0.0
        return round(self.p_value, 9), -round(reduced_chi_square, 6), self.column_name


class FeatureSelection(NamedTuple):
    """The selected features and the columns dropped as redundant, each in column order."""

    features: list[str]
    dropped: list[str]


def rank_by_chi_square(
    df: DataFrame, columns: Sequence[str], label: str
) -> list[ChiSquareResult]:
    """Test each column against the label and return the results, most significant first.

    Every distinct value is a category, regardless of cardinality, and missing values form their
    own category. Categories are counted map-side and aggregated on the executors, so only one
    row per column is collected.
    """
    class_counts = dict(df.groupBy(label).count().collect())
    dtypes = dict(df.dtypes)
    numeric_columns = [name for name in columns if dtypes[name] in _EXACT_AS_DOUBLE]
    string_columns = [name for name in columns if dtypes[name] not in _EXACT_AS_DOUBLE]
    numeric_stats_df = _compute_chi_square_statistics(
        melt_as_doubles(df, numeric_columns, [label]), label, class_counts
    )
    string_stats_df = _compute_chi_square_statistics(
        melt_as_strings(df, string_columns, [label]), label, class_counts
    )
    stats_df = numeric_stats_df.union(
        string_stats_df.withColumn(
            "column_no", F.col("column_no") + len(numeric_columns)
        )
    )
    stats_by_column = {
        column_no: (category_count, total)
        for column_no, category_count, total in stats_df.collect()
    }

    results = []
    for column_no, name in enumerate(numeric_columns + string_columns):
        category_count, statistic = stats_by_column.get(column_no, (1, 0.0))
        dof = (category_count - 1) * (len(class_counts) - 1)
        p_value = survival_function(statistic, dof)
        p_value = p_value if p_value >= _MIN_P_VALUE else 0.0
        results.append(ChiSquareResult(name, statistic if dof else 0.0, dof, p_value))
    return sorted(results, key=lambda result: result.rank_key)


def _compute_chi_square_statistics(
    melted_df: DataFrame, label: str, class_counts: dict
) -> DataFrame:
    """Return the category count and chi-square statistic for each ``column_no``."""
    row_count = sum(class_counts.values())
    deviation = F.lit(0.0)
    for class_value, class_count in class_counts.items():
        observed = F.count_if(F.col(label).eqNullSafe(class_value))
        expected = F.expr(f"count(*) * {double(class_count)} / {double(row_count)}")
        deviation += (observed - expected) * (observed - expected) / expected
    categories_df = melted_df.groupBy("column_no", "value").agg(
        deviation.alias("deviation")
    )
    return categories_df.groupBy("column_no").agg(F.count("*"), F.sum("deviation"))


def build_ranking_table(
    spark: SparkSession, ranking: Sequence[ChiSquareResult], top_k: int = FEATURE_COUNT
) -> DataFrame:
    """Build a DataFrame with a one-based ``feature_rank`` and the first `top_k` rows ``selected``."""
    fields = {
        "column_name": "string",
        "chi_square": "double",
        "dof": "bigint",
        "p_value": "double",
        "feature_rank": "int",
        "selected": "boolean",
    }
    rows = [
        (*result, rank, rank <= top_k) for rank, result in enumerate(ranking, start=1)
    ]
    return create_small_dataframe(spark, rows, fields)


def bucketize_by_quartile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value with its bucket index (0-3): the number of column quartiles below it."""
    quartiles = compute_quantiles(df, columns, [0.25, 0.5, 0.75])
    return replace_columns(
        df,
        {
            name: bucket_index(name, boundaries.values)
            for name, boundaries in quartiles.items()
        },
    )


def select_features(
    imputed_df: DataFrame,
    correlations: Correlations,
    label: str,
    top_k: int = FEATURE_COUNT,
) -> FeatureSelection:
    """Drop redundant correlated columns, then select the `top_k` of the rest by chi-square rank.

    String columns in `imputed_df` need not be encoded, since encoding only relabels categories.
    """
    dropped = [
        result.column_name for result in correlations.find_redundant() if result.dropped
    ]
    remaining = [name for name in correlations.columns if name not in dropped]
    selected = {
        result.column_name
        for result in rank_by_chi_square(imputed_df, remaining, label)[:top_k]
    }
    return FeatureSelection([name for name in remaining if name in selected], dropped)
