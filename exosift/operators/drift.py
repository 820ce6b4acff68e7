"""Data drift checks between training and serving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.operators.profile import aggregate_numeric_columns
from exosift.operators.reshape import melt_as_strings, reindex_by_column


def compare_numeric_stats(
    datasets: dict[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return ``column_name``, with ``<name>_missing_share`` and ``<name>_mean`` per dataset."""
    stats_dfs = [
        aggregate_numeric_columns(df, columns).selectExpr(
            "column_no",
            f"missing_count / (missing_count + value_count) AS {name}_missing_share",
            f"mean_value AS {name}_mean",
        )
        for name, df in datasets.items()
    ]
    comparison_df = reindex_by_column(stats_dfs[0], columns)
    for stats_df in stats_dfs[1:]:
        comparison_df = comparison_df.join(F.broadcast(stats_df), "column_no", "left")
    return comparison_df.drop("column_no")


def count_unseen_categories(
    training_df: DataFrame, serving_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count, per string column, the serving values that are absent from the training data.

    Returns ``column_name``, ``value_count``, ``unseen_count`` and ``unseen_distinct``. Both
    inputs are unioned and aggregated together, so a hot key shuffles only one row per task.
    """
    training_values_df = melt_as_strings(training_df, columns).withColumn(
        "served", F.lit(False)
    )
    serving_values_df = melt_as_strings(serving_df, columns).withColumn(
        "served", F.lit(True)
    )
    categories_df = (
        training_values_df.union(serving_values_df)
        .where("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(F.count_if("served").alias("uses"), F.bool_and("served").alias("unseen"))
    )
    totals_df = categories_df.groupBy("column_no").agg(
        F.sum("uses").alias("value_count"),
        F.sum(F.when(F.col("unseen"), F.col("uses"))).alias("unseen_count"),
        F.count_if("unseen").alias("unseen_distinct"),
    )
    count_columns = ["value_count", "unseen_count", "unseen_distinct"]
    return reindex_by_column(totals_df, columns, count_columns).drop("column_no")
