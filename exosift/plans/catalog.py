"""Catalog profiling queries: schema, missing values, means and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.models.training import MAX_BINS
from exosift.operators.columns import (
    cast_columns,
    drop_unused,
    preview,
    to_string_array,
)
from exosift.operators.correlation import compute_correlations
from exosift.operators.fill import compute_mean_fill_values
from exosift.operators.profile import (
    count_missing,
    describe_columns,
    estimate_distinct,
    summarize_numeric_columns,
)
from exosift.plans.common import pack_extra_columns, read_catalog
from exosift.schema import (
    KEY,
    LABEL,
    RECORD_FIELDS,
    feature_candidates,
    numeric_candidates,
    categorical_candidates,
)


def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog's columns with their types and roles, and its row count."""
    return describe_columns(read_catalog(spark, data_dir))


def preview_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows by ID, packing columns outside the record schema into two arrays."""
    preview_df = preview(read_catalog(spark, data_dir), KEY)
    return preview_df.select(KEY, *RECORD_FIELDS, *pack_extra_columns())


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unused columns and pack the remaining categorical columns into one array."""
    pruned_df = drop_unused(read_catalog(spark, data_dir))
    categorical_columns = categorical_candidates(dict(pruned_df.dtypes))
    return pruned_df.withColumn("texts", to_string_array(categorical_columns)).drop(
        *categorical_columns
    )


def cast_for_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's update date to string and its label to float."""
    records_df = read_catalog(spark, data_dir).selectExpr(KEY, *RECORD_FIELDS)
    return cast_columns(records_df, {"p_update": "string", LABEL: "float"})


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs separately for each candidate feature, the update date and the label."""
    catalog = read_catalog(spark, data_dir)
    return count_missing(
        catalog, [*feature_candidates(dict(catalog.dtypes)), "p_update", LABEL]
    )


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and imputation value of each numeric candidate feature."""
    catalog = read_catalog(spark, data_dir)
    summary_df = summarize_numeric_columns(
        catalog, numeric_candidates(dict(catalog.dtypes))
    )
    return summary_df.select("column_name", "value_count", "mean_value", "fill_value")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of every ordered pair of mean-imputed numeric candidates."""
    catalog = read_catalog(spark, data_dir)
    numeric_columns = numeric_candidates(dict(catalog.dtypes))
    return compute_correlations(
        catalog, numeric_columns, compute_mean_fill_values(catalog, numeric_columns)
    ).pairs(spark)


def category_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical candidate's cardinality, and flag it if too high for a tree model.

    Null and unseen values also need a bin, so a cardinality of `MAX_BINS` is already too high.
    """
    catalog = read_catalog(spark, data_dir)
    estimates_df = estimate_distinct(
        catalog, categorical_candidates(dict(catalog.dtypes))
    )
    return estimates_df.withColumn("too_wide", F.col("distinct_estimate") >= MAX_BINS)
