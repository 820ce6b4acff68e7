"""Cleaning queries for the catalog's numeric columns: imputation, quartiles and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.operators.columns import to_double_array, select_by_role, to_string_array
from exosift.operators.fill import (
    IMPUTED_SUFFIX,
    FillValues,
    fill_constant,
    fill_gaps,
    compute_mean_fill_values,
    compute_median_fill_values,
)
from exosift.operators.outliers import (
    compute_iqr_bounds,
    within_bounds,
    count_outliers_by_column,
)
from exosift.operators.quantiles import compute_quantiles, build_quartile_table
from exosift.plans.common import read_catalog
from exosift.schema import (
    KEY,
    LABEL,
    RECORD_FIELDS,
    continuous_candidates,
    numeric_candidates,
    categorical_candidates,
)

RANK_ERROR = 0.05


def fill_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in each numeric candidate feature with the column mean."""
    catalog, numeric_columns = _read_catalog_and_numeric_columns(spark, data_dir)
    return fill_gaps(
        select_by_role(catalog, "key", "numeric"),
        compute_mean_fill_values(catalog, numeric_columns),
    )


def fill_with_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values with 0 so every row can be scored. Strings are not filled."""
    catalog, numeric_columns = _read_catalog_and_numeric_columns(spark, data_dir)
    packed_df = catalog.withColumn(
        "texts", to_string_array(categorical_candidates(dict(catalog.dtypes)))
    )
    return fill_constant(
        packed_df.selectExpr(KEY, *numeric_columns, "texts"), numeric_columns
    )


def impute_mean_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a mean-imputed copy of each numeric candidate, plus an array of the original values."""
    catalog, numeric_columns = _read_catalog_and_numeric_columns(spark, data_dir)
    return _with_imputed_columns(
        catalog, compute_mean_fill_values(catalog, numeric_columns)
    )


def impute_median_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median-imputed copies, for columns whose long tails distort the mean."""
    catalog, numeric_columns = _read_catalog_and_numeric_columns(spark, data_dir)
    return _with_imputed_columns(
        catalog, compute_median_fill_values(catalog, numeric_columns)
    )


def quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and interquartile range of each numeric candidate feature."""
    return build_quartile_table(
        spark, compute_quantiles(*_read_catalog_and_numeric_columns(spark, data_dir))
    )


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `quartiles_exact` in fewer scans, with a rank error of at most 5%."""
    catalog, numeric_columns = _read_catalog_and_numeric_columns(spark, data_dir)
    return build_quartile_table(
        spark, compute_quantiles(catalog, numeric_columns, rank_error=RANK_ERROR)
    )


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute with column means, then keep the planets within every column's exact IQR bounds.

    Columns whose values are all missing are skipped.
    """
    catalog, numeric_columns = _read_catalog_and_numeric_columns(spark, data_dir)
    fills = {
        name: value
        for name, value in compute_mean_fill_values(catalog, numeric_columns).items()
        if value is not None
    }
    imputed_df = fill_gaps(catalog, fills)
    bounds = compute_iqr_bounds(compute_quantiles(imputed_df, list(fills)))
    return imputed_df.where(within_bounds(bounds)).select(KEY, "p_name", LABEL)


def filter_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep planets whose continuous record fields are all present and within approximate IQR bounds."""
    catalog = read_catalog(spark, data_dir)
    bounds = compute_iqr_bounds(
        compute_quantiles(
            catalog, continuous_candidates(RECORD_FIELDS), rank_error=RANK_ERROR
        )
    )
    return catalog.where(within_bounds(bounds)).select(KEY, "p_name", LABEL)


def outlier_loss_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the planets, and the habitable ones, that each column's IQR bounds would remove."""
    catalog, numeric_columns = _read_catalog_and_numeric_columns(spark, data_dir)
    bounds = compute_iqr_bounds(compute_quantiles(catalog, numeric_columns))
    outlier_counts_df = count_outliers_by_column(
        catalog, bounds, valued=F.col(LABEL).isin(1, 2)
    )
    return outlier_counts_df.withColumnRenamed("valued_count", "habitable_outside")


def _read_catalog_and_numeric_columns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    catalog = read_catalog(spark, data_dir)
    return catalog, numeric_candidates(dict(catalog.dtypes))


def _with_imputed_columns(catalog: DataFrame, fills: FillValues) -> DataFrame:
    packed_df = catalog.withColumn("measured", to_double_array(list(fills)))
    imputed_columns = [name + IMPUTED_SUFFIX for name in fills]
    return fill_gaps(packed_df, fills, IMPUTED_SUFFIX).selectExpr(
        KEY, "measured", *imputed_columns
    )
