"""Feature engineering: categorical encoding, correlation pruning, selection and preprocessing."""

from pyspark.sql import DataFrame, SparkSession

from exosift.functions.sql import array
from exosift.jobs.prepare import fit_drop_list, fit_preparation, prepare_with_drop_list
from exosift.models.preparation import (
    Preparation,
    prepare_within_groups,
    scoring_fields,
)
from exosift.models.store import SavedModels
from exosift.operators.categories import Vocabulary, assign_codes, count_categories
from exosift.operators.columns import filter_labelled, to_double_array, select_by_role
from exosift.operators.fill import fill_constant
from exosift.operators.selection import (
    bucketize_by_quartile,
    rank_by_chi_square,
    build_ranking_table,
)
from exosift.plans.common import (
    CSV_LINE_TABLE,
    get_feed_topic,
    read_feed_records,
    read_catalog,
    read_table,
)
from exosift.schema import (
    CATALOG_FIELDS,
    KEY,
    LABEL,
    RECORD_FIELDS,
    feature_candidates,
    continuous_candidates,
    numeric_candidates,
    select_record_fields,
    categorical_candidates,
)
from exosift.sources.csv_archive import filter_data_lines
from exosift.sources.csv_export import cast_fields, parse_lines
from exosift.storage import materialize, scratch_path


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and frequency-ranked code of each value of each categorical feature."""
    catalog = read_catalog(spark, data_dir)
    counts = count_categories(catalog, categorical_candidates(dict(catalog.dtypes)))
    return assign_codes(counts.where("category IS NOT NULL"))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the catalog's categorical features as frequency-ranked codes."""
    categorical_df = select_by_role(read_catalog(spark, data_dir), "key", "categorical")
    return Vocabulary.fit(
        categorical_df, categorical_candidates(dict(categorical_df.dtypes))
    ).encode(categorical_df, KEY)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's label and numeric feature vector, filling missing values with 0."""
    catalog = read_catalog(spark, data_dir)
    numeric_columns = numeric_candidates(dict(catalog.dtypes))
    vector = to_double_array(numeric_columns).alias("features")
    return fill_constant(catalog, numeric_columns).select(KEY, LABEL, vector)


def prune_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a drop list of features whose absolute correlation with an earlier one exceeds 0.9."""
    return fit_drop_list(
        read_catalog(spark, data_dir), scratch_path(spark, "drop_list")
    )


def apply_saved_drop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the feed per batch, excluding columns in the drop list fitted on the catalog."""
    path = scratch_path(spark, "drop_list")
    fit_drop_list(read_catalog(spark, data_dir), path)
    return prepare_with_drop_list(get_feed_topic(spark, data_dir).read(), path)


def rank_features_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by a chi-square test of independence from the label and select the top 15."""
    labelled_df = filter_labelled(read_catalog(spark, data_dir))
    return build_ranking_table(
        spark,
        rank_by_chi_square(
            labelled_df, feature_candidates(dict(labelled_df.dtypes)), LABEL
        ),
    )


def rank_features_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank continuous features after quartile binning; near-unique values make poor categories."""
    labelled_df = filter_labelled(read_catalog(spark, data_dir))
    columns = continuous_candidates(dict(labelled_df.dtypes))
    return build_ranking_table(
        spark,
        rank_by_chi_square(bucketize_by_quartile(labelled_df, columns), columns, LABEL),
    )


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on the labelled rows, save it and return the feature table.

    Preprocessing covers imputation, encoding, correlation pruning and feature selection.
    """
    catalog = read_catalog(spark, data_dir)
    preprocessor = fit_preparation(catalog, scratch_path(spark, "preparation"))
    return preprocessor.feature_table(filter_labelled(catalog), KEY, [LABEL])


def apply_fitted_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on the catalog, save and reload it, then apply it to the CSV export."""
    path = scratch_path(spark, "preparation")
    fit_preparation(read_catalog(spark, data_dir), path)
    preprocessor = Preparation.load(spark, path)
    lines = filter_data_lines(
        read_table(spark, data_dir, CSV_LINE_TABLE, spread_by="line_id")
    )
    typed_df = cast_fields(
        parse_lines(lines),
        {name: CATALOG_FIELDS[name] for name in preprocessor.features},
    )
    return preprocessor.feature_table(typed_df, "line_id")


def preprocess_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess all feed batches at once, refitting imputation and encoding on each batch."""
    fields = scoring_fields()
    records = materialize(read_feed_records(spark, data_dir, fields), "records")
    return prepare_within_groups(records, fields, by="batch_no", row_key="message_id")


def apply_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact feature vector that the deployed models receive for each feed message."""
    spec = SavedModels(spark, data_dir).features()
    vector = array(spec.values(RECORD_FIELDS))
    records = read_feed_records(spark, data_dir, select_record_fields(spec.columns))
    return records.selectExpr("message_id", f"{vector} AS features")
