"""Check that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import itertools
from concurrent.futures import ThreadPoolExecutor

import pytest

from exosift.plans import (
    catalog,
    catalog_sql,
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    messages,
    messages_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table, run_sql

SQL_BY_QUERY = {
    exports.infer_csv_schema: exports_sql.INFERRED_TYPES_SQL,
    exports.audit_csv_files: exports_sql.LINE_COUNTS_SQL,
    exports.load_csv_validated: exports_sql.ACCEPTED_ROWS_SQL,
    exports.publish_and_score_csv: exports_sql.EXPORT_PREDICTIONS_SQL,
    messages.decode_payloads: messages_sql.PAYLOAD_TEXTS_SQL,
    messages.audit_message_fields: messages_sql.FIELD_AUDIT_SQL,
    messages.unknown_message_keys: messages_sql.UNKNOWN_KEYS_SQL,
    messages.training_serving_skew: messages_sql.NUMERIC_DRIFT_SQL,
    messages.unseen_category_counts: messages_sql.UNSEEN_CATEGORIES_SQL,
    catalog.profile_catalog: catalog_sql.COLUMN_PROFILE_SQL,
    catalog.preview_catalog: catalog_sql.FIRST_ROWS_SQL,
    catalog.drop_unused_columns: catalog_sql.USED_COLUMNS_SQL,
    catalog.cast_for_transport: catalog_sql.TRANSPORT_RECORDS_SQL,
    catalog.null_counts: catalog_sql.MISSING_COUNTS_SQL,
    catalog.column_means: catalog_sql.MEANS_AND_FILL_VALUES_SQL,
    catalog.correlation_matrix: catalog_sql.CORRELATIONS_SQL,
    cleaning.fill_with_mean: cleaning_sql.MEAN_FILLED_SQL,
    cleaning.fill_with_zero: cleaning_sql.ZERO_FILLED_SQL,
    cleaning.impute_mean_copies: cleaning_sql.MEAN_IMPUTED_COLUMNS_SQL,
    cleaning.impute_median_copies: cleaning_sql.MEDIAN_IMPUTED_COLUMNS_SQL,
    cleaning.quartiles_exact: cleaning_sql.EXACT_QUARTILES_SQL,
    cleaning.filter_outliers: cleaning_sql.ROWS_WITHIN_BOUNDS_SQL,
    cleaning.outlier_loss_by_column: cleaning_sql.OUTLIER_COUNTS_SQL,
    features.category_vocabulary: features_sql.VOCABULARY_SQL,
    features.index_categories: features_sql.ENCODED_CATEGORIES_SQL,
    features.assemble_features: features_sql.NUMERIC_VECTORS_SQL,
    features.prune_correlated: features_sql.REDUNDANT_CANDIDATES_SQL,
    features.apply_saved_drop_list: features_sql.BATCHES_WITHOUT_REDUNDANT_COLUMNS_SQL,
    features.rank_features_chi_square: features_sql.RANKING_BY_VALUE_SQL,
    features.rank_features_by_quartile: features_sql.RANKING_BY_QUARTILE_SQL,
    features.fit_preprocessor: features_sql.CATALOG_FEATURE_TABLE_SQL,
    features.apply_fitted_preprocessor: features_sql.EXPORT_FEATURE_TABLE_SQL,
    features.preprocess_batch: features_sql.PREPARED_BATCHES_SQL,
    features.apply_saved_features: features_sql.MESSAGE_VECTORS_SQL,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX_SQL,
    evaluation.rank_models_by_accuracy: evaluation_sql.ACCURACY_RANKS_SQL,
    evaluation.per_class_metrics: evaluation_sql.CLASS_METRICS_SQL,
    evaluation.weighted_metrics: evaluation_sql.WEIGHTED_METRICS_SQL,
    evaluation.pick_best_setting: evaluation_sql.HYPERPARAMETER_SCORES_SQL,
    scoring.score_catalog_to_table: scoring_sql.TREE_PREDICTIONS_SQL,
    scoring.predict_saved_forest: scoring_sql.FOREST_PREDICTIONS_SQL,
    scoring.predict_saved_logistic: scoring_sql.LOGISTIC_PREDICTIONS_SQL,
    scoring.compare_saved_models: scoring_sql.SAVED_MODEL_COMPARISON_SQL,
    scoring.compare_scoring_modes: scoring_sql.REFIT_CHANGES_SQL,
    streams.decode_record_stream: streams_sql.DECODED_RECORDS_SQL,
    streams.append_stream_to_existing_table: streams_sql.CATALOG_AND_FEED_RECORDS_SQL,
    streams.append_stream_to_partitioned_table: streams_sql.RECORDS_BY_YEAR_PARTITION_SQL,
    streams.quarantine_bad_messages: streams_sql.MALFORMED_MESSAGES_SQL,
    streams.preprocess_stream_prefitted: streams_sql.PREPARED_WITH_CATALOG_CODES_SQL,
    streams.score_stream_to_table: streams_sql.SCORED_RECORDS_SQL,
    streams.score_live_topic: streams_sql.SCORED_RECORDS_SQL,
    streams.score_with_imported_tree: streams_sql.IMPORTED_TREE_PREDICTIONS_SQL,
    streams.score_stream_refit_per_batch: streams_sql.REFITTED_PREDICTIONS_SQL,
    streams.score_stream_without_replays: streams_sql.DEDUPLICATED_PREDICTIONS_SQL,
    streams.upsert_latest_predictions: streams_sql.LATEST_PREDICTIONS_SQL,
    streams.stream_confusion_matrix: streams_sql.FEED_CONFUSION_MATRIX_SQL,
    streams.stream_hourly_predictions: streams_sql.HOURLY_PREDICTIONS_SQL,
    streams.stream_running_means: streams_sql.FEED_MEANS_SQL,
    streams.stream_category_codes: streams_sql.FEED_VOCABULARY_SQL,
}

# Queries that must handle empty input, in most cases by still returning one row per column.
EMPTY_TABLE_QUERIES = [
    catalog.null_counts,
    catalog.column_means,
    catalog.correlation_matrix,
    catalog.preview_catalog,
    cleaning.outlier_loss_by_column,
    exports.infer_csv_schema,
    exports.load_csv_validated,
    features.fit_preprocessor,
    features.rank_features_by_quartile,
    messages.training_serving_skew,
    scoring.compare_saved_models,
    streams.stream_running_means,
]

CASES = [
    *itertools.product(["sample_dir", "awkward_dir"], SQL_BY_QUERY),
    *itertools.product(["empty_dir"], EMPTY_TABLE_QUERIES),
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases in a thread pool, since each uses only one core on small inputs."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            fixture_name, query = (
                item.callspec.params["folder"],
                item.callspec.params["query"],
            )
            futures[fixture_name, query] = pool.submit(
                run_query, query, request.getfixturevalue(fixture_name)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder, query", CASES)
def test_query_matches_reference_sql(results, request, folder, query):
    expected = run_sql(SQL_BY_QUERY[query], request.getfixturevalue(folder))
    assert_same_table(results[folder, query].result(), expected)
