"""Tests for physical plan properties that determine how well queries scale."""

import re

import pytest

from exosift.operators.categories import Vocabulary
from exosift.operators.splits import with_content_key
from exosift.plans import catalog, cleaning, evaluation, features, scoring, training
from exosift.plans.common import get_feed_topic, read_catalog
from exosift.sources.messages import decode
from tests.support import get_physical_plan, temporary_settings


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def count_columns_read(df):
    return re.search(r"ReadSchema: struct<(.*)>", get_physical_plan(df))[1].count(":")


@pytest.fixture(autouse=True)
def plans_in_full(spark):
    settings = {"spark.sql.maxMetadataStringLength": "100000"}
    with temporary_settings(spark, settings):
        yield


@pytest.mark.parametrize(
    "query, columns",
    [
        (training.train_test_split, 1),
        (training.assign_folds, 2),
        (scoring.predict_saved_forest, 16),
        (scoring.predict_saved_logistic, 16),
        (cleaning.fill_with_mean, 55),
        (features.assemble_features, 56),
        (catalog.preview_catalog, 97),
    ],
)
def test_row_wise_queries_prune_columns_and_do_not_shuffle(
    spark, sample_dir, query, columns
):
    result_df = query(spark, sample_dir)
    assert (count_shuffles(result_df), count_columns_read(result_df)) == (0, columns)


def test_metrics_use_single_shuffle(spark, sample_dir):
    assert count_shuffles(evaluation.weighted_metrics(spark, sample_dir)) == 1


def test_saved_models_are_compared_in_one_scan(spark, sample_dir):
    assert (
        get_physical_plan(scoring.compare_saved_models(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "LessThanOrEqual(row_id," in get_physical_plan(
        catalog.preview_catalog(spark, sample_dir)
    )
    filtered_df = cleaning.filter_outliers_approx(spark, sample_dir)
    assert "LessThanOrEqual(p_radius," in get_physical_plan(filtered_df)
    assert "EqualTo(topic,topic2)" in get_physical_plan(
        get_feed_topic(spark, sample_dir).read()
    )


def test_filter_on_decoded_fields_does_not_reparse_json(spark, sample_dir):
    decoded_df = decode(get_feed_topic(spark, sample_dir).read())
    filtered_df = decoded_df.where(
        "fault IS NULL AND p_year > 2000 AND p_radius < 2 AND p_name != ''"
    )
    # Expect two parses: the fast path, and a fallback that runs only for possibly malformed messages.
    assert [
        get_physical_plan(df).count("from_json") for df in (decoded_df, filtered_df)
    ] == [2, 2]


def test_encoding_does_not_shuffle_when_vocabularies_fit_broadcast_limit(
    spark, sample_dir
):
    encoded_df = features.index_categories(spark, sample_dir)
    assert (len(encoded_df.columns), count_shuffles(encoded_df)) == (1 + 18, 0)


def test_encoding_fitted_data_gets_hot_keys_from_vocabulary(spark, sample_dir):
    df = read_catalog(spark, sample_dir)
    encoded_df = Vocabulary.fit(df, ["p_name", "s_name"]).encode(
        df, "row_id", broadcast_bytes=0
    )
    # One scan for the rows and one for their category values, with no extra scan to recount frequencies.
    assert get_physical_plan(encoded_df).count("planet_catalog.parquet") == 2


def test_content_key_uses_single_shuffle(spark, sample_dir):
    df = read_catalog(spark, sample_dir).select("p_name", "p_radius")
    keyed_df = with_content_key(df, "row_id")
    assert len({row.row_id for row in keyed_df.collect()}) == df.count()
    final_plan = get_physical_plan(keyed_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"\bExchange ", final_plan)) == 1


@pytest.mark.parametrize(
    "query", [features.index_categories, features.preprocess_batch]
)
def test_encoding_avoids_single_partition_cross_joins_and_python_udfs(
    spark, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)
