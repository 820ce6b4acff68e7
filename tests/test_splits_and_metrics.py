"""Tests for deterministic data splits and metric parity with MLlib."""

import math
import random
from collections import Counter

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from exosift.operators.metrics import (
    compute_class_metrics,
    compute_confusion_matrices,
    with_overall_metrics,
)
from exosift.operators.splits import with_content_key, with_folds, with_split
from exosift.plans import training
from exosift.storage import materialize
from tests.support import make_df, read_rows

PREDICTION_LABEL_SCHEMA = "prediction double, p_habitable double"


def assert_test_split_ratio(splits):
    assert abs(splits.count("test") - len(splits) / 5) <= 2 * math.sqrt(len(splits))


def test_splits_and_folds_are_independent_of_partitioning(spark):
    def collect_assignments(input_df, seed=42):
        return sorted(with_folds(with_split(input_df, "id", seed=seed), "id").collect())

    df = spark.range(2000)
    assert (
        collect_assignments(df.coalesce(1))
        == collect_assignments(df.repartition(7))
        != collect_assignments(df, seed=43)
    )


def test_splits_folds_and_class_counts_are_proportional_and_consistent(
    spark, sample_dir
):
    label_by_id = {
        row["row_id"]: row["p_habitable"]
        for row in read_rows(sample_dir, "planet_catalog")
    }
    split_by_id = dict(sorted(training.train_test_split(spark, sample_dir).collect()))
    assert split_by_id.keys() == label_by_id.keys()
    assert_test_split_ratio(list(split_by_id.values())[: len(split_by_id) // 2])

    fold_rows = training.assign_folds(spark, sample_dir).collect()
    assert all(row.split == split_by_id[row.row_id] for row in fold_rows)
    assert all((row.fold_no is None) == (row.split == "test") for row in fold_rows)

    class_counts = training.class_distribution(spark, sample_dir).collect()
    assert sum(row.total_rows for row in class_counts) == len(fold_rows)
    for label, total, n_train, n_test in class_counts:
        class_splits = [
            split
            for row_id, split in split_by_id.items()
            if label_by_id[row_id] == label
        ]
        assert (total, n_train, n_test) == (
            len(class_splits),
            class_splits.count("train"),
            class_splits.count("test"),
        )
        assert_test_split_ratio(class_splits)
        fold_sizes = Counter(
            row.fold_no for row in fold_rows if label_by_id[row.row_id] == label
        )
        assert all(
            abs(fold_sizes[fold] - n_train / 3) <= 2.5 * math.sqrt(n_train)
            for fold in range(3)
        )


def test_duplicate_rows_without_key_are_split_independently_and_deterministically(
    spark,
):
    def collect_splits(num_partitions):
        df = make_df(spark, [("same",)] * 2000, "text string", num_partitions)
        return sorted(with_split(with_content_key(df, "key"), "key").collect())

    assert collect_splits(1) == collect_splits(5)
    assert_test_split_ratio([row.split for row in collect_splits(2)])


def test_metrics_match_mllib(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([0.0, 0.0, 1.0]), rng.choice([0.0, 1.0, 2.0])) for _ in range(200)
    ]
    predictions_df = make_df(spark, rows, PREDICTION_LABEL_SCHEMA)
    actual = with_overall_metrics(compute_confusion_matrices(predictions_df)).first()
    for metric_col, mllib_metric in [
        ("accuracy", "accuracy"),
        ("weighted_precision", "weightedPrecision"),
        ("weighted_recall", "weightedRecall"),
        ("weighted_f1", "f1"),
    ]:
        evaluator = MulticlassClassificationEvaluator(
            labelCol="p_habitable", metricName=mllib_metric
        )
        assert actual[metric_col] == pytest.approx(evaluator.evaluate(predictions_df))


def test_confusion_matrix_includes_class_seen_only_in_predictions(spark):
    predictions_df = make_df(
        spark,
        [(0, 0), (2, 0), (1, 1), (0, 1), (0, 0), (1, None)],
        PREDICTION_LABEL_SCHEMA,
    )
    metrics_df = compute_class_metrics(
        compute_confusion_matrices(predictions_df), only_occurring=True
    )
    rows = metrics_df.select(
        "class_no", "predicted_0", "predicted_1", "predicted_2"
    ).collect()
    assert sorted(rows) == [(0, 2, 0, 1), (1, 1, 1, 0), (2, 0, 0, 0)]


def test_materialization_preserves_content_keys(spark):
    df = make_df(spark, [("a", 1.5), (None, None)] * 2, "t string, x double")
    materialized_df = with_content_key(
        df, "key", lambda input_df: materialize(input_df, "keyed")
    )
    assert set(materialized_df.collect()) == set(with_content_key(df, "key").collect())
    assert materialized_df.count() == 4
