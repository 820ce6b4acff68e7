"""Tests for training queries, checking held-out accuracy and recomputing reported metrics."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from exosift.jobs.train import train_from_export
from exosift.models.classifier import DECISION_TREE, MODEL_NAMES
from exosift.models.store import SavedModels
from exosift.models.training import TrainingSet, cache_training_set
from exosift.models.tuning import (
    CrossValidationResult,
    select_best_params,
    cross_validate,
)
from exosift.operators.columns import filter_labelled
from exosift.operators.splits import with_folds, with_split
from exosift.plans import exports, streams, training
from exosift.plans.common import read_catalog, read_table
from exosift.plans.common_sql import CSV_ROWS_CTE
from exosift.schema import RECORD_FIELDS
from exosift.session import WIDE_ROW_SETTINGS, clone_session
from exosift.sources.csv_archive import restored
from tests.support import (
    is_missing,
    get_decision_path,
    read_rows,
    run_sql,
    build_feature_vector,
)


@pytest.fixture(scope="module")
def examples(sample_dir):
    """Map each labelled row's ID to its feature vector and label."""
    features = read_rows(sample_dir, "saved_features")
    return {
        row["row_id"]: (build_feature_vector(row, features), row["p_habitable"])
        for row in read_rows(sample_dir, "planet_catalog")
        if row["p_habitable"] in (0, 1, 2)
    }


def compute_error_ratio_to_baseline(rows):
    """Return the ratio of prediction errors to those of a majority-class baseline."""
    label_counts = Counter(row.p_habitable for row in rows)
    error_count = sum(row.prediction != row.p_habitable for row in rows)
    return error_count / (len(rows) - max(label_counts.values()))


def compute_weighted_gini(counts):
    return sum(counts) - sum(count**2 for count in counts) / sum(counts)


@pytest.mark.parametrize(
    "query, allowed",
    [
        (training.fit_decision_tree, 0.5),
        (training.fit_random_forest, 0.5),
        (training.fit_logistic_regression, 0.99),
    ],
)
def test_classifiers_beat_baseline_on_test_split(
    spark, sample_dir, examples, query, allowed
):
    rows = query(spark, sample_dir).collect()
    assert sorted(row.row_id for row in rows) == sorted(examples)
    for row in rows:
        assert sum(row[3:6]) == pytest.approx(1)
        assert row.prediction == row[3:6].index(max(row[3:6]))
    test_rows = [row for row in rows if row.split == "test"]
    assert compute_error_ratio_to_baseline(test_rows) <= allowed
    assert {row.prediction for row in test_rows} == {0, 1, 2}


def test_tree_probabilities_match_training_class_proportions(spark, sample_dir):
    labels_by_leaf = defaultdict(list)
    for row in (
        training.fit_decision_tree(spark, sample_dir).where("split = 'train'").collect()
    ):
        labels_by_leaf[row[3:6]].append(row.p_habitable)
    assert len(labels_by_leaf) <= 32
    for probabilities, labels in labels_by_leaf.items():
        assert probabilities == pytest.approx(
            [labels.count(label) / len(labels) for label in range(3)]
        )


def test_compared_classifiers_use_same_test_split(spark, sample_dir):
    class_distribution = sorted(
        training.class_distribution(spark, sample_dir).collect()
    )
    test_counts = [row.test_rows for row in class_distribution]
    rows = sorted(training.compare_classifiers(spark, sample_dir).collect())
    assert len(rows) == 9
    for offset in (0, 3, 6):
        matrix = np.array([row[2:5] for row in rows[offset : offset + 3]])
        assert matrix.sum(axis=1).tolist() == test_counts
        assert rows[offset].accuracy == pytest.approx(matrix.trace() / matrix.sum())
        assert matrix.trace() > max(test_counts)


def test_exported_weights_reproduce_reported_loss(spark, sample_dir, examples):
    rows = sorted(training.export_logistic_weights(spark, sample_dir).collect())
    vectors, labels = map(np.array, zip(*examples.values()))
    margins = vectors @ np.array([row.weights for row in rows]).T + [
        row.intercept for row in rows
    ]
    loss = np.mean(
        np.logaddexp.reduce(margins, axis=1) - margins[np.arange(len(labels)), labels]
    )
    class_priors = np.bincount(labels) / len(labels)
    assert loss <= 0.7 * -(class_priors * np.log(class_priors)).sum()
    for row in rows:
        assert (row.row_count, row.mean_log_loss) == (
            len(labels),
            pytest.approx(loss, rel=1e-9),
        )
        assert row.iterations <= 10


def test_exported_tree_class_counts_match_decision_paths(spark, sample_dir, examples):
    nodes = training.save_and_export_tree(spark, sample_dir).collect()
    counts = defaultdict(lambda: [0, 0, 0])
    for vector, label in examples.values():
        path = get_decision_path(nodes, vector)
        assert len(path) <= 6
        for node in path:
            counts[node.node_no][label] += 1
    assert {node.node_no: node.class_counts for node in nodes} == counts
    features = read_rows(sample_dir, "saved_features")
    categorical_indices = {
        feature["feature_no"] for feature in features if feature["categories"]
    }
    for node in (node for node in nodes if node.left_child >= 0):
        assert bool(node.left_codes) == (node.feature_no in categorical_indices)
        child_impurity = compute_weighted_gini(
            counts[node.left_child]
        ) + compute_weighted_gini(counts[node.right_child])
        assert child_impurity < compute_weighted_gini(node.class_counts)


def test_truncated_tree_scores_match_separate_fits(spark, sample_dir):
    df = with_folds(
        with_split(filter_labelled(read_catalog(spark, sample_dir)), "row_id", 0),
        "row_id",
    )
    with cache_training_set(
        df, SavedModels(spark, sample_dir).features(), ["fold_no"]
    ) as dataset:
        validation_df = dataset.examples.where("fold_no = 1")
        training_set = dataset.where("fold_no != 1")
        for score in cross_validate(dataset, depths=(1, 4, 7, 12), leaf_sizes=(2,)):
            tree = training_set.fit(maxDepth=score.max_depth, minInstancesPerNode=2)
            correct_count = (
                tree.transform(validation_df).where("prediction = p_habitable").count()
            )
            assert score.accuracies[1] == correct_count / validation_df.count()


def test_smallest_hyperparameters_break_ties():
    scores = [
        CrossValidationResult(10, 1, [0.9]),
        CrossValidationResult(5, 4, [0.9]),
        CrossValidationResult(5, 2, [0.9]),
    ]
    assert (
        select_best_params([*scores, CrossValidationResult(5, 1, [0.8])]) == scores[2]
    )


def test_report_describes_best_tuned_model(spark, sample_dir, examples):
    tuning_results = training.tune_tree_cross_validated(spark, sample_dir).collect()
    baseline_accuracy = max(
        Counter(label for _, label in examples.values()).values()
    ) / len(examples)
    assert len(tuning_results) == 9
    assert all(
        1 - row.mean_accuracy <= (1 - baseline_accuracy) / 2 for row in tuning_results
    )
    [best] = [row for row in tuning_results if row.is_best]
    assert best.mean_accuracy == max(row.mean_accuracy for row in tuning_results)

    [report] = training.best_tree_report(spark, sample_dir).collect()
    assert report[:3] == (best.max_depth, best.min_rows, len(examples))
    assert sum(report.confusion) == report.test_rows
    assert report.accuracy == pytest.approx(
        sum(report.confusion[::4]) / report.test_rows
    )
    assert report.weighted_recall == pytest.approx(report.accuracy)
    assert 1 - report.accuracy <= (1 - baseline_accuracy) / 2


def test_outlier_filter_uses_iqr_bounds_from_training_split(
    spark, sample_dir, examples
):
    rows = training.train_without_outliers(spark, sample_dir).collect()
    inlier_ids = set(examples)
    for feature in read_rows(sample_dir, "saved_features"):
        if RECORD_FIELDS[feature["column_name"]] == "double":
            values_by_id = {
                row_id: vector[feature["feature_no"]]
                for row_id, (vector, _) in examples.items()
            }
            train_values = sorted(
                values_by_id[row.row_id] for row in rows if row.split == "train"
            )
            q1, q3 = (
                train_values[math.ceil(len(train_values) * quantile) - 1]
                for quantile in (0.25, 0.75)
            )
            margin = 1.5 * (q3 - q1)
            inlier_ids &= {
                row_id
                for row_id, value in values_by_id.items()
                if q1 - margin <= value <= q3 + margin
            }
    assert all(
        row.used == (row.split == "train" and row.row_id in inlier_ids) for row in rows
    )
    test_rows = [
        row for row in rows if row.split == "test" and row.row_id in inlier_ids
    ]
    assert compute_error_ratio_to_baseline(test_rows) <= 0.5


def test_training_from_csv_beats_baseline(spark, sample_dir):
    rows = exports.train_from_csv(spark, sample_dir).collect()
    labelled_rows_sql = f"""
        WITH {CSV_ROWS_CTE} SELECT p_name, p_habitable FROM csv_rows WHERE p_habitable IN (0, 1, 2)"""
    expected = zip(*run_sql(labelled_rows_sql, sample_dir).to_pydict().values())
    assert Counter(row[:2] for row in rows) == Counter(expected)
    test_rows = [row for row in rows if row.split == "test"]
    assert 0.15 <= len(test_rows) / len(rows) <= 0.25
    assert compute_error_ratio_to_baseline(test_rows) <= 0.6


def test_training_job_saves_report_and_fits_only_on_training_split(
    spark, awkward_dir, tmp_path
):
    with restored(read_table(spark, awkward_dir, "catalog_csv_lines")) as csv_path:
        options = {"record_only": True, "max_bins": 30}
        report, df = train_from_export(spark, csv_path, str(tmp_path), **options)
    saved_models = SavedModels(spark, str(tmp_path))
    assert saved_models.details() == report
    assert report["left_out_columns"] == ["p_name"]

    lines = read_rows(awkward_dir, "catalog_csv_lines")
    train_rows = df.where("split = 'train'").collect()
    non_blank_lines = [
        line for line in lines if line["line_no"] and line["line_text"].strip(" ")
    ]
    assert report["row_count"] == len(non_blank_lines)
    assert report["null_counts"]["s_age_limit"] == report["row_count"]
    assert report["training_classes"] == Counter(
        str(row.p_habitable) for row in train_rows
    )
    assert len(report["test_results"]) == 4
    for result in report["test_results"].values():
        assert sum(result["confusion"]) == df.count() - len(train_rows)

    assert len(saved_models.scorer().message_fields()) == 15
    for name, fill_value, _ in saved_models.features().features:
        if RECORD_FIELDS[name] == "double":
            values = [row[name] for row in train_rows if not is_missing(row[name])]
            assert fill_value == pytest.approx(np.mean(values))


def test_training_uses_wide_row_settings_without_mutating_session(
    spark, tmp_path, monkeypatch
):
    [(config_key, config_value)] = WIDE_ROW_SETTINGS.items()
    caller_session = clone_session(spark, {})
    caller_session.conf.unset(config_key)
    observed_values = set()
    original_fit = TrainingSet.fit

    def spy_fit(dataset, *args, **params):
        observed_values.add(dataset.examples.sparkSession.conf.get(config_key, None))
        return original_fit(dataset, *args, **params)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "P_RADIUS,P_HABITABLE\n" + "".join(f"{i},{i // 30}\n" for i in range(90))
    )
    df = train_from_export(caller_session, str(csv_path), str(tmp_path / "model")).rows
    assert observed_values == {config_value}
    assert caller_session.conf.get(config_key, None) is None
    assert df.sparkSession is caller_session and df.count() == 90
    assert not caller_session.catalog.listTables("global_temp")


def test_retrained_model_beats_baseline_on_stream(spark, sample_dir):
    rows = streams.retrain_and_score_stream(spark, sample_dir).collect()
    messages = read_rows(sample_dir, "planet_messages")
    expected_ids = [
        message["message_id"] for message in messages if message["topic"] == "topic2"
    ]
    assert sorted(row.message_id for row in rows) == sorted(expected_ids)
    assert (
        compute_error_ratio_to_baseline(
            [row for row in rows if row.p_habitable in (0, 1, 2)]
        )
        <= 0.5
    )


def test_tree_tuned_on_csv_export_beats_baseline_on_stream(spark, sample_dir):
    rows = exports.train_from_csv_and_score_stream(spark, sample_dir).collect()
    messages = read_rows(sample_dir, "planet_messages")
    expected_ids = [
        message["message_id"] for message in messages if message["topic"] == "topic2"
    ]
    assert sorted(row.message_id for row in rows) == sorted(expected_ids)
    [feature_names] = {tuple(row.feature_names) for row in rows}
    assert len(set(feature_names)) == 15 and not set(feature_names) <= set(
        RECORD_FIELDS
    )
    assert all(
        len(row.features) == 15 and not any(map(is_missing, row.features))
        for row in rows
    )
    assert (
        compute_error_ratio_to_baseline(
            [row for row in rows if row.p_habitable in (0, 1, 2)]
        )
        <= 0.6
    )


def test_pipeline_fits_only_compared_models_and_best_tree(
    spark, awkward_dir, monkeypatch
):
    fitted_names, original_fit = [], TrainingSet.fit

    def spy_fit(dataset, name=DECISION_TREE, **params):
        fitted_names.append(name)
        return original_fit(dataset, name, **params)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    rows = exports.train_from_csv_and_score_stream(spark, awkward_dir).collect()
    messages = read_rows(awkward_dir, "planet_messages")
    assert len(rows) == sum(message["topic"] == "topic2" for message in messages)
    assert sorted(fitted_names) == sorted([*MODEL_NAMES, DECISION_TREE])
