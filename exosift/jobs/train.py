"""Training jobs: fit a model on catalog rows and save it for the scoring jobs to load."""

import json
import logging
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from exosift.functions.sql import constant, quote
from exosift.models.classifier import DECISION_TREE, MODEL_NAMES, Scorer
from exosift.models.export import MllibTrees, export_model
from exosift.models.features import Feature, FeatureSpec
from exosift.models.preparation import Preparation
from exosift.models.store import SavedModels, collect_model_rows, save_models
from exosift.models.training import (
    MAX_BINS,
    FittedModel,
    predict,
    predict_per_model,
    cache_training_set,
)
from exosift.models.tuning import CrossValidationResult, fit_tuned_tree
from exosift.operators.columns import drop_unused, filter_labelled, select_by_role
from exosift.operators.correlation import compute_correlations
from exosift.operators.metrics import (
    WEIGHTED_METRICS,
    compute_model_confusion_matrices,
    with_overall_metrics,
)
from exosift.operators.profile import count_missing
from exosift.operators.selection import select_features
from exosift.operators.splits import (
    IS_TEST,
    IS_TRAINING,
    count_classes,
    with_content_key,
    with_folds,
    with_split,
)
from exosift.schema import CLASSES, KEY, LABEL, RECORD_FIELDS, feature_candidates
from exosift.session import get_wide_row_session, rebind_to_session, run_concurrently
from exosift.sources.csv_export import CsvExport, store_with_inferred_types
from exosift.storage import materialize

TUNED_TREE = "tuned_tree"

_log = logging.getLogger(__name__)


class TrainingRun(NamedTuple):
    """The training report and the labelled rows with their assigned ``split``."""

    report: dict[str, Any]
    rows: DataFrame


def fit_feature_spec(
    rows: DataFrame, columns: Sequence[str], max_bins: int = MAX_BINS
) -> tuple[FeatureSpec, list[str]]:
    """Impute and encode `columns` of labelled rows, drop redundant ones and select the top 15.

    Also returns the categorical columns excluded for having `max_bins` or more distinct values.
    """
    spec = FeatureSpec.fit_for_trees(rows, columns, max_bins)
    excluded_columns = [name for name in columns if name not in spec.columns]
    if excluded_columns:
        _log.info(
            "left out for having %d values or more: %s",
            max_bins,
            ", ".join(excluded_columns),
        )
    named_exprs = zip(spec.values(dict(rows.dtypes)), spec.columns)
    prepared_df = rows.selectExpr(
        LABEL, *(f"{expr} AS {quote(name)}" for expr, name in named_exprs)
    )
    means = {
        name: fill_value
        for name, fill_value, categories in spec.features
        if not categories
    }
    correlations = compute_correlations(prepared_df, spec.columns, means)
    return (
        spec.subset(select_features(prepared_df, correlations, LABEL).features),
        excluded_columns,
    )


def train_from_export(
    spark: SparkSession,
    csv_path: str,
    model_path: str,
    *,
    record_only: bool = False,
    max_bins: int = MAX_BINS,
) -> TrainingRun:
    """Train on a CSV export: compare three classifiers, then tune, evaluate and save the tree.

    The rows are split first, and everything is fitted on the training split only. `record_only`
    restricts features to the record fields, for producers that publish nothing else. A tree has
    `max_bins` bins per feature, so categorical columns with at least that many distinct values are
    excluded. They are listed in the report, which is logged and saved with the model.
    """
    export = store_with_inferred_types(
        get_wide_row_session(spark), csv_path, _materialize_with_key
    )
    selected_df = select_by_role(
        export.rows(), "key", "label", "numeric", "categorical"
    )
    split_df = with_folds(with_split(selected_df, KEY), KEY)
    labelled_df = filter_labelled(split_df)
    train_df = labelled_df.where(IS_TRAINING)
    columns = feature_candidates(dict(selected_df.dtypes))
    if record_only:
        columns = [name for name in columns if name in RECORD_FIELDS]
    report, (spec, excluded_columns) = run_concurrently(
        spark,
        lambda: _describe_input(export, split_df, selected_df.drop(KEY).columns),
        lambda: fit_feature_spec(train_df, columns, max_bins),
    )

    with cache_training_set(train_df, spec, ["fold_no"], max_bins) as training_set:
        models, (best_result, tuned_tree) = run_concurrently(
            spark,
            lambda: training_set.fit_each(MODEL_NAMES),
            lambda: fit_tuned_tree(training_set),
        )
    models[TUNED_TREE] = tuned_tree

    predictions_df = predict_per_model(models, labelled_df.where(IS_TEST), spec)
    metrics_df = with_overall_metrics(
        compute_model_confusion_matrices(predictions_df, list(models))
    )
    report["features"] = spec.columns
    report["left_out_columns"] = excluded_columns
    report["setting"] = best_result._asdict()
    report["test_results"] = {
        row.model_name: {
            name: row[name] for name in ("confusion", "accuracy", *WEIGHTED_METRICS)
        }
        for row in metrics_df.collect()
    }
    save_models(
        spark,
        model_path,
        spec,
        {DECISION_TREE: export_model(spark, tuned_tree)},
        report,
    )
    _log.info("saved the tuned tree at %s: %s", model_path, json.dumps(report))
    return TrainingRun(report, rebind_to_session(spark, labelled_df))


def retrain_for_messages(
    catalog: DataFrame, model_path: str, max_bins: int = MAX_BINS
) -> None:
    """Fit a tree on all labelled rows, using only the record fields, and save it.

    Categorical columns with `max_bins` or more distinct values are excluded and listed in the
    model's metadata.
    """
    columns = feature_candidates(RECORD_FIELDS)
    labelled_df = filter_labelled(catalog).selectExpr(KEY, LABEL, *columns)
    spec, excluded_columns = fit_feature_spec(labelled_df, columns, max_bins)
    fit_and_save_tree(labelled_df, spec, model_path, max_bins, excluded_columns)


def tune_and_save_tree(
    rows: DataFrame, spec: FeatureSpec, model_path: str
) -> tuple[CrossValidationResult, FittedModel]:
    """Tune a tree by cross-validation on labelled catalog rows, then refit and save the best one."""
    spark = rows.sparkSession
    folds_df = with_folds(with_split(rows, KEY, test_share=0), KEY)
    with cache_training_set(folds_df, spec, ["fold_no"]) as training_set:
        best_result, model = fit_tuned_tree(training_set)
    metadata = {"row_count": training_set.row_count, "setting": best_result._asdict()}
    save_models(
        spark, model_path, spec, {DECISION_TREE: export_model(spark, model)}, metadata
    )
    return best_result, model


def fit_and_save_tree(
    rows: DataFrame,
    spec: FeatureSpec,
    model_path: str,
    max_bins: int = MAX_BINS,
    excluded_columns: Sequence[str] = (),
) -> Scorer:
    """Fit a tree on labelled rows and save it, superseding any previously saved model.

    Returns the reloaded tree, after verifying that its predictions match the fitted model's.
    """
    spark = rows.sparkSession
    with cache_training_set(rows, spec, max_bins=max_bins) as training_set:
        model = training_set.fit(DECISION_TREE)
    metadata = {
        "row_count": training_set.row_count,
        "left_out_columns": excluded_columns,
    }
    save_models(
        spark, model_path, spec, {DECISION_TREE: export_model(spark, model)}, metadata
    )

    scorer = SavedModels(spark, model_path).scorer()
    expected_df = predict(model, rows).selectExpr(
        *spec.columns, "prediction AS before_saving"
    )
    num_mismatches = (
        scorer.score(expected_df).where("prediction != before_saving").count()
    )
    if num_mismatches:
        raise RuntimeError(
            f"the tree saved at {model_path} changes {num_mismatches} predictions"
        )
    return scorer


def import_tree(
    catalog: DataFrame, mllib_path: str, columns: Sequence[str], model_path: str
) -> None:
    """Convert a saved MLlib decision tree into a model that the scoring jobs can load.

    MLlib stores neither a tree's feature names nor their preprocessing. `columns` therefore names
    the features in order, and fill values and category encodings are fitted on the tree's training
    catalog. The model lists every category that the tree can distinguish from the rarest ones.
    """
    spark = catalog.sparkSession
    metadata = spark.read.json(f"{mllib_path.rstrip('/')}/metadata").first()
    if (metadata.numFeatures, metadata.numClasses) != (len(columns), len(CLASSES)):
        raise ValueError(
            f"the tree has {metadata.numFeatures} features and {metadata.numClasses} classes,"
            f" not {len(columns)} and {len(CLASSES)}"
        )
    unknown_columns = set(columns) - set(feature_candidates(dict(catalog.dtypes)))
    if unknown_columns:
        raise ValueError(
            f"the catalog has no features named {', '.join(sorted(unknown_columns))}"
        )

    mllib_trees = MllibTrees(spark, mllib_path)
    preparation = Preparation.fit(catalog.select(*columns))
    vocabulary = preparation.vocabulary
    code_limits = {
        name: mllib_trees.codes_told_apart(columns.index(name))
        for name in vocabulary.extents
    }
    code_filter = f"code < {constant(code_limits, 'map<string, long>')}[column_name]"
    vocab_df = vocabulary.entries.select("code", "column_name", "category").dropna()
    categories = {name: [] for name in code_limits}
    for _, name, category in sorted(
        collect_model_rows(vocab_df.where(code_filter), "the tree's vocabulary")
    ):
        categories[name].append(category)
    fill_values = {
        **preparation.fills,
        **{name: float(len(categories[name])) for name in categories},
    }
    spec = FeatureSpec(
        [
            Feature(name, fill_values[name], tuple(categories.get(name, ())))
            for name in columns
        ]
    )
    [tree] = mllib_trees.converted(
        {
            columns.index(name): dict(enumerate(range(limit + 1)))
            for name, limit in code_limits.items()
        }
    )
    save_models(
        spark, model_path, spec, {DECISION_TREE: tree}, {"imported_from": mllib_path}
    )


def _materialize_with_key(rows: DataFrame) -> DataFrame:
    return with_content_key(
        drop_unused(rows), KEY, lambda df: materialize(df, "export")
    )


def _describe_input(
    export: CsvExport, df: DataFrame, columns: Sequence[str]
) -> dict[str, Any]:
    null_counts = count_missing(df, columns).collect()
    class_counts = sorted(count_classes(filter_labelled(df), LABEL).collect())
    return {
        "row_count": df.count(),
        "inferred_types": export.inferred,
        "misfit_columns": export.misfit_columns(),
        "null_counts": {row.column_name: row.null_count for row in null_counts},
        "training_classes": {str(row[LABEL]): row.train_rows for row in class_counts},
    }
