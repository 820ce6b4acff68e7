"""Split the catalog, then train and tune classifiers on the deployed models' features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.functions.sql import to_ddl, constant
from exosift.jobs.train import fit_and_save_tree, tune_and_save_tree
from exosift.models.classifier import (
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    MODEL_NAMES,
    PROBABILITY_COLUMNS,
    RANDOM_FOREST,
    Scorer,
)
from exosift.models.export import export_model
from exosift.models.features import FeatureSpec
from exosift.models.logistic import WEIGHT_FIELDS, log_loss
from exosift.models.store import SavedModels
from exosift.models.training import predict, predict_per_model, cache_training_set
from exosift.models.trees import NODE_FIELDS
from exosift.models.tuning import select_best_params, cross_validate
from exosift.operators.columns import filter_labelled
from exosift.operators.metrics import (
    WEIGHTED_METRICS,
    compare_models,
    compute_confusion_matrices,
    with_overall_metrics,
)
from exosift.operators.outliers import compute_iqr_bounds, within_bounds
from exosift.operators.quantiles import compute_quantiles
from exosift.operators.reshape import create_small_dataframe
from exosift.operators.splits import (
    NUM_FOLDS,
    IS_TEST,
    IS_TRAINING,
    count_classes,
    with_folds,
    with_split,
)
from exosift.plans.common import read_catalog
from exosift.schema import KEY, LABEL, continuous_candidates
from exosift.storage import scratch_path


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the catalog randomly but reproducibly into 80% training and 20% test rows."""
    return with_split(read_catalog(spark, data_dir).select(KEY), KEY)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled training rows to three folds. Test rows have no fold."""
    return with_folds(
        with_split(filter_labelled(read_catalog(spark, data_dir)).select(KEY), KEY), KEY
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class in the training and test splits to show the class imbalance."""
    return count_classes(
        with_split(filter_labelled(read_catalog(spark, data_dir)), KEY), LABEL
    )


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree (Gini, depth 5) on the training split and predict all labelled rows."""
    return _fit_and_predict(spark, data_dir, DECISION_TREE)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 20-tree random forest on the training split and predict all labelled rows."""
    return _fit_and_predict(spark, data_dir, RANDOM_FOREST)


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multinomial logistic regression for ten iterations and predict all labelled rows."""
    return _fit_and_predict(spark, data_dir, LOGISTIC_REGRESSION)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three classifiers on the same training split and compare them on the test split."""
    labelled_df, spec = _load_split_and_feature_spec(spark, data_dir)
    with cache_training_set(labelled_df.where(IS_TRAINING), spec) as training_set:
        models = training_set.fit_each(MODEL_NAMES)
    return compare_models(
        predict_per_model(models, labelled_df.where(IS_TEST), spec), MODEL_NAMES
    )


def export_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all labelled rows and return its weights and mean log loss."""
    labelled_df, spec = _load_split_and_feature_spec(spark, data_dir)
    with cache_training_set(labelled_df, spec) as training_set:
        fitted = training_set.fit(LOGISTIC_REGRESSION)
    model = export_model(spark, fitted)
    weights_expr = constant(
        [weights._asdict() for weights in model.classes],
        f"array<struct<{to_ddl(WEIGHT_FIELDS)}>>",
    )
    scored_df = Scorer(spec, model).score(labelled_df)
    metrics_df = scored_df.agg(
        F.count("*").alias("row_count"), F.avg(log_loss()).alias("mean_log_loss")
    )
    iterations_expr = f"{fitted.mllib.summary.totalIterations} AS iterations"
    return metrics_df.selectExpr(f"inline({weights_expr})", iterations_expr, "*")


def save_and_export_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on all labelled rows, save and reload it, and return its nodes."""
    labelled_df, spec = _load_split_and_feature_spec(spark, data_dir)
    loaded = fit_and_save_tree(labelled_df, spec, scratch_path(spark, "model"))
    return create_small_dataframe(spark, loaded.model.nodes, NODE_FIELDS)


def tune_tree_cross_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate nine (max depth, min leaf size) pairs on three folds and flag the best."""
    labelled_df, spec = _load_split_and_feature_spec(spark, data_dir)
    with cache_training_set(
        with_folds(labelled_df, KEY).where(IS_TRAINING), spec, ["fold_no"]
    ) as training_set:
        scores = cross_validate(training_set)
    best = select_best_params(scores)
    fields = {
        "max_depth": "int",
        "min_rows": "int",
        **{f"accuracy_{fold}": "double" for fold in range(NUM_FOLDS)},
        "mean_accuracy": "double",
        "is_best": "boolean",
    }
    rows = [
        (
            score.max_depth,
            score.min_rows,
            *score.accuracies,
            score.mean_accuracy,
            score is best,
        )
        for score in scores
    ]
    return create_small_dataframe(spark, rows, fields)


def best_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the tree, refit and save the best model, and report its metrics on the test split."""
    labelled_df, spec = _load_split_and_feature_spec(spark, data_dir)
    training_df = labelled_df.where(IS_TRAINING)
    best, fitted = tune_and_save_tree(training_df, spec, scratch_path(spark, "model"))
    return with_overall_metrics(
        compute_confusion_matrices(predict(fitted, labelled_df.where(IS_TEST)))
    ).selectExpr(
        f"{best.max_depth} AS max_depth",
        f"{best.min_rows} AS min_rows",
        f"pair_count + {training_df.count()} AS labelled_rows",
        "pair_count AS test_rows",
        "confusion",
        "accuracy",
        *WEIGHTED_METRICS,
    )


def train_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the tree excluding outliers in continuous features, and predict all labelled rows.

    IQR bounds are computed on the training split only. ``used`` flags the rows used for fitting.
    """
    labelled_df, spec = _load_split_and_feature_spec(spark, data_dir)
    continuous_columns = continuous_candidates(dict(labelled_df.dtypes))
    continuous_outputs = [
        output
        for output, name in zip(spec.outputs, spec.columns)
        if name in continuous_columns
    ]
    prepared_df = spec.apply(labelled_df)
    bounds = compute_iqr_bounds(
        compute_quantiles(prepared_df.where(IS_TRAINING), continuous_outputs)
    )
    flagged_df = prepared_df.withColumn(
        "used", F.expr(IS_TRAINING) & within_bounds(bounds)
    )
    with cache_training_set(flagged_df.where("used"), spec) as training_set:
        tree = training_set.fit(DECISION_TREE)
    return predict(tree, flagged_df).select(KEY, LABEL, "split", "used", "prediction")


def _load_split_and_feature_spec(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureSpec]:
    """Return the labelled rows with a ``split`` column, and the deployed models' feature spec."""
    spec = SavedModels(spark, data_dir).features()
    labelled_df = filter_labelled(read_catalog(spark, data_dir)).selectExpr(
        KEY, LABEL, *spec.columns
    )
    return with_split(labelled_df, KEY), spec


def _fit_and_predict(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    labelled_df, spec = _load_split_and_feature_spec(spark, data_dir)
    with cache_training_set(labelled_df.where(IS_TRAINING), spec) as training_set:
        model = training_set.fit(model_name)
    return predict(model, labelled_df).select(
        KEY, LABEL, "split", *PROBABILITY_COLUMNS, "prediction"
    )
