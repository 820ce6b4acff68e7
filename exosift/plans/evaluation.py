"""Evaluation metrics for predictions logged by earlier training and tuning runs.

Rows whose label or prediction is not a valid class are excluded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exosift.operators.metrics import (
    PREDICTED_COUNTS,
    WEIGHTED_METRICS,
    compute_class_metrics,
    score_hyperparameters,
    compute_confusion_matrices,
    with_overall_metrics,
)
from exosift.plans.common import HOLDOUT_TABLE, TUNING_TABLE, read_table

_MODEL_KEYS = ("run_id", "model_name")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix. A class seen only in predictions has a row of zeros."""
    class_metrics = compute_class_metrics(
        _holdout_confusion_matrices(spark, data_dir), only_occurring=True
    )
    return class_metrics.selectExpr(
        *_MODEL_KEYS, "class_no AS true_class", *PREDICTED_COUNTS
    )


def rank_models_by_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by accuracy and report the majority-class baseline."""
    rank = F.rank().over(Window.partitionBy("run_id").orderBy(F.desc("accuracy")))
    return (
        with_overall_metrics(_holdout_confusion_matrices(spark, data_dir))
        .select(
            *_MODEL_KEYS, "pair_count", "correct_count", "accuracy", "majority_share"
        )
        .withColumn("accuracy_rank", rank)
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class to expose poor performance on rare classes."""
    count_columns = ["true_count", "predicted_count", "correct_count"]
    return compute_class_metrics(
        _holdout_confusion_matrices(spark, data_dir), only_occurring=True
    ).select(
        *_MODEL_KEYS,
        "class_no",
        *count_columns,
        "class_precision",
        "class_recall",
        "class_f1"
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1, weighted by class support."""
    metrics = with_overall_metrics(_holdout_confusion_matrices(spark, data_dir))
    return metrics.select(*_MODEL_KEYS, "pair_count", *WEIGHTED_METRICS)


def pick_best_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each set of tree hyperparameters from its logged folds and flag the best per run."""
    predictions = read_table(spark, data_dir, TUNING_TABLE)
    return score_hyperparameters(predictions, "run_id", ["max_depth", "min_rows"])


def _holdout_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_confusion_matrices(
        read_table(spark, data_dir, HOLDOUT_TABLE), _MODEL_KEYS
    )
