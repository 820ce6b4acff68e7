"""Classification metrics.

Label-prediction pairs are first aggregated into confusion matrices: one row per model, whose
``confusion`` array counts the pairs at index ``classes * true + predicted``. That is the only
step that scans the data. Every metric is then computed from a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exosift.functions.sql import array, constant, quote
from exosift.schema import CLASSES, LABEL

PREDICTION = "prediction"
PREDICTED_COUNTS = [f"predicted_{predicted}" for predicted in CLASSES]
WEIGHTED_METRICS = ["weighted_precision", "weighted_recall", "weighted_f1"]


def compute_confusion_matrices(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a confusion matrix per `by` group, skipping invalid labels and predictions."""
    valid_df = scored_df.where(
        F.col(LABEL).isin(*CLASSES) & F.col(PREDICTION).isin(*CLASSES)
    )
    return valid_df.groupBy(*by).agg(
        F.expr(_confusion_matrix_expr(PREDICTION)).alias("confusion")
    )


def compute_model_confusion_matrices(
    scored_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Compute a confusion matrix per prediction column in one scan, keyed by ``model_name``."""
    names = constant(list(models), "array<string>")
    matrices_expr = (
        f"map_from_arrays({names}, {array(map(_confusion_matrix_expr, models))})"
    )
    matrices_df = scored_df.agg(F.expr(matrices_expr).alias("tallies"))
    return matrices_df.selectExpr("explode(tallies) AS (model_name, confusion)")


def with_overall_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add counts, accuracy, the majority class fraction and the weighted metrics.

    Weighted metrics weight each class by its support. Ratios are null if there are no pairs.
    """
    pair_count = " + ".join(map(_true_count, CLASSES))
    correct_count = " + ".join(_confusion_cell(label, label) for label in CLASSES)
    numerators = {
        "accuracy": correct_count,
        "majority_share": f"array_max({array(map(_true_count, CLASSES))})",
    }
    for name, metric in zip(WEIGHTED_METRICS, (_precision, _recall, _f1)):
        numerators[name] = " + ".join(
            f"{metric(label)} * {_true_count(label)}" for label in CLASSES
        )
    return confusion_df.selectExpr(
        "*",
        f"{pair_count} AS pair_count",
        f"{correct_count} AS correct_count",
        *(
            f"try_divide({expr}, {pair_count}) AS {name}"
            for name, expr in numerators.items()
        ),
    )


def compute_class_metrics(
    confusion_df: DataFrame, *, only_occurring: bool = False
) -> DataFrame:
    """Expand each confusion matrix to one row per ``class_no``, with its counts and metrics.

    With `only_occurring`, classes absent from both the labels and the predictions are omitted.
    """

    def build_class_struct(each: int) -> str:
        row = [
            f"{_confusion_cell(each, predicted)} AS {name}"
            for predicted, name in zip(CLASSES, PREDICTED_COUNTS)
        ]
        return f"""struct(
            {each} AS class_no, {", ".join(row)},
            {_true_count(each)} AS true_count,
            {_predicted_count(each)} AS predicted_count,
            {_confusion_cell(each, each)} AS correct_count,
            {_precision(each)} AS class_precision,
            {_recall(each)} AS class_recall,
            {_f1(each)} AS class_f1)"""

    metrics_df = confusion_df.selectExpr(
        "*", f"inline({array(map(build_class_struct, CLASSES))})"
    )
    return (
        metrics_df.where("true_count + predicted_count > 0")
        if only_occurring
        else metrics_df
    )


def compare_models(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each model's confusion matrix, one row per ``true_class``, with its accuracy."""
    metrics_df = with_overall_metrics(
        compute_model_confusion_matrices(scored_df, models)
    )
    return compute_class_metrics(
        metrics_df.select("model_name", "confusion", "accuracy")
    ).selectExpr("model_name", "class_no AS true_class", *PREDICTED_COUNTS, "accuracy")


def score_hyperparameters(
    scored_df: DataFrame, run_key: str, param_columns: Sequence[str]
) -> DataFrame:
    """Score each tuning run's hyperparameter combinations from its predictions per ``fold_no``.

    ``mean_accuracy`` weights all folds equally. ``is_best`` marks the most accurate combination
    among those with the run's highest ``fold_count``; ties go to the lowest parameter values.
    """
    folds_df = with_overall_metrics(
        compute_confusion_matrices(scored_df, [run_key, *param_columns, "fold_no"])
    )
    results_df = folds_df.groupBy(run_key, *param_columns).agg(
        F.count("*").cast("int").alias("fold_count"),
        F.avg("accuracy").alias("mean_accuracy"),
    )
    rank_window = Window.partitionBy(run_key).orderBy(
        F.desc("fold_count"), F.round("mean_accuracy", 9).desc(), *param_columns
    )
    return results_df.withColumn("is_best", F.row_number().over(rank_window) == 1)


def _confusion_matrix_expr(prediction: str) -> str:
    return array(
        f"count_if({LABEL} = {actual} AND {quote(prediction)} = {predicted})"
        for actual in CLASSES
        for predicted in CLASSES
    )


def _confusion_cell(actual: int, predicted: int) -> str:
    return f"confusion[{len(CLASSES) * actual + predicted}]"


def _true_count(each: int) -> str:
    return (
        "("
        + " + ".join(_confusion_cell(each, predicted) for predicted in CLASSES)
        + ")"
    )


def _predicted_count(each: int) -> str:
    return "(" + " + ".join(_confusion_cell(actual, each) for actual in CLASSES) + ")"


def _divide_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _precision(each: int) -> str:
    return _divide_or_zero(_confusion_cell(each, each), _predicted_count(each))


def _recall(each: int) -> str:
    return _divide_or_zero(_confusion_cell(each, each), _true_count(each))


def _f1(each: int) -> str:
    denominator = f"{_true_count(each)} + {_predicted_count(each)}"
    return _divide_or_zero(f"2 * {_confusion_cell(each, each)}", denominator)
