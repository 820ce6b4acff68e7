"""Batch scoring with the deployed models stored in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.jobs.score import score_catalog
from exosift.models.classifier import (
    LOGISTIC_REGRESSION,
    MODEL_NAMES,
    PROBABILITY_COLUMNS,
    RANDOM_FOREST,
    with_prediction,
)
from exosift.models.logistic import MARGIN_COLUMNS
from exosift.models.preparation import prepare_within_groups, prepared_names
from exosift.models.store import SavedModels
from exosift.operators.columns import filter_labelled
from exosift.operators.metrics import compare_models
from exosift.plans.common import read_feed_records, read_catalog, new_scratch_table
from exosift.schema import KEY, LABEL
from exosift.storage import materialize


def score_catalog_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved tree's catalog predictions, leaf counts and probabilities to a table."""
    table = new_scratch_table(spark, "catalog_predictions")
    score_catalog(read_catalog(spark, data_dir), data_dir, table)
    return table.read()


def predict_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the catalog with the saved random forest."""
    scorer = SavedModels(spark, data_dir).scorer(RANDOM_FOREST)
    return scorer.score(read_catalog(spark, data_dir)).select(
        KEY, *PROBABILITY_COLUMNS, "prediction"
    )


def predict_saved_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the catalog with the saved logistic regression and include the class margins."""
    scorer = SavedModels(spark, data_dir).scorer(LOGISTIC_REGRESSION)
    scored = scorer.score(read_catalog(spark, data_dir))
    return scored.select(KEY, *MARGIN_COLUMNS, *PROBABILITY_COLUMNS, "prediction")


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy and confusion matrices of all three saved models in one catalog scan."""
    saved_models = SavedModels(spark, data_dir)
    spec = saved_models.features()
    scored = spec.apply(filter_labelled(read_catalog(spark, data_dir))).selectExpr(
        LABEL, *spec.outputs
    )
    for name in reversed(MODEL_NAMES):
        scored = with_prediction(scored, saved_models.model(name), spec.outputs, name)
    return compare_models(scored, MODEL_NAMES)


def compare_scoring_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per batch whose leaf or class changes when preprocessing is refitted.

    This measures the skew from fitting imputation and encoding per batch instead of on training data.
    """
    scorer = SavedModels(spark, data_dir).scorer()
    fields = scorer.message_fields()
    baseline_df = scorer.score(read_feed_records(spark, data_dir, fields)).selectExpr(
        "message_id",
        "batch_no",
        *fields,
        "leaf_no AS saved_leaf",
        "prediction AS saved_class"
    )
    refitted_df = prepare_within_groups(
        materialize(baseline_df, "records"), fields, by="batch_no", row_key="message_id"
    )
    return (
        scorer.model.score(refitted_df, prepared_names(fields))
        .groupBy("batch_no")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.expr("leaf_no != saved_leaf")).alias("changed_leaf_count"),
            F.count_if(F.expr("prediction != saved_class")).alias(
                "changed_class_count"
            ),
        )
    )
