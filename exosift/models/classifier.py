"""Shared interface and scoring helpers for saved classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from exosift.models.features import FeatureSpec
from exosift.schema import CATALOG_FIELDS, CLASSES, Fields

DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
LOGISTIC_REGRESSION = "logistic_regression"
MODEL_NAMES = (RANDOM_FOREST, LOGISTIC_REGRESSION, DECISION_TREE)

PROBABILITY_COLUMNS = [f"probability_{label}" for label in CLASSES]


class Classifier(Protocol):
    """A fitted model that scores rows with SQL expressions, without a shuffle or Python worker."""

    def score(self, df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
        """Add `PROBABILITY_COLUMNS` and ``prediction``, the most probable class (lowest on a tie).

        `feature_columns` lists the preprocessed numeric columns in feature order.
        """


def with_prediction(
    df: DataFrame, model: Classifier, feature_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add only a model's prediction, as `output_column`, so that several models can be chained."""
    return model.score(df, feature_columns).selectExpr(
        *df.columns, f"prediction AS {output_column}"
    )


@dataclass(frozen=True)
class Scorer:
    """A classifier bundled with the feature preprocessing used to train it."""

    features: FeatureSpec
    model: Classifier

    def message_fields(self, *extra_columns: str) -> Fields:
        """Return the fields to decode for scoring. A message may contain any catalog column."""
        self.features.check(CATALOG_FIELDS)
        return {
            name: CATALOG_FIELDS[name]
            for name in (*extra_columns, *self.features.columns)
        }

    def score(self, records: DataFrame) -> DataFrame:
        """Add the model's outputs to raw records, leaving the input columns unchanged."""
        feature_columns = self.features.outputs
        return self.model.score(self.features.apply(records), feature_columns).drop(
            *feature_columns
        )
