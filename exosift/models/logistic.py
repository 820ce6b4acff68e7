"""Multinomial logistic regression, stored as plain weights and scored with SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exosift.functions.numbers import argmax
from exosift.functions.sql import array, double, quote
from exosift.models.classifier import PROBABILITY_COLUMNS
from exosift.schema import CLASSES, LABEL

MARGIN_COLUMNS = [f"margin_{label}" for label in CLASSES]

WEIGHT_FIELDS = {
    "class_no": "bigint",
    "intercept": "double",
    "weights": "array<double>",
}

# Numerically stable softmax: subtract the largest margin so that exp() cannot overflow.
_MAX_MARGIN = f"greatest({', '.join(MARGIN_COLUMNS)})"
_SOFTMAX_NUMERATORS = [f"exp({margin} - {_MAX_MARGIN})" for margin in MARGIN_COLUMNS]
_SOFTMAX_DENOMINATOR = f"({' + '.join(_SOFTMAX_NUMERATORS)})"


class ClassWeights(NamedTuple):
    """One class's intercept, and its weights for unscaled features in feature order."""

    class_no: int
    intercept: float
    weights: Sequence[float]


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one set of weights per class, in class order."""

    classes: Sequence[ClassWeights]

    def score(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Add `MARGIN_COLUMNS`, their softmax probabilities, and ``prediction``."""
        margin_exprs = []
        for name, (_, intercept, weights) in zip(
            MARGIN_COLUMNS, self.classes, strict=True
        ):
            terms = (
                f"{double(weight)} * {quote(column)}"
                for weight, column in zip(weights, input_cols, strict=True)
            )
            margin_exprs.append(
                f"{double(intercept)} + ({' + '.join(terms)}) AS {name}"
            )
        return df.selectExpr("*", *margin_exprs).selectExpr(
            "*",
            *(
                f"{numerator} / {_SOFTMAX_DENOMINATOR} AS {name}"
                for numerator, name in zip(_SOFTMAX_NUMERATORS, PROBABILITY_COLUMNS)
            ),
            f"{argmax(MARGIN_COLUMNS)} AS prediction",
        )


def log_loss() -> Column:
    """Return a scored row's negative log-likelihood, finite even if its probability underflows."""
    return F.expr(
        f"ln({_SOFTMAX_DENOMINATOR}) + ({_MAX_MARGIN} - {array(MARGIN_COLUMNS)}[{LABEL}])"
    )
