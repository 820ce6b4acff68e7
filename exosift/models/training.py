"""Train decision tree, random forest and logistic regression classifiers with MLlib.

Training is deterministic: a model depends only on the training rows, not on their file layout or
the number of cores.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    ClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exosift.functions.numbers import argmax
from exosift.functions.sql import array, constant
from exosift.models.classifier import (
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    PROBABILITY_COLUMNS,
    RANDOM_FOREST,
)
from exosift.models.features import FeatureSpec
from exosift.operators.reshape import with_struct_fields
from exosift.operators.splits import SEED
from exosift.schema import CLASSES, KEY, LABEL
from exosift.session import map_concurrently
from exosift.storage import cached

MAX_BINS = 300

# Maps each categorical feature's index to the sorted category codes seen in the training rows.
UsedCodes = Mapping[int, Sequence[float]]

# Reject splits whose information gain is only floating-point noise.
MIN_INFO_GAIN = 1e-12

_TREE_PARAMS = {
    "impurity": "gini",
    "maxDepth": 5,
    "maxBins": MAX_BINS,
    "minInfoGain": MIN_INFO_GAIN,
    "seed": SEED,
}

_ESTIMATORS = {
    DECISION_TREE: (DecisionTreeClassifier, _TREE_PARAMS),
    RANDOM_FOREST: (RandomForestClassifier, {**_TREE_PARAMS, "numTrees": 20}),
    LOGISTIC_REGRESSION: (LogisticRegression, {"family": "multinomial", "maxIter": 10}),
}

_MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class FittedModel:
    """An MLlib model fitted on the features in `spec`.

    A tree needs one bin per category and cannot have more bins than rows. For trees, each category
    code is therefore remapped to its index in `used_codes`, and unseen codes to the next index.
    """

    mllib: ClassificationModel
    spec: FeatureSpec
    used_codes: UsedCodes

    def transform(self, examples: DataFrame, **output_cols: str) -> DataFrame:
        """Score the ``features`` array. `output_cols` rename or disable MLlib's output columns."""
        vector = _feature_vector(self.spec, self.used_codes).alias(
            self.mllib.getFeaturesCol()
        )
        param_map = {
            self.mllib.getParam(name): value for name, value in output_cols.items()
        }
        scored_df = self.mllib.transform(examples.select("*", vector), param_map)
        return scored_df.drop(self.mllib.getFeaturesCol())


@dataclass(frozen=True)
class TrainingSet:
    """Labelled `examples` with a ``features`` array, plus the metadata needed for training."""

    examples: DataFrame
    spec: FeatureSpec
    max_bins: int
    row_count: int
    used_codes: UsedCodes

    @classmethod
    def measure(
        cls, examples: DataFrame, spec: FeatureSpec, max_bins: int
    ) -> "TrainingSet":
        """Build a training set, computing the row count and distinct category codes in one pass."""
        categorical_indices = [
            idx for idx, feature in enumerate(spec.features) if feature.categories
        ]
        code_exprs = (
            f"sort_array(collect_set(features[{idx}]))" for idx in categorical_indices
        )
        row_count, *distinct_codes = examples.selectExpr(
            "count(*)", *code_exprs
        ).first()
        if row_count == 0:
            raise ValueError("there are no labelled rows to learn from")
        return cls(
            examples,
            spec,
            max_bins,
            row_count,
            dict(zip(categorical_indices, distinct_codes)),
        )

    def where(self, condition: Column | str) -> "TrainingSet":
        """Return a training set filtered by `condition`."""
        return self.measure(self.examples.where(condition), self.spec, self.max_bins)

    @contextmanager
    def laid_out(self, fits: int = 1) -> Iterator["TrainingSet"]:
        """Deterministically repartition, sort and cache the examples for `fits` concurrent fits.

        MLlib's random sampling depends on partitioning and row order. Every task shuffles one
        histogram per tree node regardless of its row count, so the partition count grows slowly.
        """
        num_partitions = max(
            math.cbrt(self.row_count) / 5 / fits, self.row_count / _MAX_ROWS_PER_TASK
        )
        partitioned_df = self.examples.repartition(math.ceil(num_partitions), "lot")
        with cached(
            partitioned_df.sortWithinPartitions(*self.examples.columns)
        ) as examples:
            yield replace(self, examples=examples)

    def check_categories(self, max_bins: int) -> None:
        """Raise ValueError if a categorical feature has more than `max_bins` categories."""
        for idx, codes in self.used_codes.items():
            if len(codes) > max_bins:
                raise ValueError(
                    f"{self.spec.columns[idx]} has {len(codes)} categories in the training rows,"
                    f" but a tree has only {max_bins} bins"
                )

    def fit(self, name: str = DECISION_TREE, **settings: int) -> FittedModel:
        """Fit one classifier. `settings` are MLlib parameters that override the defaults.

        Trees treat categorical features as unordered, and fail if one has more categories than
        bins.
        """
        estimator, defaults = _ESTIMATORS[name]
        used_codes = {}
        if "maxBins" in defaults:
            used_codes, settings = self.used_codes, {
                "maxBins": self.max_bins,
                **settings,
            }
            self.check_categories(settings["maxBins"])
        nominal = [
            {"idx": idx, "num_vals": len(codes)} for idx, codes in used_codes.items()
        ]
        attributes = {"nominal": nominal} if nominal else {}
        feature_metadata = {
            "ml_attr": {"num_attrs": len(self.spec.features), "attrs": attributes}
        }
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
        train_df = self.examples.select(
            _feature_vector(self.spec, used_codes).alias(
                "vector", metadata=feature_metadata
            ),
            F.col(LABEL).cast("double").alias("label", metadata=label_metadata),
        )
        model = estimator(featuresCol="vector", **{**defaults, **settings}).fit(
            train_df
        )
        return FittedModel(model, self.spec, used_codes)

    def fit_each(self, names: Sequence[str]) -> dict[str, FittedModel]:
        """Fit the named classifiers concurrently."""
        spark = self.examples.sparkSession
        return dict(zip(names, map_concurrently(spark, self.fit, names, len(names))))


def cache_training_set(
    rows: DataFrame,
    spec: FeatureSpec,
    keep: Sequence[str] = (),
    max_bins: int = MAX_BINS,
) -> AbstractContextManager[TrainingSet]:
    """Return a context manager that caches the labels, features and `keep` columns of `rows`.

    Rows are hash-partitioned by their key, or by their feature values if there is no key column.
    """
    partition_key = F.xxhash64(
        KEY if KEY in rows.columns else _feature_array(rows, spec)
    ).alias("lot")
    examples = rows.select(partition_key, LABEL, *keep, _feature_array(rows, spec))
    return TrainingSet.measure(examples, spec, max_bins).laid_out()


def predict(model: FittedModel, rows: DataFrame) -> DataFrame:
    """Add a fitted model's class probabilities and ``prediction`` to raw input rows."""
    scored_df = model.transform(rows.select("*", _feature_array(rows, model.spec)))
    array_df = scored_df.select(
        *rows.columns, vector_to_array("probability").alias("shares")
    )
    fields = ", ".join(
        f"shares[{label}] AS {name}"
        for label, name in zip(CLASSES, PROBABILITY_COLUMNS)
    )
    probabilities_df = with_struct_fields(array_df, f"struct({fields})").drop("shares")
    return probabilities_df.selectExpr(
        "*", f"{argmax(PROBABILITY_COLUMNS)} AS prediction"
    )


def predict_per_model(
    models: Mapping[str, FittedModel], rows: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return the label column and one prediction column per model, named after the model."""
    scored_df = rows.select(LABEL, _feature_array(rows, spec))
    for name, model in models.items():
        scored_df = model.transform(
            scored_df, predictionCol=name, rawPredictionCol="", probabilityCol=""
        )
    return scored_df.drop("features")


def _feature_array(rows: DataFrame, spec: FeatureSpec) -> Column:
    return F.expr(array(spec.values(dict(rows.dtypes)))).alias("features")


def _feature_vector(spec: FeatureSpec, used_codes: UsedCodes) -> Column:
    """Convert the ``features`` array to an MLlib vector, reindexing the category codes."""
    exprs = [f"features[{idx}]" for idx in range(len(spec.features))]
    for idx, codes in used_codes.items():
        position = (
            f"array_position({constant(list(codes), 'array<double>')}, {exprs[idx]})"
        )
        exprs[idx] = f"double(pmod({position} - 1, {len(codes) + 1}))"
    return array_to_vector(F.expr(array(exprs)))
