"""Save and load models as three small Parquet tables.

``saved_features`` lists the ordered features with their fill values and categories,
``saved_nodes`` holds the trees, and ``saved_weights`` holds the logistic regression weights. Each
save creates a new version under the model's path, and loading reads the latest complete version.
An unversioned directory containing the three tables can also be loaded.
"""

import json
from collections import defaultdict
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from exosift.functions.sql import to_ddl
from exosift.models.classifier import (
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Classifier,
    Scorer,
)
from exosift.models.features import Feature, FeatureSpec
from exosift.models.logistic import WEIGHT_FIELDS, ClassWeights, LogisticModel
from exosift.models.trees import NODE_FIELDS, Forest, Node, Tree
from exosift.operators.reshape import create_small_dataframe
from exosift.session import map_concurrently, run_concurrently
from exosift.sources.dataset import table_path
from exosift.storage import latest_version, new_version

_TABLE_SCHEMAS = {
    "saved_features": {
        "column_name": "string",
        "feature_no": "bigint",
        "fill_value": "double",
        "categories": "array<string>",
    },
    "saved_nodes": {"model_name": "string", "tree_no": "int", **NODE_FIELDS},
    "saved_weights": WEIGHT_FIELDS,
    "saved_details": {"document": "string"},
}

# Models are embedded in the query plan, so tables larger than this are rejected.
_MAX_ROWS = 1_000_000


def collect_model_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect a model table to the driver, raising ValueError if it exceeds `_MAX_ROWS`."""
    rows = df.take(_MAX_ROWS + 1)
    if len(rows) > _MAX_ROWS:
        raise ValueError(f"{description} has more than {_MAX_ROWS} rows")
    return rows


def save_models(
    spark: SparkSession,
    path: str,
    spec: FeatureSpec,
    models: Mapping[str, Classifier],
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Save models that share a feature spec as a new version at `path`.

    `metadata`, such as hyperparameters and test results, is stored alongside them as JSON.
    """
    rows_by_table = defaultdict(list)
    rows_by_table["saved_details"].append([json.dumps(metadata or {})])
    for feature_idx, (name, fill_value, categories) in enumerate(spec.features):
        rows_by_table["saved_features"].append(
            (name, feature_idx, fill_value, categories)
        )
    for name, model in models.items():
        if isinstance(model, LogisticModel):
            rows_by_table["saved_weights"] += model.classes
        else:
            for tree_idx, tree in enumerate(
                model.trees if isinstance(model, Forest) else [model]
            ):
                rows_by_table["saved_nodes"] += [
                    (name, tree_idx, *node) for node in tree.nodes
                ]
    with new_version(spark, path) as version:

        def write_table(table: str) -> None:
            df = create_small_dataframe(
                spark, rows_by_table[table], _TABLE_SCHEMAS[table]
            )
            df.write.parquet(table_path(version, table))

        map_concurrently(spark, write_table, rows_by_table, len(rows_by_table))


class SavedModels:
    """A model reader pinned to the latest version at construction. Later saves do not affect it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = latest_version(spark, path) or path

    def features(self) -> FeatureSpec:
        """Load the feature spec."""
        rows = sorted(self._rows("saved_features"), key=lambda row: row.feature_no)
        if [row.feature_no for row in rows] != list(range(len(rows))):
            raise ValueError(
                f"the features in {self._folder} are not numbered from 0 without gaps"
            )
        return FeatureSpec(
            [
                Feature(row.column_name, row.fill_value, tuple(row.categories))
                for row in rows
            ]
        )

    def model(self, name: str = DECISION_TREE) -> Classifier:
        """Load 'decision_tree', 'random_forest' or 'logistic_regression'."""
        if name == LOGISTIC_REGRESSION:
            return LogisticModel(
                sorted(ClassWeights(*row) for row in self._rows("saved_weights"))
            )
        nodes_by_tree = defaultdict(list)
        for _, tree_idx, *node_values in self._rows("saved_nodes", model_name=name):
            nodes_by_tree[tree_idx].append(Node(*node_values))
        trees = [Tree(nodes_by_tree[tree_idx]) for tree_idx in sorted(nodes_by_tree)]
        if not trees or (name != RANDOM_FOREST and len(trees) > 1):
            raise ValueError(
                f"{self._folder} holds {len(trees)} trees for the model {name}"
            )
        return Forest(trees) if name == RANDOM_FOREST else trees[0]

    def scorer(self, name: str = DECISION_TREE) -> Scorer:
        """Load a model together with its feature spec."""
        return Scorer(
            *run_concurrently(self._spark, self.features, lambda: self.model(name))
        )

    def details(self) -> dict[str, Any]:
        """Load the metadata saved with the models."""
        return json.loads(self._rows("saved_details")[0].document)

    def _rows(self, table: str, model_name: str | None = None) -> list[Row]:
        reader = self._spark.read.schema(to_ddl(_TABLE_SCHEMAS[table]))
        df = reader.parquet(table_path(self._folder, table))
        if model_name:
            df = df.where(F.col("model_name") == model_name)
        return collect_model_rows(df, f"{table} in {self._folder}")
