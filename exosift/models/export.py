"""Convert MLlib models to plain nodes and weights for saving and scoring."""

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, Row, SparkSession

from exosift.models.classifier import Classifier
from exosift.models.logistic import ClassWeights, LogisticModel
from exosift.models.store import collect_model_rows
from exosift.models.training import FittedModel
from exosift.models.trees import Forest, Node, Tree
from exosift.storage import temporary_folder

# MLlib returns an infinite intercept for single-class data. This cap gives the same predictions.
_MAX_INTERCEPT = 1e300

# Maps each string feature's index to a lookup from its codes to MLlib category indices.
Categories = Mapping[int, Mapping[int, int]]


def export_model(spark: SparkSession, fitted: FittedModel) -> Classifier:
    """Convert a fitted tree, forest or logistic regression to an equivalent `Classifier`."""
    model = fitted.mllib
    if isinstance(model, LogisticRegressionModel):
        intercepts = np.clip(
            model.interceptVector.toArray(), None, _MAX_INTERCEPT
        ).tolist()
        weights = model.coefficientMatrix.toArray().tolist()
        return LogisticModel(
            [
                ClassWeights(label, *row)
                for label, row in enumerate(zip(intercepts, weights))
            ]
        )
    categories = {}
    for feature_index, used_codes in fitted.used_codes.items():
        _, fill_value, vocabulary = fitted.spec.features[feature_index]
        category_by_code = {code: category for category, code in enumerate(used_codes)}
        codes = {*range(len(vocabulary)), int(fill_value)}
        categories[feature_index] = {
            code: category_by_code.get(code, len(used_codes)) for code in codes
        }
    # PySpark only exposes a tree's nodes through the saved model.
    with temporary_folder(spark, "model") as temp_dir:
        model.save(f"{temp_dir}/model")
        trees = MllibTrees(spark, f"{temp_dir}/model").converted(categories)
    return (
        Forest(trees)
        if isinstance(model, RandomForestClassificationModel)
        else trees[0]
    )


class MllibTrees:
    """The nodes of an MLlib decision tree or random forest classifier saved at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        nodes = spark.read.parquet(f"{path.rstrip('/')}/data")
        if "treeID" not in nodes.columns:
            nodes = nodes.selectExpr("0 AS treeID", "struct(*) AS nodeData")
        self._rows = collect_model_rows(nodes, path)

    def codes_told_apart(self, feature_index: int) -> int:
        """Return a bound at or above which a feature's codes take the same branch at each split."""
        splits = (row.nodeData.split for row in self._rows)
        limits = (
            (
                split.numCategories
                if split.numCategories >= 0
                else math.floor(split.leftCategoriesOrThreshold[0]) + 1
            )
            for split in splits
            if split.featureIndex == feature_index
        )
        return max([0, *limits])

    def converted(self, categories: Categories) -> list[Tree]:
        """Return the converted trees, listing all left-branch codes at each categorical split."""
        nodes_by_tree = defaultdict(list)
        for row in self._rows:
            nodes_by_tree[row.treeID].append(_node(row.nodeData, categories))
        trees = [Tree(nodes_by_tree[tree_id]) for tree_id in sorted(nodes_by_tree)]
        # On very small datasets a tree's bootstrap sample may be empty, so it contributes no vote.
        return [tree for tree in trees if any(tree.nodes[0].class_counts)]


def restore_mllib_tree(metadata: DataFrame, nodes: DataFrame, output_dir: str) -> None:
    """Write a tree in MLlib's format from its archived metadata and node tables."""
    metadata.select("metadata_json").write.text(f"{output_dir}/metadata")
    nodes.selectExpr(
        "int(node_id) AS id",
        "prediction",
        "impurity",
        "impurity_stats AS impurityStats",
        "raw_count AS rawCount",
        "gain",
        "left_child AS leftChild",
        "right_child AS rightChild",
        """struct(
            feature_index AS featureIndex,
            left_categories_or_threshold AS leftCategoriesOrThreshold,
            num_categories AS numCategories) AS split""",
    ).write.parquet(f"{output_dir}/data")


def _node(node_data: Row, categories: Categories) -> Node:
    class_counts = [round(count) for count in node_data.impurityStats]
    if node_data.leftChild < 0:
        return Node(node_data.id, -1, -1, -1, 0.0, [], class_counts)
    feature_index, split_values, num_categories = node_data.split
    node_fields = node_data.id, node_data.leftChild, node_data.rightChild, feature_index
    if num_categories < 0:
        return Node(*node_fields, split_values[0], [], class_counts)
    # MLlib routes unseen categories to the branch with more categories.
    left_codes = sorted(
        code
        for code, category in categories[feature_index].items()
        if category in split_values
        or (category >= num_categories and len(split_values) > num_categories / 2)
    )
    # A split with no left codes falls back to its threshold, so use -1 to send every code right.
    return Node(*node_fields, 0.0 if left_codes else -1.0, left_codes, class_counts)
