"""Decision trees and forests stored as node lists and scored with SQL expressions."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from exosift.functions.numbers import argmax
from exosift.functions.sql import array, to_ddl, constant, double, let, quote
from exosift.models.classifier import PROBABILITY_COLUMNS
from exosift.operators.reshape import with_struct_fields
from exosift.schema import CLASSES

LEAF_COUNT_COLUMNS = [f"count_{class_no}" for class_no in CLASSES]

NODE_FIELDS = {
    "node_no": "int",
    "left_child": "int",
    "right_child": "int",
    "feature_no": "bigint",
    "threshold": "double",
    "left_codes": "array<int>",
    "class_counts": "array<bigint>",
}

# Trees up to this size are inlined as nested IF expressions, which compile to plain branches.
# Larger trees would bloat the query plan, so they are traversed through a constant lookup table.
_MAX_INLINED_NODES = 127


class Node(NamedTuple):
    """A split node or a leaf. Leaves use -1 for both children and the feature.

    A row goes left if its feature value is in `left_codes` or, when that is empty, is at most
    `threshold`. `class_counts` counts the training rows that reached the node, per class.
    """

    node_no: int
    left_child: int
    right_child: int
    feature_no: int
    threshold: float
    left_codes: Sequence[int]
    class_counts: Sequence[int]

    @property
    def is_leaf(self) -> bool:
        """Whether this node has no children."""
        return self.left_child < 0

    @property
    def shares(self) -> list[float]:
        """The fraction of the node's training rows in each class."""
        return [count / sum(self.class_counts) for count in self.class_counts]

    @property
    def prediction(self) -> int:
        """The majority class. Ties go to the lowest class index."""
        return self.class_counts.index(max(self.class_counts))


class Tree:
    """A decision tree whose root is node 0."""

    def __init__(self, nodes: Iterable[Node]):
        self.nodes = sorted(nodes)
        self._place = {node.node_no: index for index, node in enumerate(self.nodes)}
        children = [
            child
            for node in self.nodes
            if not node.is_leaf
            for child in (node.left_child, node.right_child)
        ]
        if sorted([0, *children]) != list(self._place) or len(self._place) != len(
            self.nodes
        ):
            raise ValueError("the nodes do not form one whole tree")

    def paths(self) -> Iterator[list[Node]]:
        """Yield each root-to-leaf path, from left to right."""
        stack = [[self._node(0)]]
        while stack:
            path = stack.pop()
            if path[-1].is_leaf:
                yield path
            else:
                stack.append([*path, self._node(path[-1].right_child)])
                stack.append([*path, self._node(path[-1].left_child)])

    def leaf_place(self, feature_columns: Sequence[str]) -> str:
        """Return a SQL expression for the index in `nodes` of the leaf that a row reaches."""
        columns = [quote(name) for name in feature_columns]
        if len(self.nodes) <= _MAX_INLINED_NODES:
            return self._as_conditions(self._node(0), columns)
        return self._as_table_walk(columns)

    def score(self, df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
        """Add ``leaf_no``, the leaf's class counts and probabilities, and ``prediction``."""
        fields = {
            "leaf_no": "int",
            **dict.fromkeys(LEAF_COUNT_COLUMNS, "bigint"),
            **dict.fromkeys(PROBABILITY_COLUMNS, "double"),
            "prediction": "int",
        }
        leaf_outputs = [
            (
                dict(
                    zip(
                        fields,
                        [
                            node.node_no,
                            *node.class_counts,
                            *node.shares,
                            node.prediction,
                        ],
                    )
                )
                if node.is_leaf
                else None
            )
            for node in self.nodes
        ]
        table = constant(leaf_outputs, f"array<struct<{to_ddl(fields)}>>")
        return with_struct_fields(df, f"{table}[{self.leaf_place(feature_columns)}]")

    def _node(self, node_no: int) -> Node:
        return self.nodes[self._place[node_no]]

    def _as_conditions(self, node: Node, columns: Sequence[str]) -> str:
        if node.is_leaf:
            return str(self._place[node.node_no])
        if node.left_codes:
            predicate = f"IN ({', '.join(map(double, node.left_codes))})"
        else:
            predicate = f"<= {double(node.threshold)}"
        left = self._as_conditions(self._node(node.left_child), columns)
        right = self._as_conditions(self._node(node.right_child), columns)
        return f"IF({columns[node.feature_no]} {predicate}, {left}, {right})"

    def _as_table_walk(self, columns: Sequence[str]) -> str:
        node_rows = [
            {
                "place": index,
                "feature": node.feature_no,
                "threshold": node.threshold,
                "codes": list(node.left_codes) or None,
                "children": [
                    self._place.get(node.left_child),
                    self._place.get(node.right_child),
                ],
            }
            for index, node in enumerate(self.nodes)
        ]
        node_type = (
            "struct<place int, feature int, threshold double, codes array<double>,"
            " children array<int>>"
        )
        root = constant(node_rows[0], node_type)
        table = constant(node_rows, f"array<{node_type}>")
        value = "inputs[node.feature]"
        goes_left = (
            f"coalesce(array_contains(node.codes, {value}), {value} <= node.threshold)"
        )
        next_node = (
            f"IF(node.feature < 0, node, {table}[node.children[IF({goes_left}, 0, 1)]])"
        )
        depth = max(map(len, self.paths())) - 1
        traversal = f"aggregate(sequence(1, {depth}), {root}, (node, level) -> {next_node}).place"
        return let("inputs", array(columns), traversal)


@dataclass(frozen=True)
class Forest:
    """An ensemble of trees whose class probabilities are averaged."""

    trees: Sequence[Tree]

    def score(self, df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
        """Add the class probabilities averaged over all trees, and ``prediction``."""
        probabilities, leaf_indices = [], []
        for tree in self.trees:
            leaf_indices.append(
                f"{len(probabilities)} + {tree.leaf_place(feature_columns)}"
            )
            probabilities += [
                dict(zip(PROBABILITY_COLUMNS, node.shares)) for node in tree.nodes
            ]
        fields = to_ddl(dict.fromkeys(PROBABILITY_COLUMNS, "double"))
        table = constant(probabilities, f"array<struct<{fields}>>")
        leaf_probabilities = f"transform({array(leaf_indices)}, leaf -> {table}[leaf])"
        leaves_df = with_struct_fields(df, f"struct({leaf_probabilities} AS _leaves)")

        def mean_expr(name: str) -> str:
            total = " + ".join(f"_leaves[{i}].{name}" for i in range(len(self.trees)))
            return f"({total}) / {len(self.trees)} AS {name}"

        mean_df = leaves_df.selectExpr("*", *map(mean_expr, PROBABILITY_COLUMNS)).drop(
            "_leaves"
        )
        return mean_df.selectExpr("*", f"{argmax(PROBABILITY_COLUMNS)} AS prediction")
