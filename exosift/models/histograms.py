"""Class-count histograms per tree node and bin, and split selection by Gini impurity.

Binning, candidate splits and tie-breaking follow MLlib's rules, so hyperparameters are evaluated
on exactly the tree that MLlib would fit with them.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Bins(NamedTuple):
    """A feature's bins, defined by numeric thresholds or known category codes.

    An extra final bin holds all other values. `by_subsets` marks a categorical feature with few
    enough categories to evaluate every subset as a split.
    """

    edges: np.ndarray
    is_text: bool = False
    by_subsets: bool = False

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value."""
        indices = np.searchsorted(self.edges, values)
        if self.is_text:
            indices[self.edges.take(indices, mode="clip") != values] = len(self.edges)
        return indices


class Split(NamedTuple):
    """A node's best split.

    `right_bins` is a bitmask of the bins routed to the right child. `feature_no` is -1 if the
    node has no valid split.
    """

    feature_no: int
    right_bins: bytes
    class_counts: list[int]
    left_counts: list[int]


def compute_bin_thresholds(
    values: np.ndarray, expected_rows: float, max_bins: int
) -> np.ndarray:
    """Return thresholds for approximately equal-frequency bins.

    If there are fewer than `expected_rows` values, the remainder are counted as zeros.
    """
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    num_zeros = expected_rows - counts.sum()
    if num_zeros > sys.float_info.epsilon * counts.sum() * 100:
        idx = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, idx, 0)
        counts = np.insert(counts * 1.0, idx, num_zeros)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    selected = []
    cumulative_counts = np.cumsum(counts).tolist()
    target = stride = expected_rows / max_bins
    for idx in range(len(midpoints)):
        if abs(cumulative_counts[idx] - target) < abs(
            cumulative_counts[idx + 1] - target
        ):
            selected.append(idx)
            target += stride
    return midpoints[selected]


def compute_bin_offsets(features: Sequence[Bins]) -> np.ndarray:
    """Return each feature's offset in the concatenated bins, followed by the total bin count."""
    return np.cumsum([0, *(len(bins.edges) + 1 for bins in features)])


class GrowingTree:
    """A decision tree grown on binned rows. `open_nodes` are the leaves that may still be split."""

    def __init__(self, features: Sequence[Bins], num_classes: int):
        self.features = features
        self.classes = num_classes
        self.starts = compute_bin_offsets(features)
        self.depth, self.open_nodes = 0, [0]
        self.predictions = [0]
        self._splits: dict[int, tuple[int, int, bytes]] = {}

    @property
    def cells(self) -> int:
        """The number of cells in a node's histogram, one per class and bin."""
        return self.classes * int(self.starts[-1])

    def add_level(self, splits: Sequence[Split]) -> None:
        """Apply a split to each open node. Impure children become the new open nodes."""
        parents, self.open_nodes = self.open_nodes, []
        for node, (feature_idx, right_bins, counts, left_counts) in zip(
            parents, splits, strict=True
        ):
            self.predictions[node] = counts.index(max(counts))
            if feature_idx < 0:
                continue
            self._splits[node] = len(self.predictions), feature_idx, right_bins
            for child_counts in (
                left_counts,
                [total - left for total, left in zip(counts, left_counts)],
            ):
                if max(child_counts) < sum(child_counts):
                    self.open_nodes.append(len(self.predictions))
                self.predictions.append(child_counts.index(max(child_counts)))
        self.depth += 1

    def reached(self, rows: np.ndarray, max_depth: int) -> np.ndarray:
        """Return the node each row reaches after traversing at most `max_depth` levels."""
        num_nodes = len(self.predictions)
        mask_bytes = -(-np.diff(self.starts).max() // 8)
        left_child = np.arange(num_nodes)
        split_feature = np.zeros(num_nodes, int)
        bitmasks = [bytes(mask_bytes)] * num_nodes
        for node, split in self._splits.items():
            left_child[node], split_feature[node], bitmasks[node] = split
        goes_right = np.unpackbits(np.frombuffer(b"".join(bitmasks), np.uint8))
        bit_offsets = np.arange(num_nodes) * mask_bytes * 8 - self.starts[split_feature]
        nodes = np.zeros(len(rows), int)
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for _ in range(min(max_depth, self.depth)):
            bins = rows.take(row_offsets + split_feature[nodes])
            nodes = left_child[nodes] + goes_right[bit_offsets[nodes] + bins]
        return nodes

    def count(
        self, rows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the open nodes' concatenated histograms as nonzero cell indices and counts."""
        position_by_node = np.full(len(self.predictions), -1)
        position_by_node[self.open_nodes] = np.arange(len(self.open_nodes))
        positions = position_by_node[self.reached(rows, self.depth)]
        is_open = positions >= 0
        offsets = (positions * self.classes + labels)[is_open] * self.starts[-1]
        dtype = np.int32 if len(self.open_nodes) * self.cells < 2**31 else np.int64
        return np.unique(
            offsets.astype(dtype)[:, None] + rows[is_open], return_counts=True
        )


# Trees keyed by (minimum leaf size, held-out fold).
Trees = Mapping[tuple[int, int], GrowingTree]


def iter_tree_blocks(
    blocks: Iterator[pa.RecordBatch], trees: Trees
) -> Iterator[tuple[dict[str, int], GrowingTree, np.ndarray, np.ndarray]]:
    """Decode each non-empty block and yield (key, tree, rows, labels) for each tree of its fold."""
    for batch in blocks:
        for block_fold, row_data, label_data in zip(
            batch["fold"], batch["rows"], batch["labels"]
        ):
            labels = np.frombuffer(label_data.as_buffer(), np.uint8)
            for (min_rows, fold), tree in trees.items():
                if fold == block_fold.as_py() and len(labels):
                    rows = np.frombuffer(
                        row_data.as_buffer(), np.min_scalar_type(tree.starts[-1])
                    )
                    key = {"min_rows": min_rows, "fold": fold}
                    yield key, tree, rows.reshape(len(labels), -1), labels


def find_best_splits(
    histograms: np.ndarray,
    features: Sequence[Bins],
    min_rows: int,
    min_info_gain: float,
) -> Iterator[Split]:
    """Return each node's best split, given histograms of shape (classes, nodes, bins).

    Ties go to the first candidate split.
    """
    offsets = compute_bin_offsets(features)
    num_nodes = histograms.shape[1]
    totals = histograms[:, :, : offsets[1]].sum(axis=2, keepdims=True)
    best_gains = np.full(num_nodes, -np.inf)
    best_features = np.full(num_nodes, -1)
    left_counts = np.zeros(histograms.shape[:2], int)
    goes_left = np.zeros((num_nodes, np.diff(offsets).max()), bool)
    for feature_idx, (edges, is_categorical, by_subsets) in enumerate(features):
        num_edges = len(edges)
        if num_edges < (2 if is_categorical else 1):
            continue
        counts = histograms[
            :, :, offsets[feature_idx] : offsets[feature_idx] + num_edges
        ]
        ranks = np.broadcast_to(np.arange(num_edges), (num_nodes, num_edges))
        if by_subsets:
            subsets = (
                np.arange(1, 2 ** (num_edges - 1))[:, None] >> np.arange(num_edges) & 1
            )
            left = counts @ subsets.T
        elif is_categorical:
            impurity_order = np.argsort(_gini(counts), kind="stable")
            ranks = np.argsort(impurity_order)
            left = np.take_along_axis(counts, impurity_order[None], axis=2).cumsum(
                axis=2
            )
        else:
            left = counts.cumsum(axis=2)
        gains = _compute_split_gains(totals, left, min_rows)
        max_gains = gains.max(axis=1)
        improved = np.flatnonzero(
            (max_gains > best_gains) & (max_gains >= min_info_gain)
        )
        split_idx = gains[improved].argmax(axis=1)
        best_gains[improved], best_features[improved] = max_gains[improved], feature_idx
        left_counts[:, improved] = left[:, improved, split_idx]
        left_mask = (
            subsets[split_idx] if by_subsets else ranks[improved] <= split_idx[:, None]
        )
        goes_left[improved, :num_edges] = left_mask
        # Route categories unseen in training to the child with more categories.
        goes_left[improved, num_edges] = is_categorical & (
            left_mask.sum(axis=1) > num_edges / 2
        )
    right_bins = map(bytes, np.packbits(~goes_left, axis=1))
    class_counts = totals[:, :, 0].T.tolist()
    return map(
        Split, best_features.tolist(), right_bins, class_counts, left_counts.T.tolist()
    )


def _compute_split_gains(
    totals: np.ndarray, left: np.ndarray, min_rows: int
) -> np.ndarray:
    right = totals - left
    num_rows = totals.sum(axis=0)
    num_left = left.sum(axis=0)
    num_right = right.sum(axis=0)
    gains = (
        _gini(totals)
        - num_left / num_rows * _gini(left)
        - num_right / num_rows * _gini(right)
    )
    return np.where(np.minimum(num_left, num_right) >= min_rows, gains, -np.inf)


def _gini(counts: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of counts with classes on axis 0, or NaN where all counts are 0."""
    impurity = 1.0
    with np.errstate(invalid="ignore"):
        for proportion in counts / counts.sum(axis=0):
            impurity = impurity - proportion * proportion
    return impurity
