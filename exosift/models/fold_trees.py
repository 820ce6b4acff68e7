"""Train decision trees for all folds and minimum leaf sizes together, with one scan per level.

Rows are binned once and cached in blocks. At each level, the blocks are aggregated into sparse
histograms and shuffled by node. Executors then merge the histograms and find the best splits, so
only those splits are collected to the driver. Unlike in a separate MLlib fit, the category subsets
of a categorical feature are evaluated once per node rather than once per row.
"""

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.models.histograms import (
    Bins,
    GrowingTree,
    Split,
    Trees,
    find_best_splits,
    compute_bin_offsets,
    compute_bin_thresholds,
    iter_tree_blocks,
)
from exosift.models.training import MIN_INFO_GAIN, TrainingSet
from exosift.schema import CLASSES, LABEL

_ROWS_PER_BLOCK = 300_000
_NODES_PER_GROUP = 64

# MLlib computes thresholds from a sample of at least this size, and derives the sampling seed from
# the tree's seed.
_MIN_SAMPLE_ROWS = 10_000
_SAMPLE_SEED = 444_206_279


def find_bins(folds: Sequence[TrainingSet]) -> list[list[Bins]]:
    """Return the bins an MLlib tree would use, indexed by training set and then by feature."""
    for fold in folds:
        fold.check_categories(fold.max_bins)
    bin_limits = [min(fold.max_bins, fold.row_count) for fold in folds]
    sample_sizes = [max(max_bins**2, _MIN_SAMPLE_ROWS) for max_bins in bin_limits]
    fractions = [
        min(size / fold.row_count, 1.0) for size, fold in zip(sample_sizes, folds)
    ]
    expected_rows = [
        fraction * fold.row_count for fraction, fold in zip(fractions, folds)
    ]

    def compute_edges(group: pa.Table) -> pa.Table:
        fold = group["fold"][0].as_py()
        edges = compute_bin_thresholds(
            group["value"].to_numpy(), expected_rows[fold], bin_limits[fold]
        )
        return (
            group.select(["fold", "no"])
            .slice(0, 1)
            .append_column("edges", pa.array([edges]))
        )

    samples = (
        _sample(fold.examples.select("features"), fraction)
        .selectExpr(f"{fold_idx} AS fold", "posexplode(features) AS (no, value)")
        .where(~F.col("no").isin(list(fold.used_codes)))
        for fold_idx, (fold, fraction) in enumerate(zip(folds, fractions))
    )
    grouped = functools.reduce(DataFrame.union, samples).groupBy("fold", "no")
    edge_rows = grouped.applyInArrow(
        compute_edges, "fold int, no int, edges array<double>"
    ).collect()
    bins = {
        (fold_idx, idx): Bins(np.array(edges)) for fold_idx, idx, edges in edge_rows
    }
    for fold_idx, (fold, max_bins) in enumerate(zip(folds, bin_limits)):
        for idx, codes in fold.used_codes.items():
            bins[fold_idx, idx] = Bins(
                np.array(codes), True, 2 ** len(codes) - 2 <= max_bins
            )
    feature_indices = range(len(folds[0].spec.features))
    return [
        [bins[fold_idx, idx] for idx in feature_indices]
        for fold_idx in range(len(folds))
    ]


def bin_in_blocks(examples: DataFrame, bins: Sequence[Sequence[Bins]]) -> DataFrame:
    """Bin all examples once per ``fold``, packing its validation rows into ``held_out`` blocks."""

    def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += len(batch)
            if num_rows >= _ROWS_PER_BLOCK:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield pa.Table.from_batches(buffer)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in buffer_batches(batches):
            values = (
                table["features"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
            )
            labels = table[LABEL].to_numpy().astype(np.uint8)
            fold_ids = table["fold_no"].to_numpy()
            for fold, fold_bins in enumerate(bins):
                offsets = compute_bin_offsets(fold_bins)
                binned = np.empty(values.shape, np.min_scalar_type(offsets[-1]))
                for idx, feature_bins in enumerate(fold_bins):
                    binned[:, idx] = offsets[idx] + feature_bins.of(values[:, idx])
                for held_out in (False, True):
                    mask = (fold_ids == fold) == held_out
                    block = {
                        "rows": [binned[mask].tobytes()],
                        "labels": [labels[mask].tobytes()],
                    }
                    yield pa.record_batch(
                        {"fold": [fold], "held_out": [held_out], **block}
                    )

    schema = "fold long, held_out boolean, rows binary, labels binary"
    return examples.select("fold_no", LABEL, "features").mapInArrow(
        encode_blocks, schema
    )


def grow_trees(trees: Trees, blocks: DataFrame, max_depth: int) -> None:
    """Grow each tree in place to at most `max_depth` levels, excluding its held-out rows."""
    for _ in range(max(max_depth, 1)):
        active = {key: tree for key, tree in trees.items() if tree.open_nodes}
        if not active:
            return
        splits_df = _splits(
            active, _compute_histograms(active, blocks.where("NOT held_out"))
        )
        for key, rows in itertools.groupby(
            sorted(splits_df.collect()), lambda row: row[:2]
        ):
            trees[key].add_level([Split(*row[3:]) for row in rows])


def count_correct(
    trees: Trees, blocks: DataFrame, depths: Sequence[int]
) -> dict[tuple[int, int, int], int]:
    """Count correct predictions on held-out rows, keyed by (depth, minimum leaf size, fold)."""

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, tree, rows, labels in iter_tree_blocks(batches, trees):
            for depth in set(depths):
                correct = np.sum(
                    np.take(tree.predictions, tree.reached(rows, depth)) == labels
                )
                yield pa.RecordBatch.from_pylist(
                    [{"depth": depth, **key, "correct": correct}]
                )

    schema = "depth long, min_rows long, fold long, correct long"
    scores = (
        blocks.where("held_out")
        .mapInArrow(score_blocks, schema)
        .groupBy("depth", "min_rows", "fold")
    )
    return {row[:3]: row[3] for row in scores.sum("correct").collect()}


def _sample(df: DataFrame, fraction: float) -> DataFrame:
    """Sample the same rows as MLlib. ``DataFrame.sample`` differs even with the same seed."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, _SAMPLE_SEED)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _compute_histograms(trees: Trees, blocks: DataFrame) -> DataFrame:
    """Return a sparse histogram for each block and group of open nodes.

    A group is identified by ``first``, the index of its first node in the tree's `open_nodes`.
    """

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, tree, rows, labels in iter_tree_blocks(batches, trees):
            cells, counts = tree.count(rows, labels)
            group_starts = np.arange(0, len(tree.open_nodes), _NODES_PER_GROUP)
            bounds = np.searchsorted(cells, group_starts[1:] * tree.cells)
            columns = {name: [value] * len(group_starts) for name, value in key.items()}
            columns["first"] = group_starts
            relative_cells = cells % (_NODES_PER_GROUP * tree.cells)
            for name, values in (("cells", relative_cells), ("counts", counts)):
                columns[name] = [
                    part.tobytes() for part in np.split(values.astype("<u4"), bounds)
                ]
            yield pa.record_batch(columns)

    schema = "min_rows long, fold long, first long, cells binary, counts binary"
    return blocks.mapInArrow(build_histograms, schema)


def _splits(trees: Trees, histograms: DataFrame) -> DataFrame:
    """Merge the partial histograms and return the best `Split` for each open node.

    The ``place`` column is the node's index in its tree's `open_nodes`.
    """
    shapes = {
        key: (tree.features, len(tree.open_nodes), tree.cells)
        for key, tree in trees.items()
    }
    keys = ["min_rows", "fold", "first"]
    num_classes = len(CLASSES)

    def select_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        min_rows, fold, group_start = (part.as_py() for part in key)
        features, num_open_nodes, cells_per_node = shapes[min_rows, fold]
        num_nodes = min(_NODES_PER_GROUP, num_open_nodes - group_start)
        merged = np.zeros(num_nodes * cells_per_node, np.int64)
        for batch in batches:
            for cells, counts in zip(batch["cells"], batch["counts"]):
                indices = np.frombuffer(cells.as_buffer(), "<u4")
                merged[indices] += np.frombuffer(counts.as_buffer(), "<u4")
        by_class = merged.reshape(num_nodes, num_classes, -1).swapaxes(0, 1)
        splits = enumerate(
            find_best_splits(by_class, features, min_rows, MIN_INFO_GAIN), group_start
        )
        tree_key = {"min_rows": min_rows, "fold": fold}
        yield pa.RecordBatch.from_pylist(
            [
                {**tree_key, "place": position, **split._asdict()}
                for position, split in splits
            ]
        )

    # Set the partition count explicitly, because a group's byte size does not reflect its cost.
    num_groups = (
        sum(len(tree.open_nodes) for tree in trees.values()) // _NODES_PER_GROUP + 1
    )
    num_partitions = min(
        num_groups, histograms.sparkSession.sparkContext.defaultParallelism
    )
    schema = """min_rows long, fold long, place long,
        feature_no long, right_bins binary, class_counts array<long>, left_counts array<long>"""
    return (
        histograms.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(select_splits, schema)
    )
