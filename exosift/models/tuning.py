"""Cross-validated tuning of a tree's maximum depth and minimum leaf size.

Trees are grown greedily, level by level, so a shallow tree is a truncation of a deeper one. Only
the deepest tree is grown for each fold and leaf size, and shallower ones are derived from it. All
trees share one scan per level, and score the same as a separate fit per parameter set and fold.
"""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import functions as F

from exosift.models.fold_trees import (
    bin_in_blocks,
    count_correct,
    find_bins,
    grow_trees,
)
from exosift.models.histograms import GrowingTree
from exosift.models.training import FittedModel, TrainingSet
from exosift.operators.splits import NUM_FOLDS
from exosift.schema import CLASSES
from exosift.session import map_concurrently
from exosift.storage import cached

DEPTHS = (5, 10, 15)
LEAF_SIZES = (1, 2, 4)


class CrossValidationResult(NamedTuple):
    """A hyperparameter combination and its accuracy on each held-out fold."""

    max_depth: int
    min_rows: int
    accuracies: Sequence[float]

    @property
    def mean_accuracy(self) -> float:
        """The unweighted mean accuracy across folds."""
        return sum(self.accuracies) / len(self.accuracies)


def cross_validate(
    training: TrainingSet,
    depths: Sequence[int] = DEPTHS,
    leaf_sizes: Sequence[int] = LEAF_SIZES,
    num_folds: int = NUM_FOLDS,
) -> list[CrossValidationResult]:
    """Evaluate every hyperparameter combination. `training` must have a ``fold_no`` column."""
    if min(depths) < 0 or min(leaf_sizes) < 1:
        raise ValueError("a depth must be at least 0, and a leaf size at least 1")
    spark = training.examples.sparkSession
    fold_sizes = dict(training.examples.groupBy("fold_no").count().collect())
    if set(fold_sizes) != set(range(num_folds)):
        raise ValueError(
            f"each of the {num_folds} folds needs rows, but they have {fold_sizes}"
        )
    trials = list(itertools.product(leaf_sizes, range(num_folds)))
    with training.laid_out(fits=len(trials)) as shared_training:
        train_filters = [F.col("fold_no") != fold for fold in range(num_folds)]
        bins = find_bins(
            map_concurrently(spark, shared_training.where, train_filters, num_folds)
        )

    trees = {
        (min_rows, fold): GrowingTree(bins[fold], len(CLASSES))
        for min_rows, fold in trials
    }
    with cached(bin_in_blocks(training.examples, bins)) as blocks:
        grow_trees(trees, blocks, max(depths))
        correct = count_correct(trees, blocks, depths)
    return [
        CrossValidationResult(
            *params, [correct[*params, i] / fold_sizes[i] for i in range(num_folds)]
        )
        for params in itertools.product(depths, leaf_sizes)
    ]


def select_best_params(
    scores: Sequence[CrossValidationResult],
) -> CrossValidationResult:
    """Return the most accurate result. Ties go to the lower depth, then the lower leaf size."""
    return min(
        scores,
        key=lambda score: (-score.mean_accuracy, score.max_depth, score.min_rows),
    )


def fit_tuned_tree(training: TrainingSet) -> tuple[CrossValidationResult, FittedModel]:
    """Select the best hyperparameters and fit a tree with them on the full training set."""
    best = select_best_params(cross_validate(training))
    return best, training.fit(
        maxDepth=best.max_depth, minInstancesPerNode=best.min_rows
    )
