"""Linear models over hashed text features, trained on a bounded sample to score a full dataset."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from exosift.llm.arrays import counts_to_offsets, offsets_to_segment_ids, concat_ranges
from exosift.llm.batches import (
    Batches,
    column_to_numpy,
    flatten_bytes,
    slice_by_text_bytes,
    to_binaries,
)
from exosift.llm.frames import sanitize_text
from exosift.storage import latest_version, new_version

FEATURE_BITS = 22
FEATURES = 1 << FEATURE_BITS

# Maximum number of non-zero features, at eight bytes each, held in memory during training.
MAX_SAMPLE_ENTRIES = 12_000_000

_MODEL_SCHEMA = "columns array<long>, weights array<double>, intercepts array<double>"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: row ``i`` has the entries ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, row_ids: np.ndarray, hashes: np.ndarray, rows: int
    ) -> "SparseRows":
        """Build a matrix of hashed feature counts per row."""
        columns = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        flat_indices, counts = np.unique(
            row_ids * FEATURES + columns, return_counts=True
        )
        offsets = np.searchsorted(flat_indices, np.arange(rows + 1) * FEATURES)
        return cls(
            offsets,
            (flat_indices % FEATURES).astype(np.int32),
            counts.astype(np.float32),
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return the given rows."""
        counts = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], counts)
        return SparseRows(
            counts_to_offsets(counts), self.columns[entries], self.values[entries]
        )

    def restricted(self, columns: np.ndarray) -> "SparseRows":
        """Return the given columns, reindexed from 0."""
        column_map = np.full(FEATURES, -1, np.int32)
        column_map[columns] = np.arange(len(columns))
        entries = np.flatnonzero((column_map >= 0)[self.columns])
        offsets = np.searchsorted(entries, self.offsets)
        return SparseRows(
            offsets, column_map[self.columns[entries]], self.values[entries]
        )

    def holders(self) -> np.ndarray:
        """Return each hashed feature's document frequency: the number of rows that contain it."""
        counts = np.zeros(FEATURES, np.int32)
        np.add.at(counts, self.columns, np.int32(1))
        return counts

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        products = weights[self.columns] * self.values
        return np.bincount(
            offsets_to_segment_ids(self.offsets), products, len(self.offsets) - 1
        ).astype(float)

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        products = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, products, num_columns)


Featuriser = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class LinearModel:
    """A model with `weights` for selected hashed feature `columns` and one or more `intercepts`."""

    columns: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> "LinearModel":
        """Deserialize a model from a Spark row in the `to_batch` format."""
        return cls(
            np.array(row.columns, np.int64),
            np.array(row.weights),
            np.array(row.intercepts),
        )

    def to_batch(self) -> pa.RecordBatch:
        """Serialize the model as a single-row batch of list columns."""
        return pa.record_batch({name: [values] for name, values in vars(self).items()})

    def margin(self, featuriser: Featuriser) -> Column:
        """Return the weighted sum of the features of the full ``text``, without an intercept."""

        @F.arrow_udf("double")
        def compute_margins(texts: pa.Array) -> pa.Array:
            weights = np.zeros(FEATURES, np.float32)
            weights[self.columns] = self.weights
            slices = slice_by_text_bytes([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([featuriser(s["text"]).times(weights) for s in slices])
            )

        # Mark the UDF nondeterministic so that a filter on the margin does not evaluate it twice.
        return compute_margins.asNondeterministic()(sanitize_text())


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Save a model as a new version at `path`, superseding any earlier one."""
    model_df = spark.createDataFrame(pa.table(model.to_batch()), _MODEL_SCHEMA)
    with new_version(spark, path) as version_path:
        model_df.write.parquet(version_path)


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load the latest model version at `path`."""
    return LinearModel.from_row(
        spark.read.parquet(latest_version(spark, path) or path).first()
    )


def fit_sample(
    sample: DataFrame,
    featuriser: Featuriser,
    fit: Callable[[SparseRows, np.ndarray], LinearModel],
) -> LinearModel:
    """Fit a model to a bounded sample with ``doc_id``, ``text`` and an integer ``target``.

    Features are extracted before the shuffle. A single task then reads the rows in a deterministic
    random order, up to `MAX_SAMPLE_ENTRIES` features, and calls `fit` with features and targets.
    """

    def extract_features(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches):
            features = featuriser(batch["text"])
            yield pa.record_batch(
                {
                    "lot": batch["lot"],
                    "target": batch["target"],
                    "columns": to_binaries(features.columns, features.offsets),
                    "values": to_binaries(
                        features.values.astype(np.float32), features.offsets
                    ),
                }
            )

    def fit_partition(batches: Batches) -> Batches:
        yield fit(*_collect_training_data(batches)).to_batch()

    sort_key = F.xxhash64("target", "doc_id", "text").alias("lot")
    models = (
        sample.select(sort_key, F.col("target").cast("long"), sanitize_text())
        .mapInArrow(
            extract_features, "lot long, target long, columns binary, values binary"
        )
        .repartition(1)
        .sortWithinPartitions("lot")
        .mapInArrow(fit_partition, _MODEL_SCHEMA)
        .collect()
    )
    # Spark launches no task for an empty sample, so fit on the driver in that case.
    return (
        LinearModel.from_row(models[0]) if models else fit(*_collect_training_data([]))
    )


def _collect_training_data(batches: Batches) -> tuple[SparseRows, np.ndarray]:
    columns = np.empty(MAX_SAMPLE_ENTRIES, np.int32)
    values = np.empty(MAX_SAMPLE_ENTRIES, np.float32)
    offsets, targets = [0], []
    for batch in batches:
        column_bytes, byte_offsets = flatten_bytes(batch["columns"])
        start = offsets[-1]
        ends = offsets[-1] + byte_offsets[1:] // columns.itemsize
        within_limit = ends <= MAX_SAMPLE_ENTRIES
        offsets.extend(ends[within_limit])
        targets.extend(column_to_numpy(batch, "target")[within_limit])
        size = offsets[-1] - start
        columns[start : start + size] = column_bytes.view(np.int32)[:size]
        values[start : start + size] = flatten_bytes(batch["values"])[0].view(
            np.float32
        )[:size]
    features = SparseRows(
        np.array(offsets), columns[: offsets[-1]], values[: offsets[-1]]
    )
    return features, np.array(targets, np.int64)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def logistic(margin: Column) -> Column:
    """Return `sigmoid` as a Spark expression."""
    return 0.5 + 0.5 * F.tanh(0.5 * margin)


def descend(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize with Adam and linear learning rate decay, clipping parameters at `lower_bound`."""
    params = initial_params
    mean = 0.0
    mean_square = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        mean = 0.9 * mean + 0.1 * grad
        mean_square = 0.99 * mean_square + 0.01 * grad * grad
        step_size = (
            learning_rate
            * (1 - step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        params = np.maximum(
            params - step_size * mean / (np.sqrt(mean_square) + 1e-9), lower_bound
        )
    return params
