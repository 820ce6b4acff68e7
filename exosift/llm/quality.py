"""Grade document quality using ordinal regression on hashed text features.

Uses a cumulative link model: ``P(grade >= k) = sigmoid(margin - threshold[k])``. All grades
share the weights used to compute the margin, and the thresholds increase with the grade.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.llm.arrays import combine_hashes, offsets_to_segment_ids
from exosift.llm.frames import has_words, hash_sample, unpack_row, pack_row
from exosift.llm.linear import (
    LinearModel,
    SparseRows,
    descend,
    fit_sample,
    logistic,
    sigmoid,
)
from exosift.llm.text import Words, hash_shingles

MAX_RATED_ROWS = 20_000

_STEPS = 500
_BATCH_ROWS = 128
_RATE = 0.1
_RIDGE = 2e-4
_MIN_DOCUMENT_FREQUENCY = 0.002


def _classify_byte(byte: int) -> int:
    """Map digits, uppercase and all other letters to one class each. Other bytes are unchanged."""
    character = chr(byte)
    if byte >= 128 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint64)


def quality_features(texts: pa.Array) -> SparseRows:
    """Build hashed features from each text's words, word shapes and lengths, and bigram repetition.

    Each feature value is ``sqrt(count / word count)``, which normalises for document length.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    row_indices = offsets_to_segment_ids(words.offsets)
    lengths = words.ends - words.starts
    shapes = (
        _BYTE_CLASSES[words.data[words.starts]] << 8
        | _BYTE_CLASSES[words.data[words.ends - 1]]
    )
    bigrams, bigram_offsets = hash_shingles(hashes, words.offsets, 2)
    bigram_counts = SparseRows.counting(
        offsets_to_segment_ids(bigram_offsets), bigrams, len(texts)
    ).values
    repetition_buckets = np.repeat(
        np.minimum(np.frexp(bigram_counts)[1], 4), bigram_counts.astype(np.int64)
    )
    feature_groups = [hashes, shapes, np.minimum(lengths, 16), repetition_buckets]
    counts = SparseRows.counting(
        np.concatenate(
            [
                row_indices,
                row_indices,
                row_indices,
                offsets_to_segment_ids(bigram_offsets),
            ]
        ),
        np.concatenate(
            [
                combine_hashes(f.astype(np.uint64), n)
                for n, f in enumerate(feature_groups)
            ]
        ),
        len(texts),
    )
    word_counts = np.repeat(
        np.maximum(np.diff(words.offsets), 1), np.diff(counts.offsets)
    )
    return SparseRows(
        counts.offsets, counts.columns, np.sqrt(counts.values / word_counts)
    )


def fit_cumulative_link(
    rows: SparseRows, ratings: np.ndarray, grades: int
) -> LinearModel:
    """Maximise the ridge-penalised likelihood. The model's intercepts are the thresholds.

    The parameter vector holds the first threshold, the log gaps between consecutive thresholds
    (which keeps them ordered), and then the weights.
    """
    columns = np.flatnonzero(
        rows.holders() >= max(2, _MIN_DOCUMENT_FREQUENCY * len(ratings))
    )
    rows, rng = rows.restricted(columns), np.random.default_rng(0)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum([params[0], *np.exp(params[1 : grades - 1])]),
            params[grades - 1 :],
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        thresholds, weights = unpack_params(params)
        batch_indices = rng.integers(len(ratings), size=_BATCH_ROWS)
        batch = rows.take(batch_indices)
        labels = ratings[batch_indices]
        margins = batch.times(weights)
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        p_below = sigmoid(cutpoints[labels] - margins)
        p_above = sigmoid(margins - cutpoints[labels + 1])
        gap_term = 1 / np.expm1(cutpoints[labels + 1] - cutpoints[labels])
        cutpoint_grad = np.bincount(labels, p_below + gap_term, grades + 1)
        cutpoint_grad -= np.bincount(labels + 1, p_above + gap_term, grades + 1)
        gap_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * [1, *np.diff(thresholds)]
        weight_grad = batch.transposed_times(p_above - p_below, len(weights))
        return np.concatenate(
            [gap_grad / _BATCH_ROWS, weight_grad / _BATCH_ROWS + _RIDGE * weights]
        )

    initial_params = np.zeros(grades - 1 + len(columns))
    thresholds, weights = unpack_params(
        descend(compute_gradient, initial_params, _STEPS if len(ratings) else 0, _RATE)
    )
    return LinearModel(columns, weights, thresholds)


@dataclass(frozen=True)
class QualityModel:
    """A fitted document quality model. Grades are integers starting at 0, the lowest quality."""

    linear: LinearModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        grades: int,
        max_rows: int = MAX_RATED_ROWS,
    ) -> "QualityModel":
        """Train on `ratings`, which has ``doc_id`` and a ``grade`` less than `grades`.

        At most `max_rows` ratings are used, sampled by hash (see also `linear.fit_sample`).
        A document may have several ratings. Null, out-of-range and unmatched ratings are
        ignored; if none remain, every text has probability 0.5 of being above grade 0.
        """
        if grades < 2:
            raise ValueError("ordinal regression needs at least two grades")
        valid_ratings = ratings.where(F.col("grade").between(0, grades - 1))
        valid_ratings = valid_ratings.selectExpr("doc_id", "grade AS target").distinct()
        sampled_ratings = hash_sample(
            valid_ratings.join(docs, "doc_id", "left_semi"), "doc_id", max_rows
        )
        sample = docs.select("doc_id", "text").join(
            F.broadcast(sampled_ratings), "doc_id"
        )
        fit_fn = functools.partial(fit_cumulative_link, grades=grades)
        return cls(fit_sample(sample, quality_features, fit_fn))

    def grade(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` and ``kept`` to every row, with no shuffle.

        The tail probability is ``P(grade >= min_grade)``, and a row is kept if this is at least
        `min_probability`. Null, empty or blank text always gets grade 0. Other columns pass
        through; existing columns with the same name as an output column are overwritten.
        """
        thresholds = self.linear.intercepts.tolist()
        if not 1 <= min_grade <= len(thresholds):
            raise ValueError(f"min_grade must be from 1 to {len(thresholds)}")
        margin = F.when(has_words(), self.linear.margin(quality_features)).otherwise(
            -np.inf
        )
        tail_probabilities = [
            logistic(F.col("margin") - threshold) for threshold in thresholds
        ]
        output_columns = {
            "expected_grade": sum(tail_probabilities),
            "tail_probability": tail_probabilities[min_grade - 1],
            "kept": tail_probabilities[min_grade - 1] >= min_probability,
        }
        return unpack_row(
            docs.select(pack_row(), margin.alias("margin")), output_columns
        )

    def select(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Return the rows that `grade` flags as ``kept``, with their original columns."""
        graded = self.grade(docs.select(pack_row(), "text"), min_grade, min_probability)
        return unpack_row(graded.where("kept"), {})
