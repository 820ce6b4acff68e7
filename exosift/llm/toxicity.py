"""Train a toxicity classifier with positive-unlabelled (PU) learning.

Unlabelled text is a mixture in which a fraction ``prior`` is toxic. The loss on non-toxic text can
thus be estimated as the unlabelled loss minus ``prior`` times the loss on confirmed toxic text. A
flexible model overfits and makes that estimate negative, so it is clipped at zero (Kiryo et al.,
2017).
"""

import functools
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.llm.arrays import combine_hashes, offsets_to_segment_ids
from exosift.llm.frames import hash_sample, unpack_row, pack_row
from exosift.llm.linear import (
    LinearModel,
    SparseRows,
    descend,
    fit_sample,
    logistic,
    sigmoid,
)
from exosift.llm.text import WHITE_SPACE, Words, hash_spans

MAX_TOXIC_ROWS = 5_000
MAX_UNLABELLED_ROWS = 15_000

_STEM_BYTES = (5, 7)
_STEPS = 400
_RATE = 0.3
_LASSO = 2e-3
_DROPOUT = 0.5

# Minimum likelihood-ratio statistic for feature selection, equivalent to a p-value of 1%.
_MIN_EVIDENCE_SCORE = 6.6


def toxicity_features(texts: pa.Array) -> SparseRows:
    """Return binary bag-of-words features for the lowercased words and stems in each text."""
    words = Words.of(pc.utf8_lower(texts), WHITE_SPACE + string.punctuation)
    text_indices = [offsets_to_segment_ids(words.offsets)]
    hashes = [words.hashes()]
    for stem_length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts >= stem_length)
        stem_hashes = hash_spans(
            words.data, words.starts[long_words], np.full(len(long_words), stem_length)
        )
        text_indices.append(text_indices[0][long_words])
        hashes.append(combine_hashes(stem_hashes, stem_length))
    counts = SparseRows.counting(
        np.concatenate(text_indices), np.concatenate(hashes), len(texts)
    )
    return SparseRows(counts.offsets, counts.columns, np.ones_like(counts.values))


def compute_risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative sigmoid-loss risk with respect to the margins.

    The risk is ``prior * loss(toxic, 1) + max(0, loss(unlabelled, 0) - prior * loss(toxic, 0))``.
    When the second term is clipped, return its negated gradient so descent raises it back to zero.
    """
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    scores = sigmoid(margins)
    sample_weights = (
        -negative_weights
        if negative_weights @ scores < 0
        else negative_weights - positive_weights
    )
    return sample_weights * scores * (1 - scores)


def fit_positive_unlabelled(
    rows: SparseRows, targets: np.ndarray, prior: float
) -> LinearModel:
    """Minimise the non-negative risk. A target of 1 is confirmed toxic, and 0 is unlabelled.

    Weights are sparse and non-negative, so non-toxic text cannot outweigh a toxic passage.
    Each step applies feature dropout, so the model learns to detect a toxic word on its own.
    """
    is_positive = targets == 1
    prior_log_odds = np.log(prior / (1 - prior))
    if is_positive.all() or not is_positive.any():
        return LinearModel(
            np.zeros(0, np.int64), np.zeros(0), np.array([prior_log_odds])
        )
    columns = _find_overrepresented_features(rows, is_positive, prior)
    rows, l1_penalty = (
        rows.restricted(columns),
        _LASSO * prior / is_positive.sum() ** 0.5,
    )
    rng = np.random.default_rng(0)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        masked_rows = replace(
            rows, values=rng.random(len(rows.values), np.float32) >= _DROPOUT
        )
        margin_grads = compute_risk_gradients(
            params[0] + masked_rows.times(params[1:]), is_positive, prior
        )
        return np.append(
            margin_grads.sum(),
            masked_rows.transposed_times(margin_grads, len(columns)) + l1_penalty,
        )

    zeros = np.zeros(len(columns))
    params = descend(
        compute_gradient,
        np.append(prior_log_odds, zeros),
        _STEPS,
        _RATE,
        np.append(-np.inf, zeros),
    )
    return LinearModel(columns, params[1:], params[:1])


def _find_overrepresented_features(
    rows: SparseRows, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the features that are significantly more frequent in toxic than in unlabelled text."""
    toxic_doc_freq = rows.take(np.flatnonzero(is_positive)).holders()
    columns = np.flatnonzero(toxic_doc_freq > 1)
    doc_freq = rows.holders()[columns]
    observed = np.array([toxic_doc_freq[columns], doc_freq - toxic_doc_freq[columns]])
    expected = np.outer([is_positive.mean(), 1 - is_positive.mean()], doc_freq)
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    return columns[(observed[0] > expected[0]) & (g_statistic >= _MIN_EVIDENCE_SCORE)]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier that uses only text features."""

    linear: LinearModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        toxic_ids: DataFrame,
        prior: float,
        max_toxic_rows: int = MAX_TOXIC_ROWS,
        max_unlabelled_rows: int = MAX_UNLABELLED_ROWS,
    ) -> "ToxicityModel":
        """Fit with the documents in `toxic_ids` as positives and all of `docs` as unlabelled data.

        `prior` is the estimated toxic fraction of `docs`. Both sets are hash-sampled by ``doc_id``,
        up to the given numbers of ids (see also `linear.fit_sample`). Null, duplicate and unknown
        ids are ignored. If there are no toxic examples, every text scores `prior`.
        """
        if not 0 < prior < 1:
            raise ValueError("the prior must lie strictly between 0 and 1")
        doc_ids = docs.select("doc_id").dropna().distinct()
        toxic_sample = hash_sample(
            doc_ids.join(toxic_ids, "doc_id", "left_semi"), "doc_id", max_toxic_rows
        )
        labels = toxic_sample.selectExpr("doc_id", "1 AS target").union(
            hash_sample(doc_ids, "doc_id", max_unlabelled_rows).selectExpr(
                "doc_id", "0 AS target"
            )
        )
        sample = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
        fit_fn = functools.partial(fit_positive_unlabelled, prior=prior)
        return cls(fit_sample(sample, toxicity_features, fit_fn))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``), without a shuffle.

        Null text is scored as an empty string. Other columns pass through, unless they share a
        name with an output column, in which case they are overwritten.
        """
        margin = self.linear.margin(toxicity_features) + float(
            self.linear.intercepts[0]
        )
        scored = docs.select(pack_row(), logistic(margin).alias("score"))
        return unpack_row(
            scored, {"score": F.col("score"), "predicted": F.expr("int(score >= 0.5)")}
        )
