"""A quality classifier for graded ratings: cumulative-link ordinal regression (McCullagh, 1980) on hashed features.

A single weight vector gives each text a latent score, and ordered thresholds divide that scale into grades:
``P(grade >= grades[k + 1]) = sigmoid(score - thresholds[k])``.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentroll.llm.batches import Columns, add_text_columns
from rentroll.llm.fitting import (
    SparseRows,
    collect_features,
    sample_labelled_documents,
    minimize,
    sigmoid,
)
from rentroll.llm.words import mix64, split_words, window_hashes

_NUM_HASH_FEATURES = 1 << 18
_REPETITION_FEATURE_INDEX = 0
_MAX_ITERATIONS = 80


@dataclass(frozen=True)
class Grader:
    """A fitted ordinal regression model. ``grades`` is sorted ascending, with a threshold between each adjacent pair."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def apply(
        self, documents: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` (of a grade of at least ``min_grade``) and the ``kept`` flag.

        A null or blank text has no features, so its prediction depends only on the thresholds.
        """

        def predict(texts: pa.Array) -> Columns:
            tail_probs = sigmoid(
                hashed_features(texts).times(self.weights)[:, None]
                - _pad_thresholds(self.thresholds)
            )
            min_grade_prob = tail_probs[:, np.searchsorted(self.grades, min_grade)]
            expected_grade = -np.diff(tail_probs) @ self.grades
            return {
                "expected_grade": expected_grade,
                "tail_probability": min_grade_prob,
                "kept": min_grade_prob >= min_probability,
            }

        return add_text_columns(
            documents,
            predict,
            "expected_grade double, tail_probability double, kept boolean",
        )


def fit_grader(
    documents: DataFrame,
    ratings: DataFrame,
    max_rows: int = 10_000,
    l2_penalty: float = 0.1,
) -> Grader:
    """Fit a grader to the ``ratings`` (``doc_id`` and an integer ``grade``) of at most ``max_rows`` documents.

    Null ratings are skipped. If only one grade remains, the model always predicts it. If none remain, it predicts 0.
    """
    features, labels = collect_features(
        sample_labelled_documents(documents, ratings, "grade", max_rows),
        hashed_features,
    )
    grades, ranks = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return Grader(
            grades if len(grades) else np.zeros(1),
            np.zeros(0),
            np.zeros(_NUM_HASH_FEATURES),
        )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return thresholds and weights. The first threshold is unconstrained; log-scale gaps keep the rest ordered."""
        return (
            np.cumsum(
                [params[_NUM_HASH_FEATURES], *np.exp(params[_NUM_HASH_FEATURES + 1 :])]
            ),
            params[:_NUM_HASH_FEATURES],
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack_params(params)
        scores = features.times(weights)
        cutpoints = _pad_thresholds(thresholds)
        p_at_least = sigmoid(scores - cutpoints[ranks])
        p_above = sigmoid(scores - cutpoints[ranks + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-15)
        cutpoint_grad = np.bincount(
            ranks, p_at_least * (1 - p_at_least) / likelihood, len(cutpoints)
        )
        cutpoint_grad -= np.bincount(
            ranks + 1, p_above * (1 - p_above) / likelihood, len(cutpoints)
        )
        gap_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        weight_grad = (
            features.transposed_times(p_at_least + p_above - 1, _NUM_HASH_FEATURES)
            + l2_penalty * weights
        )
        return l2_penalty / 2 * (weights @ weights) - np.log(
            likelihood
        ).sum(), np.append(weight_grad, gap_grad)

    return Grader(
        grades,
        *unpack_params(
            minimize(
                objective,
                np.zeros(_NUM_HASH_FEATURES + len(grades) - 1),
                _MAX_ITERATIONS,
            )
        ),
    )


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return square-rooted relative frequencies of hashed words, hashed two-byte suffixes and repeated word trigrams."""
    words = split_words(texts)
    hashes, rows = words.hashes(), words.rows()
    suffixes = (
        words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64) << 8
        | words.data[words.ends - 1]
    )
    trigram_keys = np.sort(
        (rows << 40 | (window_hashes(hashes, 3) >> 24).view(np.int64))[
            words.remaining() >= 3
        ]
    )
    repeat_rows = trigram_keys[1:][np.diff(trigram_keys) == 0] >> 40
    feature_indices = (
        np.concatenate([hashes, mix64(suffixes)]) % (_NUM_HASH_FEATURES - 1) + 1
    ).view(np.int64)
    feature_indices = np.append(
        feature_indices, np.full(len(repeat_rows), _REPETITION_FEATURE_INDEX)
    )
    counts = SparseRows.counting(
        len(texts), np.concatenate([rows, rows, repeat_rows]), feature_indices
    )
    return replace(counts, values=np.sqrt(counts.values / words.counts[counts.rows]))


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])
