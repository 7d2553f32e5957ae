"""Ordinal regression with a cumulative logit link (McCullagh, "Regression Models for Ordinal Data", 1980).

All grades share one linear score, and ordered thresholds divide its range into grades:

    P(grade > k) = sigmoid(score - threshold[k])
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Adam's initial learning rate and the decay rates of its first and second moment estimates.
INITIAL_LEARNING_RATE = 0.2
ADAM_BETAS = (0.8, 0.99)

# Fraction of the training steps over which the label noise correction is phased in.
WARM_UP = 0.5

# Matrix-vector products are accumulated in chunks of this many entries to limit temporary memory.
ENTRIES_PER_CHUNK = 2**19


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows, stored in COO format as ``row``, ``column`` and ``value`` arrays."""

    count: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by the vector ``weights``."""
        return self._sums(self.row, self.count, weights, self.column)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by ``vector``."""
        return self._sums(self.column, n_columns, vector, self.row)

    def _sums(
        self,
        group_ids: np.ndarray,
        n_groups: int,
        vector: np.ndarray,
        vector_indices: np.ndarray,
    ) -> np.ndarray:
        sums = np.zeros(n_groups)
        for start in range(0, len(group_ids), ENTRIES_PER_CHUNK):
            chunk = slice(start, start + ENTRIES_PER_CHUNK)
            sums += np.bincount(
                group_ids[chunk],
                self.value[chunk] * vector[vector_indices[chunk]],
                n_groups,
            )
        return sums


@dataclass(frozen=True)
class OrdinalModel:
    """A cumulative logit model with shared ``weights`` and ascending ``thresholds`` between adjacent levels."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return P(label >= level) for each row and level."""
        return _tail_probabilities(features.times(self.weights), self.thresholds)[
            :, :-1
        ]

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        n_features: int,
        labels: np.ndarray,
        penalty: float,
        slip_rate: float,
        steps: int,
    ) -> OrdinalModel:
        """Maximise the log likelihood of the zero-based ``labels`` with an L1 ``penalty`` on the weights.

        A fraction ``slip_rate`` of the labels is assumed to be random, so the weights do not fit label noise.
        This correction is phased in; otherwise a poor early model could treat an entire level as noise.
        Thresholds are parameterised as the lowest threshold and the log gaps, which keeps them ordered.
        """
        label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
        initial_thresholds = np.log(label_cdf / (1 - label_cdf))
        params = np.concatenate(
            [
                np.zeros(n_features),
                initial_thresholds[:1],
                np.log(np.diff(initial_thresholds)),
            ]
        )
        # Centre the features so that those present in nearly every row do not act as proxies for the thresholds.
        means = (
            features.transposed_times(np.ones(features.count), n_features)
            / features.count
        )
        first_moment = np.zeros(len(params))
        second_moment = np.zeros(len(params))

        def build_model() -> OrdinalModel:
            weights, lowest_threshold, log_gaps = np.split(
                params, [n_features, n_features + 1]
            )
            return cls(
                weights,
                np.cumsum(np.concatenate([lowest_threshold, np.exp(log_gaps)]))
                + means @ weights,
            )

        for step in range(1, steps + 1):
            min_sample_weight = max(1 - step / (WARM_UP * steps), 0)
            score_grad, threshold_grad = build_model()._slopes(
                features, labels, slip_rate, min_sample_weight
            )
            weight_grad = (
                features.transposed_times(score_grad, n_features)
                - means * score_grad.sum()
            )
            gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
                1, np.exp(params[n_features + 1 :])
            )
            gradient = np.concatenate([weight_grad, gap_grad])
            first_moment += (1 - ADAM_BETAS[0]) * (gradient - first_moment)
            second_moment += (1 - ADAM_BETAS[1]) * (gradient**2 - second_moment)
            step_size = (
                INITIAL_LEARNING_RATE
                * (1 - step / (steps + 1))
                / (np.sqrt(second_moment / (1 - ADAM_BETAS[1] ** step)) + 1)
            )
            params += step_size * first_moment
            params[:n_features] -= np.clip(
                params[:n_features],
                -penalty * step_size[:n_features],
                penalty * step_size[:n_features],
            )
        return build_model()

    def _slopes(
        self,
        features: SparseRows,
        labels: np.ndarray,
        slip_rate: float,
        min_sample_weight: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log likelihood gradients with respect to each row's score and each threshold.

        Each row is weighted by the probability that its label is not noise, floored at ``min_sample_weight``.
        """
        tail_probs = _tail_probabilities(features.times(self.weights), self.thresholds)
        rows = np.arange(features.count)
        n_levels = len(self.thresholds) + 1
        prob_at_least = tail_probs[rows, labels]
        prob_above = tail_probs[rows, labels + 1]
        clean_likelihood = (1 - slip_rate) * (prob_at_least - prob_above) + 1e-12
        sample_weights = np.maximum(
            clean_likelihood / (clean_likelihood + slip_rate / n_levels),
            min_sample_weight,
        )
        # This form avoids vanishing gradients for rows whose score is very far from their label.
        gaps = np.diff(self.thresholds, prepend=-np.inf, append=np.inf)
        gap_term = (np.exp(-gaps) / -np.expm1(-gaps))[labels]
        lower = sample_weights * (1 - prob_at_least + gap_term)
        upper = sample_weights * (prob_above + gap_term)
        return (
            lower - upper,
            np.bincount(labels, upper, n_levels)[:-1]
            - np.bincount(labels, lower, n_levels)[1:],
        )


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    margins = scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 0.5 * (1 + np.tanh(margins / 2))
