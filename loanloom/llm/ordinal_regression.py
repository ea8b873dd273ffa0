"""Cumulative-link ordinal regression on sparse binary features.

Based on McCullagh, "Regression Models for Ordinal Data" (1980). A single weight vector scores each example, and

    P(grade >= grades[k + 1]) = sigmoid(score - thresholds[k]),

with thresholds in ascending order. Examples are stored as a flat array of feature indices plus a count per example.
"""

from dataclasses import dataclass

import numpy as np

from loanloom.llm.arrays import chunk_by_size, row_starts, row_sums

# Number of features per vectorized chunk when computing the gradient.
FEATURES_PER_STEP = 1 << 18


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model. `grades` holds the training grades in ascending order; `thresholds` separate adjacent grades."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_probabilities(
        self, features: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return a probability matrix with one row per example and one column per grade."""
        tail_probs = _sigmoid(
            _scores(self.weights, features, counts)[:, None] - self.thresholds
        )
        return -np.diff(tail_probs, prepend=1, append=0, axis=1)


def fit_ordinal(
    features: np.ndarray,
    counts: np.ndarray,
    ratings: np.ndarray,
    dimensions: int,
    penalty: float,
    iterations: int,
) -> OrdinalModel:
    """Fit the model by maximizing the L1-penalized log-likelihood with resilient propagation (Rprop).

    Each parameter has its own step size, which grows while the sign of its gradient is unchanged. This suits features
    whose frequencies differ by orders of magnitude. The L1 `penalty` keeps weakly supported weights at zero, so a
    few informative words are not outweighed by thousands of others in a long text. Requires at least one example.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    seen = np.zeros(dimensions, bool)
    seen[features] = True
    n_weights = int(seen.sum())
    features = (np.cumsum(seen, dtype=np.int32) - 1)[features]
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    # Parameterize the thresholds as log gaps plus the last threshold so that they stay ordered.
    parameters = np.concatenate(
        [np.zeros(n_weights), np.log(np.diff(thresholds)), thresholds[-1:]]
    )
    penalties = np.where(np.arange(len(parameters)) < n_weights, penalty, 0)
    step_sizes = np.full(len(parameters), 0.02)
    prev_direction = np.zeros(len(parameters))
    for _ in range(iterations):
        gradient = loss_gradient(parameters, n_weights, features, counts, levels)
        gradient_at_zero = np.sign(gradient) * np.maximum(
            np.abs(gradient) - penalties, 0
        )
        direction = np.sign(
            np.where(
                parameters == 0,
                gradient_at_zero,
                gradient + penalties * np.sign(parameters),
            )
        )
        flipped = direction * prev_direction < 0
        step_sizes = np.clip(
            step_sizes
            * np.select([flipped, direction * prev_direction > 0], [0.5, 1.2], 1),
            1e-4,
            1,
        )
        prev_direction = np.where(flipped, 0, direction)
        updated = parameters - prev_direction * step_sizes
        parameters = np.where((updated * parameters < 0) & (penalties > 0), 0, updated)
    weights = np.zeros(dimensions, np.float32)
    weights[seen] = parameters[:n_weights]
    return OrdinalModel(grades, _thresholds(parameters[n_weights:]), weights)


def loss_gradient(
    parameters: np.ndarray,
    dimensions: int,
    features: np.ndarray,
    counts: np.ndarray,
    levels: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient. `parameters` holds the weights, log gaps and last threshold."""
    weights = parameters[:dimensions]
    threshold_params = parameters[dimensions:]
    bounds = np.concatenate([[-np.inf], _thresholds(threshold_params), [np.inf]])
    weight_grad = np.zeros(dimensions)
    bound_grad = np.zeros(len(bounds))
    starts = np.append(row_starts(counts), len(features))
    for chunk in chunk_by_size(counts, FEATURES_PER_STEP):
        active = features[starts[chunk.start] : starts[chunk.stop]].astype(np.intp)
        chunk_counts = counts[chunk]
        chunk_levels = levels[chunk]
        scores = _scores(weights, active, chunk_counts)
        p_below = _sigmoid(bounds[chunk_levels] - scores)
        p_above = _sigmoid(scores - bounds[chunk_levels + 1])
        gap_term = 1 / np.expm1(
            np.minimum(bounds[chunk_levels + 1] - bounds[chunk_levels], 100)
        )
        np.add.at(
            weight_grad,
            active,
            np.repeat((p_above - p_below) * _feature_scale(chunk_counts), chunk_counts),
        )
        np.add.at(bound_grad, chunk_levels, p_below + gap_term)
        np.add.at(bound_grad, chunk_levels + 1, -p_above - gap_term)
    cumulative_grad = np.cumsum(bound_grad[1:-1])
    return np.concatenate(
        [
            weight_grad,
            -np.exp(threshold_params[:-1]) * cumulative_grad[:-1],
            cumulative_grad[-1:],
        ]
    )


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    last = threshold_params[-1:]
    gaps = np.exp(threshold_params[:-1])
    return np.append(last - np.cumsum(gaps[::-1])[::-1], last)


def _scores(
    weights: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return row_sums(weights.take(features), counts, np.float64) * _feature_scale(counts)


def _feature_scale(counts: np.ndarray) -> np.ndarray:
    """Return each example's feature scale: the geometric mean of 1 and its L2 normalization factor."""
    return np.maximum(counts, 1) ** -0.25


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
