"""Gradient-boosted trees over small integer features, with inference in plain SQL.

The trees are fitted to aggregated counts of positive and negative examples for each distinct feature vector.
Splits and leaf values use Newton steps on the logistic loss (Friedman, 2001; Chen and Guestrin, 2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from basinflow.llm.logistic import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters: tree count, maximum depth, learning rate, L2 regularization and minimum split gain."""

    n_trees: int = 30
    max_depth: int = 6
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 0.5


class SplitNode(NamedTuple):
    """A split that routes feature values <= `limit` to `low` and the rest to `high`. Leaves are float scores."""

    feature: int
    limit: int
    low: SplitNode | float
    high: SplitNode | float


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> list[SplitNode | float]:
    """Fit trees whose scores sum to the log odds. Features must be non-negative; row i represents `totals[i]` examples."""
    trees, scores = [], np.zeros(len(features))
    for _ in range(params.n_trees):
        probabilities = sigmoid(scores)
        residuals = positives - totals * probabilities
        hessians = totals * probabilities * (1 - probabilities)
        trees.append(
            _grow_tree(features, residuals, hessians, params.max_depth, params)
        )
        scores += score(trees[-1:], features)
    return trees


def score(trees: Sequence[SplitNode | float], features: np.ndarray) -> np.ndarray:
    """Return the sum of the tree scores for each row."""

    def score_node(node: SplitNode | float) -> np.ndarray | float:
        if isinstance(node, SplitNode):
            return np.where(
                features[:, node.feature] <= node.limit,
                score_node(node.low),
                score_node(node.high),
            )
        return node

    return sum(map(score_node, trees), np.zeros(len(features)))


def score_sql(trees: Sequence[SplitNode | float], features: str) -> str:
    """Build the SQL equivalent of `score`, where `features` is a SQL expression for the feature array."""

    def to_sql(node: SplitNode | float) -> str:
        if isinstance(node, SplitNode):
            return f"if({features}[{node.feature}] <= {node.limit}, {to_sql(node.low)}, {to_sql(node.high)})"
        return f"{node!r}D"

    return " + ".join(map(to_sql, trees)) or "0D"


def calibrate(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out scores to calibrated log odds (Platt, 1999).

    A unit-variance prior shrinks them towards 1 and 0, so small or perfectly separable samples have little effect.
    """
    inputs = np.column_stack([scores, np.ones(len(scores))])
    prior = np.array([1.0, 0.0])
    coeffs = prior
    for _ in range(200):
        logits = inputs @ coeffs
        # Use the Hessian of an upper bound on the loss (Jaakkola and Jordan, 2000) so that no step overshoots.
        abs_logits = np.maximum(np.abs(logits), 1e-6)
        hessian = inputs.T * (
            totals * np.tanh(abs_logits / 2) / (2 * abs_logits)
        ) @ inputs + np.eye(2)
        coeffs = coeffs + np.linalg.solve(
            hessian, inputs.T @ (positives - totals * sigmoid(logits)) + prior - coeffs
        )
    return round(float(coeffs[0]), 6), round(float(coeffs[1]), 6)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    params: BoostingParams,
) -> SplitNode | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_split = None
    gain_threshold = residual_sum**2 / (hessian_sum + params.l2) + 2 * params.min_gain
    for feature, values in enumerate(features.T if depth and len(features) else []):
        low_residual, low_hessian = (
            np.bincount(values, weights).cumsum() for weights in (residuals, hessians)
        )
        gains = low_residual**2 / (low_hessian + params.l2)
        gains += (residual_sum - low_residual) ** 2 / (
            hessian_sum - low_hessian + params.l2
        )
        if gains.max() > gain_threshold:
            # Break ties between equivalent thresholds with the middle one, maximizing the margin for unseen values.
            ties = np.flatnonzero(gains == gains.max())
            best_split = (feature, int(ties[len(ties) // 2]))
            gain_threshold = gains.max() * (1 + 1e-9)
    if best_split is None:
        return round(
            float(params.learning_rate * residual_sum / (hessian_sum + params.l2)), 6
        )
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1, params)
        for mask in (is_low, ~is_low)
    )
    return SplitNode(*best_split, *children)
