"""Sparse logistic regression with non-negative weights, for a sample of bounded size.

Spark ML cannot combine bound constraints with an L1 penalty, and would run a job per iteration, fold and category.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from basinflow.llm.arrays import run_ids, sorted_distinct

_ROWS_PER_CHUNK = 256
_MAX_NEWTON_STEPS = 5
_NEW_COLUMNS_PER_ROUND = 24
# A candidate feature must be at least this many times more likely in positive rows.
_MIN_ODDS_RATIO = 1.5
# Keeps the intercept finite when all targets are equal.
_INTERCEPT_PENALTY = 1e-3
# Smoothing pseudo-count added to every feature, split between the classes in proportion to their row counts.
_PRIOR_MASS = 20.0


class CsrMatrix(NamedTuple):
    """A compressed sparse row matrix. Row i is the slice `bounds[i]:bounds[i + 1]` of `columns` and `values`."""

    n_columns: int
    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_features(
        cls, bounds: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> tuple[CsrMatrix, np.ndarray]:
        """Build a matrix with one column per distinct feature, and return it with the feature vocabulary."""
        vocabulary = sorted_distinct(features)
        columns = np.empty(len(features), np.int32)
        for _, entries in _iter_row_chunks(bounds):
            columns[entries] = np.searchsorted(vocabulary, features[entries])
        return cls(len(vocabulary), bounds, columns, values), vocabulary

    def select(self, wanted: np.ndarray) -> CsrMatrix:
        """Return the submatrix for the column indices in `wanted`."""
        col_map = np.full(self.n_columns, -1, np.int32)
        col_map[wanted] = np.arange(len(wanted))
        chunks = [
            sl.start + np.flatnonzero(col_map[self.columns[sl]] >= 0)
            for _, sl in _iter_row_chunks(self.bounds)
        ]
        idx = np.concatenate(chunks)
        return CsrMatrix(
            len(wanted),
            idx.searchsorted(self.bounds),
            col_map[self.columns[idx]],
            self.values[idx],
        )

    def products(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the dot product of `row_weights` with each column."""
        sums = np.zeros(self.n_columns)
        row_nnz = np.diff(self.bounds)
        for rows, entries in _iter_row_chunks(self.bounds):
            np.add.at(
                sums,
                self.columns[entries],
                row_weights[rows].repeat(row_nnz[rows]) * self.values[entries],
            )
        return sums

    def dense(self) -> np.ndarray:
        matrix = np.zeros((len(self.bounds) - 1, self.n_columns))
        matrix[run_ids(np.diff(self.bounds)), self.columns] = self.values
        return matrix


def _iter_row_chunks(bounds: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield (row slice, entry slice) for each chunk of rows, to avoid temporary arrays as large as the matrix."""
    for start in range(0, len(bounds) - 1, _ROWS_PER_CHUNK):
        end = min(start + _ROWS_PER_CHUNK, len(bounds) - 1)
        yield slice(start, end), slice(bounds[start], bounds[end])


class ElasticNetParams(NamedTuple):
    """The regularization strengths and the maximum number of feature selection rounds."""

    l1: float = 0.1
    l2: float = 0.02
    max_rounds: int = 10


class LogisticFit(NamedTuple):
    """The selected features and their weights, the dense input weights, and each row's predicted probability."""

    columns: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray
    fitted: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    matrix: CsrMatrix,
    inputs: np.ndarray,
    targets: np.ndarray,
    train: np.ndarray,
    params: ElasticNetParams = ElasticNetParams(),
) -> LogisticFit:
    """Fit a logistic regression on the rows selected by the `train` mask.

    The first column of the dense `inputs` must be the constant 1 (the intercept). Dense weights are unconstrained.

    Each sparse feature's penalties are scaled inversely with its log-count ratio between positive and negative rows
    (Wang and Manning, 2012), which keeps spurious features out of models trained on small samples. Each round adds
    the highest-gain features to the active set and refits it, until no other feature would reduce the loss or
    `max_rounds` is reached.
    """
    positive = train * targets
    negative = train * (1 - targets)
    prior = (positive.sum() + 0.5) / (train.sum() + 1)
    ratios = (matrix.products(positive) / prior + _PRIOR_MASS) / (
        matrix.products(negative) / (1 - prior) + _PRIOR_MASS
    )
    informative = np.flatnonzero(ratios >= _MIN_ODDS_RATIO)
    matrix = matrix.select(informative)
    log_ratios = np.log(ratios[informative])

    l1, l2, max_rounds = params
    n_inputs = inputs.shape[1]
    active = np.empty(0, np.int64)
    coefficients = np.zeros(n_inputs)
    for rounds_left in reversed(range(max_rounds)):
        design = np.hstack([inputs, matrix.select(active).dense()])
        lasso = np.append(np.zeros(n_inputs), l1 / log_ratios[active])
        ridge = np.concatenate(
            [
                [_INTERCEPT_PENALTY],
                np.full(n_inputs - 1, l2),
                l2 / log_ratios[active] ** 2,
            ]
        )
        coefficients = _solve_projected_newton(
            design[train], targets[train], coefficients, n_inputs, lasso, ridge
        )
        probabilities = sigmoid(design @ coefficients)
        nonzero = coefficients[n_inputs:] > 0
        active = active[nonzero]
        coefficients = np.append(
            coefficients[:n_inputs], coefficients[n_inputs:][nonzero]
        )

        gains = matrix.products((targets - probabilities) * train) * log_ratios - l1
        gains[active] = 0
        candidates = np.flatnonzero(gains > 0.1 * l1)
        if not (len(candidates) and rounds_left):
            break
        new_columns = candidates[
            np.argsort(-gains[candidates], kind="stable")[:_NEW_COLUMNS_PER_ROUND]
        ]
        active = np.append(active, new_columns)
        coefficients = np.append(coefficients, np.zeros(len(new_columns)))
    return LogisticFit(
        informative[active],
        coefficients[n_inputs:],
        coefficients[:n_inputs],
        probabilities,
    )


def _solve_projected_newton(
    design: np.ndarray,
    targets: np.ndarray,
    initial: np.ndarray,
    n_free: int,
    lasso: np.ndarray,
    ridge: np.ndarray,
) -> np.ndarray:
    """Minimize the loss with projected Newton steps, keeping all but the first `n_free` coefficients non-negative."""
    lower_bounds = np.where(np.arange(len(initial)) < n_free, -np.inf, 0)

    def loss(coefficients: np.ndarray) -> float:
        margins = design @ coefficients
        return (np.logaddexp(0, margins) - targets * margins).sum() + (
            lasso + ridge * coefficients / 2
        ) @ coefficients

    current, current_loss = initial, loss(initial)
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(design @ current)
        gradient = (probabilities - targets) @ design + lasso + ridge * current
        update_mask = (current > lower_bounds + 1e-6) | (gradient < 0)
        scaled = (
            design[:, update_mask]
            * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.where(update_mask, 0, current)
        step[update_mask] = np.linalg.solve(
            scaled.T @ scaled + np.diag(ridge[update_mask]), gradient[update_mask]
        )
        trials = (
            np.maximum(current - step / 2**n_backtracks, lower_bounds)
            for n_backtracks in range(20)
        )
        current = next(
            (trial for trial in trials if loss(trial) < current_loss), current
        )
        previous_loss, current_loss = current_loss, loss(current)
        if previous_loss - current_loss < 1e-4 * current_loss:
            break
    return current
