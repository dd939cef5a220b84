"""Fit linear models to a bounded sample of sparse feature vectors."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_ITERATIONS = 80
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with `height` rows, stored in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float = 1.0

    @classmethod
    def from_lists(
        cls, columns: pa.ChunkedArray, values: pa.ChunkedArray | None = None
    ):
        """Build a matrix from per-row lists of column indices and values. Values default to 1."""
        return cls(
            len(columns),
            pc.list_parent_indices(columns).to_numpy(),
            pc.list_flatten(columns).to_numpy().astype(np.intp),
            1.0 if values is None else pc.list_flatten(values).to_numpy(),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the sum of each column, weighted by `row_weights`."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], num_columns
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow, including for infinite inputs."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix, targets: np.ndarray, prior: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit logistic regression on targets in [0, 1], with L2 regularization towards `prior`."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.dot(weights)
        delta = weights - prior
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * delta @ delta
        )
        return (
            loss,
            features.column_sums(sigmoid(logits) - targets, len(prior))
            + l2_penalty * delta,
        )

    return minimize(objective, prior)


def minimize(
    objective: Callable[[np.ndarray], tuple], params: np.ndarray
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with backtracking line search, starting from `params`.

    `objective` must return a (loss, gradient) tuple.
    """
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = _lbfgs_direction(gradient, history)
        while True:
            if -(gradient @ step) <= _TOLERANCE * max(1, abs(loss)):
                return params
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
