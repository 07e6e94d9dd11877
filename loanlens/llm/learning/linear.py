"""Linear models over sparse rows: cumulative-link and multinomial logistic regression."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """A sparse COO matrix of ``n_rows`` rows, with ``value[i]`` at ``(row[i], column[i])``."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row, self.value * weights.take(self.column), self.n_rows
        )

    def transposed_times(self, errors: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.column, self.value * errors.take(self.row), n_columns)


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal regression model: ``P(level > k) = sigmoid(row @ weights - thresholds[k])``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, rows: SparseRows) -> np.ndarray:
        """Return the probability that each row exceeds each threshold."""
        return sigmoid(rows.times(self.weights)[:, None] - self.thresholds)


@dataclass(frozen=True)
class SoftmaxModel:
    """A multinomial logistic regression model with a weight vector and a bias per class."""

    weights: np.ndarray
    bias: np.ndarray

    def scores(self, rows: SparseRows) -> np.ndarray:
        return (
            np.stack(
                [rows.times(class_weights) for class_weights in self.weights], axis=1
            )
            + self.bias
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def ordinal_sums(
    rows: SparseRows, levels: np.ndarray, thresholds: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood, followed by its threshold and weight gradients.

    The result is additive, so it can be computed per partition and summed.
    """
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    score = rows.times(weights)
    low_tail = sigmoid(score - cutpoints[levels])
    high_tail = sigmoid(score - cutpoints[levels + 1])
    probs = np.maximum(low_tail - high_tail, 1e-300)
    low_grad = low_tail * (1 - low_tail) / probs
    high_grad = -high_tail * (1 - high_tail) / probs
    cutpoint_grad = np.bincount(levels, low_grad, len(cutpoints)) + np.bincount(
        levels + 1, high_grad, len(cutpoints)
    )
    weight_grad = -rows.transposed_times(low_grad + high_grad, len(weights))
    return np.concatenate([[-np.log(probs).sum()], cutpoint_grad[1:-1], weight_grad])


def fit_ordinal(
    rows: SparseRows, levels: np.ndarray, n_levels: int, n_columns: int, penalty: float
) -> OrdinalModel:
    """Fit an L2-regularised ordinal regression for levels 0 to ``n_levels - 1``."""
    active_columns, compact_idx = np.unique(rows.column, return_inverse=True)
    compute_sums = partial(
        ordinal_sums, SparseRows(rows.n_rows, rows.row, compact_idx, rows.value), levels
    )
    compact_model = fit_ordinal_from_sums(
        compute_sums, n_levels, len(active_columns), penalty
    )
    weights = np.zeros(n_columns, np.float32)
    weights[active_columns] = compact_model.weights
    return OrdinalModel(weights, compact_model.thresholds)


def fit_ordinal_from_sums(
    compute_sums: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_levels: int,
    n_columns: int,
    penalty: float,
) -> OrdinalModel:
    """Like ``fit_ordinal``, but for non-local rows whose ``ordinal_sums`` come from a callback.

    The thresholds are parameterised as the first threshold and the logs of the gaps between
    consecutive ones, which keeps them ordered.
    """
    n_thresholds = n_levels - 1

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(params[:1], np.exp(params[1:n_thresholds])))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_thresholds:]
        (loss,), threshold_grad, weight_grad = np.split(
            compute_sums(unpack_thresholds(params), weights), [1, 1 + n_thresholds]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(params[1:n_thresholds])
        )
        gradient = np.append(gap_grad, weight_grad + penalty * weights)
        return loss + penalty * weights @ weights / 2, gradient

    if n_thresholds < 1:
        return OrdinalModel(np.zeros(n_columns, np.float32), np.empty(0))
    solution = minimise(objective, np.zeros(n_thresholds + n_columns))
    return OrdinalModel(
        solution[n_thresholds:].astype(np.float32), unpack_thresholds(solution)
    )


def fit_softmax(
    rows: SparseRows, labels: np.ndarray, n_classes: int, n_columns: int, penalty: float
) -> SoftmaxModel:
    """Fit an L2-regularised multinomial logistic regression for classes 0 to ``n_classes - 1``."""
    one_hot = labels[:, None] == np.arange(n_classes)

    def unpack_model(params: np.ndarray) -> SoftmaxModel:
        return SoftmaxModel(
            params[n_classes:].reshape(n_classes, n_columns), params[:n_classes]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(unpack_model(params).scores(rows))
        weights = params[n_classes:]
        errors = np.exp(log_probs) - one_hot
        weight_grad = np.concatenate(
            [
                rows.transposed_times(class_errors, n_columns)
                for class_errors in errors.T
            ]
        )
        loss = penalty * weights @ weights / 2 - log_probs[one_hot].sum()
        return loss, np.append(errors.sum(axis=0), weight_grad + penalty * weights)

    return unpack_model(minimise(objective, np.zeros(n_classes * (n_columns + 1))))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-5,
    max_steps: int = 1000,
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS until the relative loss decrease is within ``tolerance``."""
    (loss, gradient), history = objective(params), []
    for _ in range(max_steps):
        direction = _lbfgs_direction(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
            step_size /= 2
            if step_size < 1e-12:
                return params
        step = step_size * direction
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 0:
            history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, grad_delta)]
        params = params + step
        gradient = new_gradient
        improvement = loss - new_loss
        loss = new_loss
        if improvement <= tolerance * max(loss, 1):
            return params
    raise RuntimeError(f"the fit has not converged in {max_steps} steps")


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta / (grad_delta @ grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction
