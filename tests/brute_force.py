"""Brute-force reference implementations for job results that have no SQL check."""

import hashlib
from dataclasses import dataclass

import numpy as np

from loanlens.sql_checks import load_check_sql
from tests.comparing import run_sql


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    if not positives.size or not negatives.size:
        return None
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


def brute_force_isotonic(n: list[int], n_defaults: list[int]) -> list[float]:
    """Fit an isotonic regression using the max-min formula over all intervals."""
    cum_rows = np.cumsum([0, *n])
    cum_defaults = np.cumsum([0, *n_defaults])
    return [
        max(
            float(
                np.min(
                    (cum_defaults[i + 1 :] - cum_defaults[start])
                    / (cum_rows[i + 1 :] - cum_rows[start])
                )
            )
            for start in range(i + 1)
        )
        for i in range(len(n))
    ]


@dataclass(frozen=True)
class Labelled:
    """In-memory dataset of labelled loans, with features from the reference SQL query."""

    loan_ids: np.ndarray
    labels: np.ndarray
    features: np.ndarray
    buckets: np.ndarray

    @classmethod
    def read(cls, folder: str) -> "Labelled":
        sql = f"FROM ({load_check_sql('prepare_features')}) WHERE is_default IN (0, 1) ORDER BY loan_id"
        columns = run_sql(folder, sql).to_pydict()
        digests = (
            hashlib.md5(f"42:{loan_id}".encode()).hexdigest()
            for loan_id in columns["loan_id"]
        )
        buckets = [int(digest[:8], 16) % 100 for digest in digests]
        return cls(
            *map(
                np.array,
                (
                    columns["loan_id"],
                    columns["is_default"],
                    columns["features"],
                    buckets,
                ),
            )
        )

    def where(self, mask: np.ndarray) -> "Labelled":
        return Labelled(*(column[mask] for column in vars(self).values()))

    @property
    def train(self) -> "Labelled":
        return self.where(self.buckets < 80)

    @property
    def test(self) -> "Labelled":
        return self.where(self.buckets >= 80)


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression, solved exactly with Newton's method."""

    coefficients: np.ndarray
    intercept: float
    spread: np.ndarray

    @classmethod
    def fit(cls, features, labels, reg_param: float = 0.01, weights=None) -> "Logistic":
        norm_weights = (
            np.ones(len(labels))
            if weights is None
            else np.asarray(weights, dtype=float)
        )
        norm_weights = norm_weights / norm_weights.sum()
        mean = norm_weights @ features
        unweighted_std = features.std(axis=0, ddof=1)
        std = (
            unweighted_std
            if weights is None
            else np.sqrt(norm_weights @ (features - mean) ** 2)
        )
        has_variance = np.ptp(features, axis=0) > 0
        design = np.column_stack(
            [
                (features - mean)[:, has_variance] / std[has_variance],
                np.ones(len(labels)),
            ]
        )
        ridge = np.append(np.full(has_variance.sum(), reg_param), 0)
        solution = np.zeros(design.shape[1])
        for _ in range(30):
            fitted = 1 / (1 + np.exp(-design @ solution))
            gradient = design.T @ (norm_weights * (fitted - labels)) + ridge * solution
            hessian = (
                design.T * (norm_weights * fitted * (1 - fitted))
            ) @ design + np.diag(ridge)
            solution -= np.linalg.solve(hessian, gradient)
        coefficients = np.zeros(features.shape[1])
        coefficients[has_variance] = solution[:-1] / std[has_variance]
        return cls(coefficients, solution[-1] - coefficients @ mean, std)

    def probability(self, features) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.coefficients + self.intercept)))

    def objective(self, features, labels, reg_param: float = 0.01) -> float:
        logits = features @ self.coefficients + self.intercept
        loss = np.mean(np.logaddexp(0, logits) - labels * logits)
        return float(
            loss + reg_param / 2 * np.sum((self.coefficients * self.spread) ** 2)
        )
