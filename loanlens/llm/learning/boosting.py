"""Gradient-boosted trees for binary classification, with isotonic calibration of the margin."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees. Node ``i`` routes rows above its threshold to child ``2 * i + 2``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)[:, None]
        row = np.arange(len(rows))
        node = np.zeros((n_trees, len(rows)), np.int64)
        for _ in range(n_internal.bit_length()):
            go_right = (
                rows[row, self.features[tree, node]] > self.thresholds[tree, node]
            )
            node = 2 * node + 1 + go_right
        return self.base + self.leaves[tree, node - n_internal].sum(axis=0)


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees with the knots of an isotonic mapping from margin to probability."""

    trees: BoostedTrees
    margins: np.ndarray
    rates: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margins(rows), self.margins, self.rates)


def fit_calibrated(
    rows: np.ndarray, labels: np.ndarray, folds: np.ndarray, *, rising: bool = False
) -> CalibratedTrees:
    """Fit trees on all rows and calibrate them on out-of-fold (OOF) margins."""
    oof_margins = np.zeros(len(rows))
    for fold in np.unique(folds):
        is_held_out = folds == fold
        oof_margins[is_held_out] = fit_trees(
            rows[~is_held_out], labels[~is_held_out], rising=rising
        ).margins(rows[is_held_out])
    return CalibratedTrees(
        fit_trees(rows, labels, rising=rising), *fit_isotonic(oof_margins, labels)
    )


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.2,
    *,
    rising: bool = False,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based split finding.

    ``rising`` adds a monotonic constraint to each split: the right child must have a higher value
    than the left.
    """
    n_internal = (1 << depth) - 1
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    bin_edges = np.array([_bin_thresholds(column) for column in rows.T])
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)],
        axis=1,
    )
    features = np.zeros((n_trees, n_internal), np.int64)
    thresholds = np.zeros((n_trees, n_internal))
    leaves = np.zeros((n_trees, n_internal + 1))
    margins = np.full(len(rows), base_margin)
    for tree in range(n_trees):
        probs = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probs, probs * (1 - probs)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                bins, node, 1 << level, residuals, hessians, rising
            )
            level_nodes = slice((1 << level) - 1, (2 << level) - 1)
            features[tree, level_nodes], thresholds[tree, level_nodes] = (
                feature,
                bin_edges[feature, split_bin],
            )
            node = 2 * node + (
                bins[np.arange(len(rows)), feature[node]] > split_bin[node]
            )
        residual_sum, hessian_sum = (
            np.bincount(node, x, n_internal + 1) for x in (residuals, hessians)
        )
        leaves[tree] = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
        margins += leaves[tree, node]
    return BoostedTrees(base_margin, features, thresholds, leaves)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    Return the knots: the first and last score of each pool, and the pool's positive rate.
    """
    if not len(scores):
        return np.zeros(1), np.zeros(1)
    values, group = np.unique(scores, return_inverse=True)
    counts = np.bincount(group)
    positives = np.bincount(group, labels)
    first = np.arange(len(values))
    while not (is_increasing := np.diff(positives / counts) > 0).all():
        starts = np.flatnonzero(np.append(True, is_increasing))
        counts = np.add.reduceat(counts, starts)
        positives = np.add.reduceat(positives, starts)
        first = first[starts]
    last = np.append(first[1:], len(values)) - 1
    return np.stack([values[first], values[last]], axis=1).ravel(), np.repeat(
        positives / counts, 2
    )


def _bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return bin edges at the midpoints between distinct values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    rising: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest gain per node. The last bin means no split."""
    n_features = bins.shape[1]
    histogram_idx = (
        (node[:, None] * n_features + np.arange(n_features)) * _NUM_BINS + bins
    ).ravel()
    residual_left, hessian_left, n_left = (
        np.bincount(
            histogram_idx, np.repeat(x, n_features), n_nodes * n_features * _NUM_BINS
        )
        .reshape(n_nodes, n_features, _NUM_BINS)
        .cumsum(axis=2)
        for x in (residuals, hessians, np.ones(len(node)))
    )
    residual_right, hessian_right, n_right = (
        x[:, :, -1:] - x for x in (residual_left, hessian_left, n_left)
    )
    value_left = residual_left / (hessian_left + _L2_PENALTY)
    value_right = residual_right / (hessian_right + _L2_PENALTY)
    split_score = residual_left * value_left + residual_right * value_right
    is_valid = (np.minimum(n_left, n_right) >= _MIN_LEAF_ROWS) & (
        (value_right > value_left) | (not rising)
    )
    gain = np.where(is_valid, split_score - split_score[:, :, -1:], 0).reshape(
        n_nodes, -1
    )
    best_split = np.where(gain.max(axis=1) > 1e-9, gain.argmax(axis=1), _NUM_BINS - 1)
    return np.divmod(best_split, _NUM_BINS)
