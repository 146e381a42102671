"""Shallow gradient-boosted trees for binary classification, fitted on a bounded sample of dense features."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 2
_MIN_GAIN = 1e-3


class SplitCondition(NamedTuple):
    """The condition `feature > threshold`, negated if `above` is false."""

    feature: int
    above: bool
    threshold: float


Path = tuple[SplitCondition, ...]


def parse_weighted_paths(records: list) -> list[tuple[Path, float]]:
    """Parse (path, weight) pairs from their nested-list JSON representation."""
    return [
        (tuple(map(SplitCondition._make, path)), weight) for path, weight in records
    ]


def matches_path(path: Path, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy every condition in the path."""
    mask = np.ones(len(features), bool)
    for feature, above, threshold in path:
        mask &= (features[:, feature] > threshold) == above
    return mask


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class, smoothed to stay finite. Empty input gives 0."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as a base margin and a (decision path, value) pair for every leaf."""

    base: float
    leaves: list[tuple[Path, float]]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return sum(
            (value * matches_path(path, features) for path, value in self.leaves),
            np.full(len(features), self.base),
        )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> BoostedTrees:
    """Minimise logistic loss with Newton boosting. Each tree subsamples two thirds of the rows and features."""
    rng = np.random.default_rng(seed)
    base_margin = prior_log_odds(labels)
    leaves = []
    columns = np.ascontiguousarray(features.T)
    margins = np.full(len(labels), base_margin)
    sorted_rows = np.argsort(columns, axis=1, kind="stable")
    for _ in range(n_trees if len(np.unique(labels)) == 2 else 0):
        probs = sigmoid(margins)
        feature_ids = np.sort(
            rng.permutation(len(columns))[: -(-2 * len(columns) // 3)]
        )
        row_mask = (rng.random(len(labels)) < 2 / 3)[sorted_rows[feature_ids]]
        builder = _TreeBuilder(
            columns, feature_ids, labels - probs, probs * (1 - probs)
        )
        for path, step in builder.leaves(
            sorted_rows[feature_ids][row_mask].reshape(len(feature_ids), -1),
            (),
            max_depth,
        ):
            leaves.append((path, learning_rate * step))
            margins += learning_rate * step * matches_path(path, columns.T)
    return BoostedTrees(base_margin, leaves)


@dataclass(frozen=True)
class _TreeBuilder:
    """Builds one tree with exact greedy split search. Each node keeps its row indices presorted per sampled feature."""

    columns: np.ndarray
    usable: np.ndarray
    residuals: np.ndarray
    weights: np.ndarray

    def leaves(
        self, rows: np.ndarray, path: Path, remaining_depth: int
    ) -> Iterator[tuple[Path, float]]:
        split = (
            self._best_split(rows)
            if remaining_depth and rows.shape[1] >= 2 * _MIN_LEAF_ROWS
            else None
        )
        if split is None:
            yield path, float(
                self.residuals[rows[0]].sum()
                / (self.weights[rows[0]].sum() + _L2_PENALTY)
            )
            return
        feature, threshold = split
        is_above = (self.columns[feature] > threshold)[rows]
        for above in (False, True):
            child_rows = rows[is_above == above].reshape(len(rows), -1)
            yield from self.leaves(
                child_rows,
                (*path, SplitCondition(feature, above, threshold)),
                remaining_depth - 1,
            )

    def _best_split(self, rows: np.ndarray) -> tuple[int, float] | None:
        values = self.columns[self.usable[:, None], rows]
        cum_residual = self.residuals[rows].cumsum(axis=1)
        cum_weight = self.weights[rows].cumsum(axis=1)
        left_score = cum_residual**2 / (cum_weight + _L2_PENALTY)
        gain = (
            left_score
            + (cum_residual[:, -1:] - cum_residual) ** 2
            / (cum_weight[:, -1:] - cum_weight + _L2_PENALTY)
            - left_score[:, -1:]
        )
        gain[:, :-1][values[:, :-1] == values[:, 1:]] = 0
        gain[:, : _MIN_LEAF_ROWS - 1] = gain[:, -_MIN_LEAF_ROWS:] = 0
        feature_idx, split_idx = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature_idx, split_idx] < _MIN_GAIN:
            return None
        return int(self.usable[feature_idx]), float(
            values[feature_idx, split_idx : split_idx + 2].mean()
        )
