"""Isotonic calibration: fit a non-decreasing mapping from model margins to probabilities on held-out labels."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsotonicCurve:
    """A piecewise-linear curve that is constant outside the range of its knots."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> IsotonicCurve:
    """Fit a curve with the pool adjacent violators algorithm (PAVA). Empty input gives a constant 0 curve."""
    if not len(labels):
        return IsotonicCurve(np.zeros(1), np.zeros(1))
    unique_margins, group_ids = np.unique(margins, return_inverse=True)
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        unique_margins, np.bincount(group_ids, labels), np.bincount(group_ids)
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    knots = {
        margin: positives / count
        for low, high, positives, count in pools
        for margin in (low, high)
    }
    return IsotonicCurve(np.array(list(knots)), np.array(list(knots.values())))
