"""Split finding and leaf values from aggregated histograms.

Each histogram sum is a complex number: the real part is the gradient of the loss and the imaginary part its Hessian.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tripcast.models.binning import Bins
from tripcast.models.forest import NO_SPLIT, Forest

MIN_GAIN = 1e-6

# Histograms are searched this many cells at a time to keep the working set in the CPU cache.
_CACHE_BLOCK_SIZE = 20_000


@dataclass(frozen=True)
class Regularisation:
    """Hyperparameters that limit overfitting.

    Rows are subsampled per boosting round, and features per tree. `l2` shrinks the leaf values, and each child of
    a split needs a Hessian sum of at least `min_child_weight`.
    """

    row_share: float = 0.5
    feature_share: float = 0.5
    seed: int = 0
    l2: float = 1.0
    min_child_weight: float = 1.0
    max_bins: int = 64

    def __post_init__(self):
        if not (
            0 < self.row_share <= 1
            and 0 < self.feature_share <= 1
            and self.l2 > 0
            and self.max_bins > 0
        ):
            raise ValueError(
                f"Shares must lie in (0, 1], and l2 and max_bins above 0: {self}"
            )


@dataclass(frozen=True)
class FitSpec:
    """One model to train: its hyperparameters, held-out fold and allowed feature indices (default: all)."""

    max_depth: int
    learning_rate: float
    held_out: int | None = None
    positions: tuple[int, ...] | None = None


class TreeBuilder:
    """Builds the trees of one boosting round, indexed by [model, class, node]. Methods identify nodes by flat index."""

    def __init__(
        self,
        fit_specs: Sequence[FitSpec],
        n_classes: int,
        bins: Bins,
        regularisation: Regularisation,
    ):
        self._fits = fit_specs
        self._bins = bins
        self._regularisation = regularisation
        self.depth = max(spec.max_depth for spec in fit_specs)
        self._n_nodes = 2 ** (self.depth + 1) - 1
        shape = (len(fit_specs), n_classes, self._n_nodes)
        self.split = np.full(shape, NO_SPLIT, np.int32)
        self.value = np.zeros(shape, np.float32)
        self._gain = np.zeros(shape)
        self._cover = np.zeros(shape)
        self._rate_of_tree = np.repeat(
            [spec.learning_rate for spec in fit_specs], n_classes
        )
        self._depth_of_tree = np.repeat(
            [spec.max_depth for spec in fit_specs], n_classes
        )

    def roots(self) -> np.ndarray:
        """Return the root node of every tree."""
        return np.arange(0, self.split.size, self._n_nodes)

    def slots_for(self, nodes: np.ndarray) -> np.ndarray:
        """Map every node to its index in `nodes`, or -1 if absent."""
        slots = np.full(self.split.shape, -1, np.int32)
        slots.flat[nodes] = np.arange(len(nodes))
        return slots

    def set_totals(self, nodes: np.ndarray, totals: np.ndarray) -> None:
        """Set each node's value to its Newton step scaled by the learning rate, and record its cover."""
        learning_rate = self._rate_of_tree[nodes // self._n_nodes]
        self.value.flat[nodes] = (
            -learning_rate * totals.real / (totals.imag + self._regularisation.l2)
        )
        self._cover.flat[nodes] = totals.imag

    def split_nodes(
        self, nodes: np.ndarray, histograms: np.ndarray, level: int
    ) -> tuple[np.ndarray, ...]:
        """Split the `nodes` whose best gain exceeds `MIN_GAIN`, given one row of `histograms` per node.

        For splits whose children may split again, return the histogram row index, the smaller child and the larger
        child (by Hessian sum).
        """
        chunk_size = max(1, _CACHE_BLOCK_SIZE // histograms.shape[1])
        candidates = [
            self._best_splits(histograms[start : start + chunk_size])
            for start in range(0, len(histograms), chunk_size)
        ]
        split, gain, right = map(np.concatenate, zip(*candidates, strict=True))
        accepted = np.flatnonzero(gain > MIN_GAIN)
        parent, right, left = (
            nodes[accepted],
            right[accepted],
            (histograms[:, -1] - right)[accepted],
        )
        self.split.flat[parent], self._gain.flat[parent] = (
            split[accepted],
            gain[accepted],
        )
        left_child = parent + parent % self._n_nodes + 1
        self.set_totals(left_child, left)
        self.set_totals(left_child + 1, right)
        has_min_weight = (
            np.maximum(left.imag, right.imag)
            >= 2 * self._regularisation.min_child_weight
        )
        can_expand = has_min_weight & (
            self._depth_of_tree[parent // self._n_nodes] > level
        )
        right_is_smaller = right.imag < left.imag
        return (
            accepted[can_expand],
            (left_child + right_is_smaller)[can_expand],
            (left_child + ~right_is_smaller)[can_expand],
        )

    def extend_leaves(self) -> None:
        """Propagate the value and cover of shallow leaves down to the last level through their left children."""
        for level in range(self.depth):
            nodes = np.arange(2**level - 1, 2 ** (level + 1) - 1)
            is_leaf = self.split[..., nodes] == NO_SPLIT
            for field in (self.value, self._cover):
                field[..., 2 * nodes + 1] = np.where(
                    is_leaf, field[..., nodes], field[..., 2 * nodes + 1]
                )

    def as_forests(self) -> list[Forest]:
        """Return one `Forest` per model, with split bins converted to features and thresholds."""
        feature = np.append(self._bins.feature, np.int32(NO_SPLIT))[self.split]
        threshold = np.append(self._bins.threshold, 0.0)[self.split]
        fields = (feature, threshold, self.value, self._gain, self._cover)
        return [
            Forest(
                *(
                    field[None, model, :, : 2 ** (spec.max_depth + 1) - 1]
                    for field in fields
                )
            )
            for model, spec in enumerate(self._fits)
        ]

    def _best_splits(
        self, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best split's bin, gain and right-child totals for each row of `histograms`."""
        bins = self._bins
        l2 = self._regularisation.l2
        min_child_weight = self._regularisation.min_child_weight

        def leaf_score(totals: np.ndarray) -> np.ndarray:
            return totals.real**2 / (totals.imag + l2)

        prefix_sums = np.cumsum(histograms, axis=1) - histograms
        nonzero_side = prefix_sums.take(bins.end, axis=1) - prefix_sums.take(
            bins.first, axis=1
        )
        zero_side = histograms[:, -1:] - nonzero_side
        split_scores = (leaf_score(nonzero_side) + leaf_score(zero_side)) * (
            np.minimum(nonzero_side.imag, zero_side.imag) >= min_child_weight
        )
        best = np.arange(len(histograms)), split_scores.argmax(axis=1)
        right = np.where(
            bins.threshold[best[1]] < 0, zero_side[best], nonzero_side[best]
        )
        return best[1], split_scores[best] - leaf_score(histograms[:, -1]), right
