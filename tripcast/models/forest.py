"""Fitted boosted trees and vectorised inference on Arrow batches of feature vectors."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tripcast.models.binning import MAX_FEATURE_VALUE
from tripcast.operators.vectors import to_coo_arrays

NO_SPLIT = -1


class Forest(NamedTuple):
    """An ensemble with one tree per boosting round and class. Every field is indexed by [round, class, node].

    Node i has children 2i + 1 and 2i + 2, and a row goes right if its `feature` exceeds the `threshold`.
    A node without a split propagates its rows and `value` to its left child, so all rows reach the last level.
    `gain` is the loss reduction from the split, and `cover` is the node's sum of Hessians.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    cover: np.ndarray

    @classmethod
    def empty(cls, n_classes: int, depth: int) -> Self:
        """Create a forest with no trees, which predicts equal probabilities for all classes."""
        shape = (0, n_classes, 2 ** (depth + 1) - 1)
        return cls(
            *(
                np.zeros(shape, dtype)
                for dtype in (np.int32, float, np.float32, float, float)
            )
        )

    @property
    def rounds(self) -> int:
        """The number of boosting rounds, i.e. trees per class."""
        return self.feature.shape[0]

    @property
    def n_classes(self) -> int:
        """The number of classes."""
        return self.feature.shape[1]

    @property
    def depth(self) -> int:
        """The maximum tree depth, counted in splits from root to leaf."""
        return self.feature.shape[2].bit_length() - 1

    def cut(self, rounds: int) -> Self:
        """Return the forest truncated to its first `rounds` boosting rounds."""
        return self._make(field[:rounds] for field in self)

    def followed_by(self, other: Self) -> Self:
        """Return a new forest with the boosting rounds of `other` appended."""
        return self._make(
            np.concatenate(pair) for pair in zip(self, other, strict=True)
        )


def extract_nonzero_entries(
    vectors: pa.MapArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, positions and values of non-zero entries. NaN is treated as 0 and infinities are clipped."""
    rows, positions, values = to_coo_arrays(vectors)
    values = np.nan_to_num(values).clip(-MAX_FEATURE_VALUE, MAX_FEATURE_VALUE)
    is_nonzero = values != 0
    return rows[is_nonzero], positions[is_nonzero], values[is_nonzero]


def traverse_trees(
    goes_right: np.ndarray, split_ids: np.ndarray, levels: int
) -> np.ndarray:
    """Return the node [tree, row] reached after `levels` steps, given each node's split and its outcome per row."""
    node_ids = np.zeros(
        (len(split_ids), goes_right.shape[1]), np.min_scalar_type(2 ** (levels + 1))
    )
    # Store each node's rows as a bitset, so one byte operation moves eight rows down a level.
    outcome_bits = np.packbits(goes_right, axis=1)
    node_bits = np.full((len(split_ids), 1, outcome_bits.shape[1]), 0xFF, np.uint8)
    for level in range(levels):
        right_bits = (
            node_bits & outcome_bits[split_ids[:, 2**level - 1 : 2 ** (level + 1) - 1]]
        )
        node_ids += node_ids + 1
        node_ids += np.unpackbits(
            np.bitwise_or.reduce(right_bits, axis=1), axis=1, count=node_ids.shape[1]
        )
        node_bits = np.stack([node_bits ^ right_bits, right_bits], axis=2).reshape(
            len(split_ids), 2 ** (level + 1), outcome_bits.shape[1]
        )
    return node_ids


def leaves(forest: Forest, vectors: pa.MapArray) -> Iterator[np.ndarray]:
    """Yield the leaf indices [class, row] for each boosting round."""
    rows, positions, values = extract_nonzero_entries(vectors)
    sort_order = np.argsort(positions, kind="stable")
    rows = rows[sort_order]
    positions = positions[sort_order]
    values = values[sort_order]
    # Trees share many splits, so deduplicate the (feature, threshold) pairs and evaluate each only once.
    splits, split_ids = np.unique(
        forest.feature + 1j * forest.threshold, return_inverse=True
    )
    starts, ends = np.searchsorted(positions, [splits.real, splits.real + 1])
    goes_right = np.empty((len(splits), len(vectors)), bool)
    for outcome, threshold, start, end in zip(
        goes_right, splits.imag, starts, ends, strict=True
    ):
        outcome[:] = threshold < 0
        outcome[rows[start:end]] = values[start:end] > threshold
    for round_split_ids in split_ids.reshape(forest.feature.shape):
        yield traverse_trees(goes_right, round_split_ids, forest.depth)


def staged_margins(forest: Forest, vectors: pa.MapArray) -> Iterator[np.ndarray]:
    """Yield the raw scores [class, row] before the first boosting round and after each round."""
    scores = np.zeros((forest.n_classes, len(vectors)), np.float32)
    yield scores
    for values, leaf_ids in zip(forest.value, leaves(forest, vectors), strict=True):
        scores = scores + gather_node_values(values, leaf_ids)
        yield scores


def margins(forest: Forest, vectors: pa.MapArray) -> np.ndarray:
    """Return the raw scores [class, row] summed over all boosting rounds."""
    scores = np.zeros((forest.n_classes, len(vectors)), np.float32)
    for values, leaf_ids in zip(forest.value, leaves(forest, vectors), strict=True):
        scores += gather_node_values(values, leaf_ids)
    return scores


def gather_node_values(node_values: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Look up `node_values` [tree, node] at the indices in `node_ids` [tree, row]."""
    return np.stack(
        [values.take(ids) for values, ids in zip(node_values, node_ids, strict=True)]
    )


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert raw scores to probabilities [class, row]."""
    exp_scores = np.exp(scores - scores.max(axis=0), dtype=float)
    return exp_scores / sum(exp_scores)
