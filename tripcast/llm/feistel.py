"""A keyed permutation of an integer range. It needs no lookup table, so any task can compute any part of it."""

import hashlib
from collections.abc import Sequence

import numpy as np

from tripcast.llm.batches import splitmix64


class FeistelPermutation:
    """An eight-round Feistel network over the smallest even number of bits that can represent `size` values.

    An out-of-range result is passed through the network again (cycle-walking) until it is below `size`. This keeps
    the mapping bijective and takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, indices: Sequence[int] | np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._keys)

    def backward(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._keys[::-1])

    def _walk(
        self, indices: Sequence[int] | np.ndarray, round_keys: np.ndarray
    ) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << self._half) - np.uint64(1)
        left, right = values >> self._half, values & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        return right << self._half | left
