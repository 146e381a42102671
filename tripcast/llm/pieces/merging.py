"""Byte-pair encoding (BPE) merges: repeatedly merge the highest-scoring adjacent pair until no merge applies."""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from tripcast.llm.batches import lengths_to_offsets

# The vectorized path applies one merge per word per pass. For words longer than this, a heap is faster.
_MAX_VECTORIZED_LENGTH = 128
_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table of all piece pairs that merge into a vocabulary piece. Score ties are broken left to right."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        merges = [
            (ids[piece[:split]], ids[piece[split:]], merged_id)
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        left, right, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        self._n_ids = len(scores)
        self._pairs = pd.Index(left * self._n_ids + right)
        # Append a sentinel entry for failed pair lookups, which return index -1.
        self._joined = np.append(merged_ids, -1).astype(np.int32)
        self._turn = np.append(
            np.unique(-scores[merged_ids], return_inverse=True)[1], _NO_MERGE_RANK
        ).astype(np.int64)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges within words of the given lengths. A piece replaces its first symbol; the rest become -1."""
        merged = symbols.copy()
        offsets = lengths_to_offsets(lengths)
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            merged[start:end] = self._merge_with_heap(symbols[start:end].tolist())
        is_short = ~is_long & (lengths > 1)
        self._merge_side_by_side(
            merged,
            np.flatnonzero(np.repeat(is_short, lengths)).astype(np.int32),
            lengths[is_short],
        )
        return merged

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            left.astype(np.int64) * self._n_ids + right
        ).astype(np.int32)

    def _merge_side_by_side(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        pair_idx = self._find(symbols[positions], np.roll(symbols[positions], -1))
        pair_idx[np.cumsum(lengths) - 1] = -1
        rank_keys = self._turn << 32
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best_keys = np.minimum.reduceat(
                rank_keys[pair_idx] | np.arange(len(pair_idx)), offsets[:-1]
            )
            active = best_keys >> 32 != _NO_MERGE_RANK
            merge_idx = best_keys[active] & 0xFFFFFFFF
            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                self._joined[pair_idx[merge_idx]],
                -1,
            )
            with_prev = merge_idx[merge_idx > offsets[:-1][active]]
            with_next = merge_idx[merge_idx + 2 < offsets[1:][active]]
            pair_idx[merge_idx] = -1
            pair_idx[with_prev - 1] = self._find(
                symbols[positions[with_prev - 1]], symbols[positions[with_prev]]
            )
            pair_idx[with_next] = self._find(
                symbols[positions[with_next]], symbols[positions[with_next + 2]]
            )
            keep_mask = np.repeat(active, lengths)
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask]
            pair_idx = pair_idx[keep_mask]
            lengths = lengths[active] - 1

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < end
                and (key := symbols[left] * self._n_ids + symbols[right]) in self._pairs
            ):
                pair_idx = self._pairs.get_loc(key)
                heapq.heappush(
                    heap,
                    (
                        int(self._turn[pair_idx]),
                        left,
                        symbols[left],
                        symbols[right],
                        pair_idx,
                    ),
                )

        for pos in range(end - 1):
            push_candidate(pos, pos + 1)
        while heap:
            _, left, left_id, right_id, pair_idx = heapq.heappop(heap)
            right = next_pos[left]
            if symbols[left] == left_id and right < end and symbols[right] == right_id:
                symbols[left], symbols[right] = int(self._joined[pair_idx]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols
