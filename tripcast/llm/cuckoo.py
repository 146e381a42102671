"""Cuckoo filters: approximate membership tests for 128-bit keys, using two bytes per slot and supporting deletion.

A filter has no false negatives and a false-positive rate of about 1 in 10,000. Each key is stored as a short tag
(fingerprint) in one of two buckets, each of which can be computed from the other and the tag (Fan et al., CoNEXT 2014).
"""

import random
from collections.abc import Mapping

import numpy as np

# Keys are uniformly random, so their fields serve as independent hashes. Spark shards the keys by the first field.
KEY_DTYPE = np.dtype([("shard", ">u4"), ("bucket", "<u4"), ("tag", "<u8")])
SLOTS_PER_BUCKET = 4
_EMPTY_SLOT = 0
_MAX_EVICTIONS = 500


def create_filter(n_buckets: int) -> np.ndarray:
    """Create an empty filter. `n_buckets` must be a power of two."""
    return np.full((n_buckets, SLOTS_PER_BUCKET), _EMPTY_SLOT, "<u2")


def deserialize_filter(content: bytes) -> np.ndarray:
    """Deserialize a filter that was serialized with `tobytes()`."""
    return np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()


def insert_keys(table: np.ndarray, keys: np.ndarray) -> bool:
    """Insert keys that are not yet in the filter.

    Return False on overflow, in which case the filter has lost a key and must not be used.
    """
    rng = random.Random(0)
    for tag, primary, alternate in zip(
        *(array.tolist() for array in _tag_and_buckets(keys, len(table)))
    ):
        bucket = primary if _EMPTY_SLOT in table[primary] else alternate
        for _ in range(_MAX_EVICTIONS):
            bucket_tags = table[bucket].tolist()
            slot = (
                bucket_tags.index(_EMPTY_SLOT)
                if _EMPTY_SLOT in bucket_tags
                else rng.randrange(SLOTS_PER_BUCKET)
            )
            table[bucket, slot], tag = tag, bucket_tags[slot]
            if tag == _EMPTY_SLOT:
                break
            bucket = _alternate_bucket(bucket, tag, len(table))
        else:
            return False
    return True


def remove_keys(table: np.ndarray, keys: np.ndarray) -> None:
    """Remove previously inserted keys from the filter."""
    for tag, primary, alternate in zip(
        *(array.tolist() for array in _tag_and_buckets(keys, len(table)))
    ):
        bucket = primary if tag in table[primary] else alternate
        table[bucket, table[bucket].tolist().index(tag)] = _EMPTY_SLOT


class ShardedFilters:
    """Cuckoo filters for some or all of `n_shards` shards. Keys in a shard without a filter always test positive."""

    def __init__(self, filters: Mapping[int, bytes], n_shards: int):
        self._position = np.full(n_shards, -1)
        self._position[list(filters)] = range(len(filters))
        self._tables = np.stack(
            [deserialize_filter(content) for content in filters.values()]
            or [create_filter(1)]
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        table_idx = self._position[keys["shard"] % len(self._position)]
        tag, primary, alternate = _tag_and_buckets(keys, self._tables.shape[1])
        matches = (self._tables[table_idx, primary] == tag[:, None]) | (
            self._tables[table_idx, alternate] == tag[:, None]
        )
        return (table_idx < 0) | matches.any(axis=1)


def _tag_and_buckets(
    keys: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tag = (keys["tag"] % 0xFFFF + 1).astype(np.int64)
    primary = (keys["bucket"] % n_buckets).astype(np.int64)
    return tag, primary, _alternate_bucket(primary, tag, n_buckets)


def _alternate_bucket(
    bucket: int | np.ndarray, tag: int | np.ndarray, n_buckets: int
) -> int | np.ndarray:
    return bucket ^ (tag * 0x9E3779B1 >> 12) % n_buckets
