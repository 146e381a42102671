"""Find 64-bit fingerprints within a small Hamming distance of each other by self-joining their binary trie.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their prefixes, and prunes a pair as
soon as it exceeds the maximum distance. Spark traverses the top of the trie, where a node is only a prefix and a
count. Once both nodes of a pair are small enough, a single task receives their two subtrees and finishes the search.
Dense regions of the trie are expanded to a greater depth, so no task ever holds more than two size-bounded subtrees.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    shiftleft,
    shiftrightunsigned,
)

from tripcast.llm.batches import map_batches
from tripcast.llm.components import union_sets
from tripcast.sources.scratch import Scratch

FINGERPRINT_BITS = 64
# The number of trie levels Spark descends per iteration, and the maximum number of node pairs a task expands at once.
_STRIDE_BITS = 4
_MAX_FRONTIER_SIZE = 2**15


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    subtree_size: int = 2**15,
) -> DataFrame:
    """Return edges (a, b) that group distinct fingerprints into connected components of near-duplicates.

    The components are the same as those of all pairs within `max_distance` bits. Each task returns only a spanning
    forest of the pairs it finds, so it emits no more edges for a dense cluster than the cluster has members.
    """
    if max_distance < 0 or subtree_size < 2**_STRIDE_BITS:
        raise ValueError(
            f"max_distance must not be negative, and subtree_size must be at least {2**_STRIDE_BITS}."
        )
    pairs_df = fingerprints.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("a"), col("id").alias("b")
    )
    edge_dfs = []
    for depth in range(_STRIDE_BITS, FINGERPRINT_BITS + 1, _STRIDE_BITS):
        members_df = fingerprints.select(
            "fingerprint",
            shiftrightunsigned("fingerprint", FINGERPRINT_BITS - depth).alias("node"),
        )
        pairs_df = scratch.store(
            _expand_node_pairs(
                pairs_df, members_df.groupBy("node").count(), max_distance
            )
        )
        edge_dfs.append(
            _search_subtrees(
                pairs_df.filter(col("size") <= subtree_size),
                members_df,
                depth,
                max_distance,
            )
        )
        pairs_df = pairs_df.filter(col("size") > subtree_size)
        if pairs_df.isEmpty():
            break
        fingerprints = scratch.store(
            _filter_subtree_members(members_df, pairs_df).select("fingerprint")
        )
    return reduce(DataFrame.union, edge_dfs)


def _expand_node_pairs(
    pairs_df: DataFrame, sizes_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the pairs of non-empty descendant nodes still within `max_distance`, with the larger node's size."""

    def explode_children(node_col: str) -> Column:
        return explode(
            array(
                *(
                    shiftleft(node_col, _STRIDE_BITS).bitwiseOR(suffix)
                    for suffix in range(2**_STRIDE_BITS)
                )
            )
        )

    children_df = (
        pairs_df.select("a", "b")
        .withColumn("a", explode_children("a"))
        .withColumn("b", explode_children("b"))
    )
    candidates_df = children_df.filter("a <= b").filter(
        expr("bit_count(a ^ b)") <= max_distance
    )
    with_sizes_df = candidates_df.join(sizes_df.toDF("a", "size_a"), "a").join(
        sizes_df.toDF("b", "size_b"), "b"
    )
    return with_sizes_df.select("a", "b", greatest("size_a", "size_b").alias("size"))


def _filter_subtree_members(members_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    return members_df.join(
        pairs_df.select(explode(array("a", "b")).alias("node")), "node", "left_semi"
    )


def _search_subtrees(
    pairs_df: DataFrame, members_df: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    def search_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for left, right in zip(batch["left"], batch["right"]):
            yield _spanning_forest_edges(
                left.values.to_numpy(), right.values.to_numpy(), depth, max_distance
            )

    subtrees_df = (
        _filter_subtree_members(members_df, pairs_df)
        .groupBy("node")
        .agg(collect_list("fingerprint"))
    )
    subtree_pairs_df = pairs_df.join(subtrees_df.toDF("a", "left"), "a").join(
        subtrees_df.toDF("b", "right"), "b"
    )
    return map_batches(
        subtree_pairs_df.select("left", "right"), search_batch, "a long, b long"
    )


def _spanning_forest_edges(
    left: np.ndarray, right: np.ndarray, depth: int, max_distance: int
) -> list[np.ndarray]:
    left, right = left.view(np.uint64), right.view(np.uint64)
    leaves = np.union1d(left, right)
    nodes = sorted(
        (np.searchsorted(leaves, subtree.min()), len(subtree))
        for subtree in (left, right)
    )
    roots = np.arange(len(leaves))
    initial_frontier = np.array(
        [[bound] for start, size in nodes for bound in (start, start + size)], np.int32
    )
    for a, b in _find_close_leaf_pairs(leaves, initial_frontier, depth, max_distance):
        union_sets(roots, a, b)
    is_non_root = roots != np.arange(len(leaves))
    return [
        leaves[is_non_root].view(np.int64),
        leaves[roots[is_non_root]].view(np.int64),
    ]


def _find_close_leaf_pairs(
    leaves: np.ndarray, initial_frontier: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of leaves under a pair of nodes that are within `max_distance` of each other.

    The leaves are sorted, so each node is a contiguous range of them, and its children split that range in two. Each
    column of `initial_frontier`, and of every later frontier, holds the bounds of two such ranges.
    """
    prefix_sums_by_depth: dict[int, np.ndarray] = {}
    distances = np.bitwise_count(
        (leaves[initial_frontier[0]] ^ leaves[initial_frontier[2]])
        >> np.uint64(FINGERPRINT_BITS - depth)
    )
    stack = [(depth, initial_frontier, distances)]
    while stack:
        depth, frontier, distances = stack.pop()
        # Nodes with a single leaf cannot branch further, so compare all their remaining bits in one step.
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        a = frontier[0, is_leaf_pair]
        b = frontier[2, is_leaf_pair]
        is_match = np.bitwise_count(leaves[a] ^ leaves[b]) <= max_distance
        yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue
        if depth not in prefix_sums_by_depth:
            bits = (leaves >> np.uint64(FINGERPRINT_BITS - 1 - depth)) & np.uint64(1)
            prefix_sums_by_depth[depth] = np.append(
                np.int32(0), np.cumsum(bits, dtype=np.int32)
            )
        frontier, distances = _expand_frontier(
            frontier.compress(~is_leaf_pair, axis=1),
            distances[~is_leaf_pair],
            prefix_sums_by_depth[depth],
            max_distance,
        )
        for start in range(0, len(distances), _MAX_FRONTIER_SIZE):
            stack.append(
                (
                    depth + 1,
                    frontier[:, start : start + _MAX_FRONTIER_SIZE],
                    distances[start : start + _MAX_FRONTIER_SIZE],
                )
            )


def _expand_frontier(
    frontier: np.ndarray,
    distances: np.ndarray,
    bit_prefix_sums: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unordered pair of non-empty child nodes within `max_distance` once, along with its distance."""

    def split_range(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split = end - (bit_prefix_sums[end] - bit_prefix_sums[start])
        return [(start, split), (split, end)]

    children_a = split_range(*frontier[:2])
    children_b = split_range(*frontier[2:])
    child_pairs, child_distances = [], []
    for bit_a, (start_a, end_a) in enumerate(children_a):
        for bit_b, (start_b, end_b) in enumerate(children_b):
            new_distances = distances + (bit_a != bit_b)
            valid_idx = np.flatnonzero(
                (new_distances <= max_distance)
                & (start_a < end_a)
                & (start_b < end_b)
                & (start_a <= start_b)
            )
            child_pairs.append(
                np.stack(
                    (
                        start_a[valid_idx],
                        end_a[valid_idx],
                        start_b[valid_idx],
                        end_b[valid_idx],
                    )
                )
            )
            child_distances.append(new_distances[valid_idx])
    return np.concatenate(child_pairs, axis=1), np.concatenate(child_distances)
