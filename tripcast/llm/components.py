"""Distributed connected components for graphs too large to fit on a single machine."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from tripcast.llm.batches import map_partitions, splitmix64
from tripcast.sources.scratch import Scratch


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the (`left`, `right`) edges, updating `roots` in place to each set's smallest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def connected_components(
    edges_df: DataFrame, scratch: Scratch, edges_per_task: int = 500_000
) -> DataFrame:
    """Return (node, component) for every node in `edges_df` (a, b). The component ID is an arbitrary member node.

    Each iteration finds local components within blocks of at most about `edges_per_task` edges, maps every node to
    the leader with the lowest random priority among its blocks, and keeps only the edges between different leaders.
    This contracts the graph by a constant fraction regardless of its topology. High-degree nodes are spread across
    many blocks and are only ever grouped by an aggregation, which limits skew.
    """
    mappings = []
    edges_df = scratch.store(edges_df.select("a", "b"))
    n_edges = edges_df.count()
    for seed in itertools.count(1):
        blocks_df = edges_df.coalesce(max(1, math.ceil(n_edges / edges_per_task)))
        roots_df = scratch.store(_find_local_roots(blocks_df, edges_per_task, seed))
        mappings.append(
            scratch.store(
                roots_df.groupBy("node").agg(
                    min_by("leader", "priority").alias("component")
                )
            )
        )
        mapped_df = roots_df.join(mappings[-1].toDF("node", "a"), "node").join(
            mappings[-1].toDF("leader", "b"), "leader"
        )
        contracted_df = mapped_df.filter("a != b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges_df = scratch.store(contracted_df.distinct())
        if not (n_edges := edges_df.count()):
            break
    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            components_df.toDF("component", "final"), "component", "left"
        )
        components_df = scratch.store(
            joined_df.select("node", coalesce("final", "component").alias("component"))
        )
    return components_df


def _find_local_roots(edges_df: DataFrame, block_size: int, seed: int) -> DataFrame:
    def assign_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in _blocks(batches, block_size):
            endpoints = np.concatenate([column.to_numpy() for column in block.columns])
            hashes = splitmix64(
                splitmix64(endpoints.view(np.uint64)) + np.uint64(seed)
            ).view(np.int64)
            priorities, first_indices, local_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            roots = np.arange(len(priorities))
            union_sets(roots, *local_ids.reshape(2, -1))
            yield [
                endpoints[first_indices],
                endpoints[first_indices[roots]],
                priorities[roots],
            ]

    return map_partitions(
        edges_df, assign_leaders, "node long, leader long, priority long"
    )


def _blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, block_size):
            buffer.append(batch.slice(start, block_size))
            n_rows += buffer[-1].num_rows
            if n_rows >= block_size:
                yield pa.Table.from_batches(buffer)
                buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
