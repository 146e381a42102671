"""Find duplicate byte windows with distributed prefix doubling, as used in suffix array construction.

A position's rank identifies the substring of the current length that starts there; the initial rank is the substring
itself. Each pass pairs every rank with the rank at an increasing offset, sorts the pairs in Spark and re-ranks them,
which doubles the length. Positions with a unique pair are pruned, along with every window that contains them.
Iteration stops when no candidates remain or the length reaches the window size.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, row_number, struct

from tripcast.llm.batches import (
    flatten_bytes,
    map_batches,
    map_partitions,
    splitmix64,
    is_run_start,
)
from tripcast.sources.scratch import Scratch

# Seed pairs are substrings of up to twice this many bytes, packed into four longs.
_MAX_SEED_LENGTH = 15
_SEED_PAIRS_SCHEMA = (
    "lead long, a long, b long, c long, d long, doc_id long, place long, offset short"
)
_RANK_PAIRS_SCHEMA = "lead long, a long, b long, doc_id long, place long, offset short"
# `lead` is the anchor with these bits replaced by a hash of the pair. The anchor co-locates a segment's rows, and the
# hash lets Spark resolve nearly every sort comparison on the first column, without reading the full row.
_PAIR_HASH_MASK = 0xFFFF

_RANKS_SCHEMA = (
    "anchor long, doc_id long, place long, offsets array<short>, ranks array<long>"
)
_REPEATS_SCHEMA = "doc_id long, place long, n_bytes int, open_run long"


def find_repeated_windows(
    segments: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return spans (doc_id, place, n_bytes) covering every window that also occurs at a smaller (doc_id, place).

    `segments` has the columns (anchor, doc_id, place, content), where `content` starts at byte offset `place` and is
    shorter than two windows. Identical windows must be in segments with the same anchor.
    """
    seed_length, steps = doubling_steps(window)
    pairs_df = map_batches(
        segments,
        lambda batch: _build_seed_pairs(batch, seed_length, steps),
        _SEED_PAIRS_SCHEMA,
    )
    for step_idx in range(1, len(steps)):
        ranks_df = scratch.store(
            map_partitions(_sort_pairs(pairs_df), _rerank, _RANKS_SCHEMA)
        )
        pairs_df = _build_rank_pairs(ranks_df, steps[step_idx:])
        if ranks_df.isEmpty():
            break
    spans_df = scratch.store(
        map_batches(
            _sort_pairs(pairs_df),
            lambda batch: _find_duplicate_windows(batch, window),
            _REPEATS_SCHEMA,
        )
    )
    # A run split across batches emits one `open_run` row per batch; all but the earliest are also duplicates.
    n_preceding = (
        row_number().over(Window.partitionBy("open_run").orderBy("doc_id", "place")) - 1
    )
    cross_batch_df = (
        spans_df.filter(col("open_run").isNotNull())
        .withColumn("open_run", n_preceding)
        .filter("open_run > 0")
    )
    return (
        spans_df.filter(col("open_run").isNull())
        .unionByName(cross_batch_df)
        .drop("open_run")
    )


def doubling_steps(window: int) -> tuple[int, list[int]]:
    """Return the seed length and the offset for each pass, which sum to `window`, e.g. 13 + 12 + 25 + 50 for 100."""
    steps: list[int] = []
    while window > _MAX_SEED_LENGTH:
        steps.insert(0, window // 2)
        window -= steps[0]
    return window, steps


def _sort_pairs(pairs_df: DataFrame) -> DataFrame:
    """Sort the pairs globally. Including the position in the sort key spreads frequent pairs over tasks to avoid skew."""
    return pairs_df.repartitionByRange(*pairs_df.columns).sortWithinPartitions(
        *pairs_df.columns
    )


def _candidate_positions(
    mask: np.ndarray, steps: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and offsets to pair next: those in a window with no substring known to be unique."""
    for step in steps:
        mask = mask[:, :-step] & mask[:, step:]
    for step in steps[1:]:
        mask = np.pad(mask, ((0, 0), (0, step))) | np.pad(mask, ((0, 0), (step, 0)))
    return np.nonzero(mask)


def _build_pair_columns(
    batch: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, pairs: np.ndarray
) -> list:
    anchor, doc_id, segment_start = (
        batch[name].to_numpy()[rows] for name in ("anchor", "doc_id", "place")
    )
    pair_hash = reduce(
        lambda acc, x: splitmix64(acc ^ x), pairs.view(np.uint64), np.uint64(0)
    ).view(np.int64)
    return [
        anchor & ~_PAIR_HASH_MASK | pair_hash & _PAIR_HASH_MASK,
        *pairs,
        doc_id,
        segment_start,
        offsets,
    ]


def _slice_batch(
    batch: pa.RecordBatch, steps: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    size = 1 + 2**17 // sum(steps)
    return (batch.slice(start, size) for start in range(0, batch.num_rows, size))


def _build_seed_pairs(
    input_batch: pa.RecordBatch, seed_length: int, steps: Sequence[int]
) -> Iterator[list]:
    for batch in _slice_batch(input_batch, steps):
        data, row_offsets = flatten_bytes(batch["content"])
        n_seeds = np.diff(row_offsets) - seed_length + 1
        rows, offsets = _candidate_positions(
            np.arange(n_seeds.max()) < n_seeds[:, None], steps
        )
        substrings = np.zeros((len(rows), 32), np.uint8)
        substrings[:, : seed_length + steps[0]] = sliding_window_view(
            data, seed_length + steps[0]
        )[row_offsets[rows] + offsets]
        yield _build_pair_columns(
            batch, rows, offsets, substrings.view(np.int64).T.copy()
        )


def _build_rank_pairs(ranks_df: DataFrame, steps: Sequence[int]) -> DataFrame:
    def pair_ranks(input_batch: pa.RecordBatch) -> Iterator[list]:
        for batch in _slice_batch(input_batch, steps):
            parts = batch["parts"].flatten()
            parent_rows = np.repeat(
                np.arange(batch.num_rows), batch["parts"].value_lengths()
            )
            rank_offsets = parts.field("offsets").flatten().to_numpy()
            rank_matrix = np.zeros(
                (batch.num_rows, max(rank_offsets.max(), sum(steps)) + 1), np.int64
            )
            rank_matrix[
                np.repeat(parent_rows, parts.field("offsets").value_lengths()),
                rank_offsets,
            ] = parts.field("ranks").flatten()
            rows, offsets = _candidate_positions(rank_matrix != 0, steps)
            yield _build_pair_columns(
                batch, rows, offsets, rank_matrix[rows, [offsets, offsets + steps[0]]]
            )

    parts_agg = collect_list(struct("offsets", "ranks")).alias("parts")
    return map_batches(
        ranks_df.groupBy("anchor", "doc_id", "place").agg(parts_agg),
        pair_ranks,
        _RANK_PAIRS_SCHEMA,
    )


def _pair_key_columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        column.to_numpy()
        for column in batch.drop_columns(["doc_id", "place", "offset"]).columns
    ]


def _run_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return the zero-based index of each row's run of equal pairs."""
    return np.cumsum(is_run_start(*_pair_key_columns(batch))) - 1


def _boundary_run_id(batch: pa.RecordBatch, row: int) -> int:
    """Hash a row's pair to a negative id that is the same in every batch containing part of its run."""
    digest = hashlib.sha256(
        np.array([column[row] for column in _pair_key_columns(batch)], "<i8").tobytes()
    ).digest()
    return -1 - (int.from_bytes(digest[:8]) >> 1)


def _group_by_segment(
    batch: pa.RecordBatch, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected row indices grouped by segment, and the index at which each group starts."""
    doc_id = batch["doc_id"].to_numpy()
    segment_start = batch["place"].to_numpy()
    rows = np.flatnonzero(mask)
    rows = rows[np.lexsort((segment_start[rows], doc_id[rows]))]
    return rows, np.flatnonzero(is_run_start(doc_id[rows], segment_start[rows]))


def _rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Assign a new rank to each run of equal pairs, drop single-row runs, and group the ranks by segment."""
    next_rank = (TaskContext.get().partitionId() << 36) + 1
    for batch in batches:
        run_ids = _run_ids(batch)
        ranks = next_rank + np.arange(run_ids[-1] + 1)
        keep_mask = np.bincount(run_ids) > 1
        next_rank += len(ranks)
        for boundary in (0, -1):
            ranks[boundary], keep_mask[boundary] = (
                _boundary_run_id(batch, boundary),
                True,
            )
        rows, group_starts = _group_by_segment(batch, keep_mask[run_ids])
        list_offsets = pa.array(np.append(group_starts, len(rows)), pa.int32())
        yield [
            batch["lead"].to_numpy()[rows[group_starts]] & ~_PAIR_HASH_MASK,
            *(batch[name].take(rows[group_starts]) for name in ("doc_id", "place")),
            pa.ListArray.from_arrays(list_offsets, batch["offset"].take(rows)),
            pa.ListArray.from_arrays(list_offsets, ranks[run_ids[rows]]),
        ]


def _find_duplicate_windows(batch: pa.RecordBatch, window: int) -> Iterator[list]:
    """Yield one span of duplicate windows per segment, then the first window of the batch's first and last runs."""
    run_ids = _run_ids(batch)
    doc_id, segment_start, offset = (
        batch[name].to_numpy() for name in ("doc_id", "place", "offset")
    )
    rows, group_starts = _group_by_segment(batch, ~is_run_start(run_ids))
    min_offset = np.minimum.reduceat(offset[rows], group_starts)
    max_offset = np.maximum.reduceat(offset[rows], group_starts)
    yield [
        doc_id[rows[group_starts]],
        segment_start[rows[group_starts]] + min_offset,
        max_offset - min_offset + window,
        pa.nulls(len(group_starts)),
    ]
    boundary_rows = np.unique(np.searchsorted(run_ids, [0, run_ids[-1]]))
    boundary_ids = [_boundary_run_id(batch, row) for row in boundary_rows]
    yield [
        doc_id[boundary_rows],
        segment_start[boundary_rows] + offset[boundary_rows],
        [window] * len(boundary_ids),
        boundary_ids,
    ]
