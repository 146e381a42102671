"""Minimizer-based prefilter that reduces texts to the segments whose windows need ranking, without missing repeats.

A window is a fixed-length substring. Its anchor (minimizer) is the shorter substring within it whose leading bytes
have the lowest hash, so equal windows have equal anchors. A segment is a run of consecutive windows that share the
same occurrence of an anchor. Every window of every text belongs to exactly one segment.

Texts and segments both have the schema (doc_id, place, content), where `place` is the position of the first byte.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, struct

from tripcast.llm.batches import flatten_bytes, map_batches, splitmix64, is_run_start
from tripcast.sources.scratch import Scratch

MIN_ANCHOR = _WORD = 8
# Positions within a block must fit in the low 16 bits of a 32-bit sort key.
_BLOCK_SIZE = 60_000
MAX_WINDOW = 2**16 - _BLOCK_SIZE

_SEGMENTS_SCHEMA = (
    "anchor long, hash long, doc_id long, place long, offset int, n_bytes int"
)
_PREFILTERED_SCHEMA = "anchor long, doc_id long, place long, offset int, n_bytes int"


def prefilter_segments(
    texts: DataFrame, window_size: int, anchor_length: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the exact-duplicate spans (doc_id, place, n_bytes) and the candidate segments with their `anchor`.

    A single sort groups equal anchors. A segment is a duplicate if the 64-bit hashes of both its anchor and its
    content match an earlier segment. All of its windows are then repeats, and the earlier segment represents it in
    later stages. A segment whose anchor is unique after deduplication contains only first occurrences and is dropped.
    The range partitioning key includes the position, which spreads a frequent anchor over many tasks to avoid skew.
    """
    segments = map_batches(
        texts,
        lambda batch: _split_into_segments(batch, window_size, anchor_length),
        _SEGMENTS_SCHEMA,
    )
    sorted_segments = segments.repartitionByRange(
        *segments.columns
    ).sortWithinPartitions("anchor")
    prefiltered = scratch.store(
        map_batches(sorted_segments, _find_adjacent_duplicates, _PREFILTERED_SCHEMA)
    )
    is_duplicate = col("anchor").isNull()
    start = (col("place") + col("offset")).alias("place")

    segment_list = collect_list(struct("anchor", "offset", "n_bytes")).alias("wanted")
    candidates_by_text = (
        prefiltered.filter(~is_duplicate).groupBy("doc_id", "place").agg(segment_list)
    )
    exploded = texts.join(candidates_by_text, ["doc_id", "place"]).select(
        "doc_id", "place", "content", inline("wanted")
    )
    content = col("content").substr(col("offset") + 1, col("n_bytes")).alias("content")
    candidates = scratch.store(
        exploded.select("anchor", "doc_id", start, content).distinct()
    )
    return (
        prefiltered.filter(is_duplicate).select("doc_id", start, "n_bytes"),
        candidates,
    )


def _split_into_segments(
    batch: pa.RecordBatch, window_size: int, anchor_length: int
) -> Iterator[list]:
    data, offsets = flatten_bytes(batch["content"])
    doc_ids = batch["doc_id"].to_numpy()
    positions = batch["place"].to_numpy()
    # Windows that start between a text's `start_limits` entry and the next text would cross the text boundary.
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    breaks = np.union1d(offsets, start_limits)
    block_results = []
    for block_start in range(0, len(data) - window_size + 1, _BLOCK_SIZE):
        block = data[block_start : block_start + _BLOCK_SIZE + window_size - 1]
        words = np.ndarray(len(block) - _WORD + 1, "<u8", block, strides=(1,)).copy()
        anchors = _find_minimizers(
            words[: len(block) - anchor_length + 1], window_size - anchor_length + 1
        )
        is_segment_start = is_run_start(anchors)
        is_segment_start[
            breaks[(breaks >= block_start) & (breaks < block_start + len(anchors))]
            - block_start
        ] = True
        starts = np.flatnonzero(is_segment_start)
        lengths = np.diff(starts, append=len(anchors)) + window_size - 1
        row_idx = np.searchsorted(offsets, block_start + starts, "right") - 1
        in_bounds = block_start + starts < start_limits[row_idx]
        starts = starts[in_bounds]
        lengths = lengths[in_bounds]
        row_idx = row_idx[in_bounds]
        anchor_hashes = _hash_spans(
            words, anchors[starts].astype(np.int64), np.full(len(starts), anchor_length)
        )
        content_hashes = _hash_spans(words, starts, lengths)
        block_results.append(
            (
                anchor_hashes,
                content_hashes,
                doc_ids[row_idx],
                positions[row_idx],
                block_start + starts - offsets[row_idx],
                lengths,
            )
        )
    if block_results:
        yield list(map(np.concatenate, zip(*block_results)))


def _find_minimizers(words: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the lowest hash in each sliding window of `width` words, taking the leftmost on ties."""
    keys = ((words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(
        np.uint32
    ) << np.uint32(16)
    keys |= np.arange(len(keys), dtype=np.uint32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return keys & np.uint32(0xFFFF)


def _hash_spans(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    last_word_starts = starts + lengths - _WORD
    hashes = splitmix64(lengths.astype(np.uint64))
    for offset in range(0, lengths.max(initial=0), _WORD):
        hashes = splitmix64(
            hashes ^ words[np.minimum(starts + offset, last_word_starts)]
        )
    return hashes.view(np.int64)


def _find_adjacent_duplicates(batch: pa.RecordBatch) -> Iterator[list]:
    """Yield the duplicates (marked by a null anchor) and the remaining candidates from a batch sorted by anchor."""
    anchors = batch["anchor"].to_numpy()
    # The first and last anchors may continue in an adjacent batch, so they are never treated as unique.
    boundary_anchors = anchors[[0, -1]]

    def is_shared_anchor(anchor_hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        group_ids = np.cumsum(is_run_start(anchor_hashes)) - 1
        return (np.bincount(group_ids, weights) > 1)[group_ids] | np.isin(
            anchor_hashes, boundary_anchors
        )

    candidates = batch.filter(is_shared_anchor(anchors, np.ones(len(anchors))))
    candidates = candidates.sort_by(
        [(name, "ascending") for name in candidates.column_names]
    )
    anchor_hashes, content_hashes, *position_cols, _ = (
        column.to_numpy() for column in candidates.columns
    )
    is_first = is_run_start(anchor_hashes, content_hashes)
    # A document that appears twice in the input must not be marked as a duplicate of itself.
    keep_mask = np.where(
        is_first,
        is_shared_anchor(anchor_hashes, is_first),
        is_run_start(*position_cols),
    )
    yield [
        pa.array(anchor_hashes[keep_mask], mask=~is_first[keep_mask]),
        *candidates.filter(keep_mask).columns[2:],
    ]
