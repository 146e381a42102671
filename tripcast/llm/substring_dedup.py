"""Exact substring deduplication: remove long substrings that occur earlier anywhere in the corpus."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, crc32, shiftleft, struct

from tripcast.llm.batches import with_arrow_columns
from tripcast.llm.columns import unique_column_name, sanitized_text
from tripcast.llm.prefix_doubling import find_repeated_windows
from tripcast.llm.spans import SPANS_TYPE, merge_spans, remove_spans
from tripcast.llm.stretches import MAX_WINDOW, MIN_ANCHOR, prefilter_segments
from tripcast.sources.scratch import Scratch, stored

# `place` packs a byte's offset into this many low bits, below a CRC-32 that distinguishes texts sharing an id.
_OFFSET_BITS = 31
# Short anchors give fewer, longer segments, which suits the full-corpus pass. Long anchors then prune the remainder.
_ANCHOR_LENGTH_RATIOS = (0.4, 0.94)

_RESULT_SCHEMA = f"removed_spans {SPANS_TYPE}, n_removed long, kept binary"


def remove_repeated_substrings(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a smaller offset in the same document.
    Substrings never cross document boundaries, may overlap their first occurrence, and are matched against the
    original input. Adds `removed_spans` (merged byte ranges), `n_removed` and `kept`, which is binary because a span
    may end inside a multi-byte character.

    `prefilter_segments` resolves unique and exact-duplicate segments first; prefix doubling ranks the rest.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by CRC-32. Rows with a null id keep their text and are excluded from
    matching.
    """
    if not 2 * MIN_ANCHOR <= min_length <= MAX_WINDOW:
        raise ValueError(
            f"min_length must lie between {2 * MIN_ANCHOR} and {MAX_WINDOW}."
        )
    content = sanitized_text().cast("binary")
    removals_col = unique_column_name(docs, "_removals")
    base_position = shiftleft(crc32(content), _OFFSET_BITS)
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    segments = docs_with_id.select(
        col("doc_id").cast("long"),
        base_position.alias("place"),
        content.alias("content"),
    )
    with Scratch(docs.sparkSession, "substrings") as scratch:
        span_dfs = []
        for ratio in _ANCHOR_LENGTH_RATIOS:
            duplicates, segments = prefilter_segments(
                segments, min_length, max(MIN_ANCHOR, int(ratio * min_length)), scratch
            )
            span_dfs.append(duplicates)
        span_dfs.append(find_repeated_windows(segments, min_length, scratch))
        removals = stored(
            _group_spans_by_text(reduce(DataFrame.union, span_dfs)), "removals"
        )
    join_condition = (col("doc_id") == col(removals_col).doc_id) & (
        base_position == col(removals_col).place
    )
    joined = docs.join(
        removals.select(struct("*").alias(removals_col)), join_condition, "left"
    )
    return with_arrow_columns(
        joined, _remove_span_lists, _RESULT_SCHEMA, content, col(removals_col).spans
    ).drop(removals_col)


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    offset = col("place").bitwiseAND(2**_OFFSET_BITS - 1).cast("int")
    span = struct(offset.alias("start"), (offset + col("n_bytes")).alias("end"))
    by_text = spans.groupBy("doc_id", (col("place") - offset).alias("place"))
    return with_arrow_columns(
        by_text.agg(collect_list(span).alias("spans")),
        _merge_span_lists,
        f"spans {SPANS_TYPE}",
        col("spans"),
    )


def _split_spans(lists: pa.Array) -> list[np.ndarray]:
    flattened = lists.flatten()
    spans = np.column_stack(
        (flattened.field("start").to_numpy(), flattened.field("end").to_numpy())
    )
    return np.split(
        spans, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())[:-1]
    )


def _merge_span_lists(lists: pa.Array) -> list:
    return [
        [
            list(map(tuple, merge_spans(*spans.T).tolist()))
            for spans in _split_spans(lists)
        ]
    ]


def _remove_span_lists(contents: pa.Array, lists: pa.Array) -> list:
    spans_per_row = _split_spans(lists)
    return [
        [list(map(tuple, spans.tolist())) for spans in spans_per_row],
        [int(np.diff(spans).sum()) for spans in spans_per_row],
        [
            remove_spans(content, spans)
            for content, spans in zip(contents.to_pylist(), spans_per_row)
        ],
    ]
