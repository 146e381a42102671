"""Benchmark decontamination: detect and remove passages of benchmark items in training documents."""

import itertools
import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from tripcast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    with_arrow_columns,
)
from tripcast.llm.columns import unique_column_name, sanitized_text
from tripcast.llm.spans import SPANS_TYPE, merge_spans, find_true_runs, remove_spans
from tripcast.llm.suffix_automaton import UNKNOWN_TOKEN, SuffixAutomaton
from tripcast.sources.scratch import Scratch, stored

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to the separator 0.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, cleaned string"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    bytes_per_automaton: int = 2**21,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark `items` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is a hit if it is
    part of a match with `window` consecutive words of an item, or with the whole of a shorter item. Adds `n_words`,
    `n_hit`, `hit_spans` (maximal ranges of word indices), `item_ids` (as sorted strings), `cleaned` (the text with
    those spans removed; null if there are none) and `contaminated` (hits cover at least `max_coverage` of the words).

    Documents are scanned with a suffix automaton of the items, without a shuffle. To bound memory use, a benchmark
    larger than `bytes_per_automaton` is hash-partitioned into partitions of about that size, which requires one pass
    per partition and a single join.

    Null texts have no words. Items with the same id count as one, and an item with a null id produces hits but is
    omitted from `item_ids`. Each document row is evaluated independently, regardless of its id.
    """
    if min(window, bytes_per_automaton) < 1:
        raise ValueError("window and bytes_per_automaton must be positive.")
    items = (
        items.select(col("item_id").cast("string"), sanitized_text().alias("text"))
        .filter("text != ''")
        .distinct()
    )
    n_partitions = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / bytes_per_automaton
        ),
    )

    def scan_partition(
        df: DataFrame, partition_id: int, *prior_hit_cols: Column
    ) -> DataFrame:
        partition_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_partitions) == partition_id
        ).toArrow()
        scanner = _ContaminationScanner(
            partition_items["item_id"].to_pylist(),
            partition_items["text"].combine_chunks(),
            window,
        )
        return with_arrow_columns(
            df, scanner.scan, _CONTAMINATION_SCHEMA, sanitized_text(), *prior_hit_cols
        )

    scanned_df = (
        scan_partition(docs, 0)
        if n_partitions == 1
        else _scan_in_passes(docs, scan_partition, n_partitions)
    )
    hit_threshold = lit(str(max_coverage)).cast("decimal(12, 9)") * col("n_words")
    return scanned_df.withColumn(
        "contaminated", (col("n_hit") > 0) & (col("n_hit") >= hit_threshold)
    )


def _scan_in_passes(
    docs: DataFrame, scan_partition: Callable[..., DataFrame], n_partitions: int
) -> DataFrame:
    """Scan the documents once per benchmark partition.

    All passes but the last materialize only their hits, keyed by text digest. These are joined into the last pass.
    """
    temp_col = unique_column_name(docs, "_earlier")
    digest = sha2(sanitized_text(), 256)
    with Scratch(docs.sparkSession, "hits") as scratch:
        pass_dfs = (
            scan_partition(docs.select("text"), partition_id).filter("n_hit > 0")
            for partition_id in range(1, n_partitions)
        )
        hit_dfs = (
            scratch.store(
                df.select(digest.alias("of"), "hit_spans", "item_ids").distinct()
            )
            for df in pass_dfs
        )
        agg_exprs = (
            flatten(collect_list(column)).alias(column)
            for column in ("hit_spans", "item_ids")
        )
        prior_hits_df = stored(
            reduce(DataFrame.union, hit_dfs).groupBy("of").agg(*agg_exprs), "hits"
        )
    joined_df = docs.join(
        prior_hits_df.select(struct("*").alias(temp_col)),
        digest == col(temp_col).of,
        "left",
    )
    return scan_partition(
        joined_df, 0, col(temp_col).hit_spans, col(temp_col).item_ids
    ).drop(temp_col)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalized words of all texts, each word's byte offset in its text, and each text's word offset."""
    data, text_offsets = flatten_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_word_byte = normalized != 0
    starts, ends = find_true_runs(is_word_byte, text_offsets)
    row_offsets = np.searchsorted(starts, text_offsets)
    words = to_binary_array(normalized[is_word_byte], lengths_to_offsets(ends - starts))
    return (
        words,
        starts - np.repeat(text_offsets[:-1], np.diff(row_offsets)),
        row_offsets,
    )


class _ContaminationScanner:
    """A suffix automaton over benchmark items, with the vocabulary that maps words to its token ids."""

    def __init__(self, item_ids: Sequence[str | None], texts: pa.Array, window: int):
        words, _, row_offsets = _split_words(texts)
        encoded = words.dictionary_encode()
        tokens = encoded.indices.to_pylist()
        self._item_ids = item_ids
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(
            [tokens[start:end] for start, end in zip(row_offsets, row_offsets[1:])],
            window,
        )
        self._shortest = min([window, *filter(None, np.diff(row_offsets).tolist())])

    def scan(
        self,
        texts: pa.Array,
        prior_spans: pa.Array | None = None,
        prior_ids: pa.Array | None = None,
    ) -> list:
        """Return the columns of `_CONTAMINATION_SCHEMA`, merging in any hits from earlier passes over other items."""
        words, byte_offsets, row_offsets = _split_words(texts)
        spans, item_ids = [[] for _ in range(len(texts))], [
            set() for _ in range(len(texts))
        ]
        if prior_spans is not None:
            spans = [
                [(span["start"], span["end"]) for span in row or ()]
                for row in prior_spans.to_pylist()
            ]
            item_ids = [set(row or ()) for row in prior_ids.to_pylist()]
        tokens = (
            pc.index_in(words, value_set=self._vocabulary)
            .fill_null(UNKNOWN_TOKEN)
            .to_numpy()
        )
        matched_states = set()
        for row, run_start, run_end in self._known_runs(tokens, row_offsets):
            run_offset = run_start - int(row_offsets[row])
            for start, stop, state in self._automaton.occurrences(
                tokens[run_start:run_end].tolist()
            ):
                spans[row].append((run_offset + start, run_offset + stop))
                matched_states.add((row, state))
        for row, state in matched_states:
            item_ids[row].update(
                self._item_ids[item_idx] for item_idx in self._automaton.owners(state)
            )

        n_hit = [0] * len(texts)
        cleaned = [None] * len(texts)
        word_lengths = pc.binary_length(words).to_numpy()
        for row in itertools.compress(range(len(texts)), spans):
            merged = merge_spans(*np.array(spans[row]).T)
            first_word = row_offsets[row] + merged[:, 0]
            last_word = row_offsets[row] + merged[:, 1] - 1
            byte_spans = np.column_stack(
                (
                    byte_offsets[first_word],
                    byte_offsets[last_word] + word_lengths[last_word],
                )
            )
            cleaned[row] = remove_spans(
                texts[row].as_py().encode(), byte_spans
            ).decode()
            spans[row], n_hit[row] = list(map(tuple, merged.tolist())), int(
                np.diff(merged).sum()
            )
        return [
            np.diff(row_offsets),
            n_hit,
            spans,
            [sorted(ids - {None}) for ids in item_ids],
            cleaned,
        ]

    def _known_runs(self, tokens: np.ndarray, row_offsets: np.ndarray) -> zip:
        """Return (row, start, end) for each run of in-vocabulary tokens that is long enough to contain a match.

        A match cannot span an out-of-vocabulary token.
        """
        starts, ends = find_true_runs(tokens != UNKNOWN_TOKEN, row_offsets)
        is_long_enough = ends - starts >= self._shortest
        rows = np.searchsorted(row_offsets, starts[is_long_enough], "right") - 1
        return zip(
            rows.tolist(),
            starts[is_long_enough].tolist(),
            ends[is_long_enough].tolist(),
        )
