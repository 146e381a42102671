"""Tests for substring deduplication against a brute-force reference that enumerates all windows."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    sort_by_id,
    in_small_pieces,
    generate_text,
    with_conflicting_columns,
)
from tripcast.llm.prefix_doubling import doubling_steps, find_repeated_windows
from tripcast.llm.substring_dedup import remove_repeated_substrings
from tripcast.sources.scratch import Scratch


def run_substring_dedup(docs, min_length=100) -> list[tuple]:
    rows = collect_sorted_rows(
        remove_repeated_substrings(docs, min_length),
        "doc_id",
        "removed_spans",
        "kept",
        "n_removed",
    )
    assert all(
        n_removed == sum(end - start for start, end in spans)
        for _, spans, _, n_removed in rows
    )
    return sort_by_id(
        (doc_id, list(map(tuple, spans)), bytes(kept))
        for doc_id, spans, kept, _ in rows
    )


def test_doubling_steps_sum_to_window_length():
    assert doubling_steps(100) == (13, [12, 25, 50])
    for window in range(16, 300):
        seed_length, steps = doubling_steps(window)
        assert seed_length + sum(steps) == window and all(
            step <= seed_length + sum(steps[:i]) for i, step in enumerate(steps)
        )


def test_matches_brute_force_on_duplicates_edits_overlaps_and_edge_cases(spark):
    passage = generate_text("passage", 60, "ру")
    long_text = generate_text("long", 20_000)
    texts = [
        *(f"{generate_text(n, n)} {passage[: 60 + 9 * n]}{n}" for n in range(25)),
        f"<{long_text[:99]}>",
        f"({long_text[200:300]})",
        long_text,
        f"{long_text[59_900:60_200]}#{long_text[60_201:60_500]}",
        long_text[1_000:1_060],
        long_text[1_060:1_120],
        *[passage] * 30,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(doc_id - 5, text) for doc_id, text in enumerate(texts)][::-1]

    with in_small_pieces(spark, 53):
        actual = run_substring_dedup(
            with_conflicting_columns(
                documents(spark, rows), "kept", "_removals", "place", "tag"
            )
        )

    assert actual == brute_force.substring_dedup(rows)


@pytest.mark.parametrize("min_length", [16, 37])
def test_matches_brute_force_on_low_entropy_texts(spark, min_length):
    rng = random.Random(min_length)
    rows = [
        (n, "".join(rng.choices(["a", "ab", "aaaaaaaaa"], k=rng.randrange(80))))
        for n in range(40)
    ]

    with in_small_pieces(spark, 29):
        assert run_substring_dedup(
            documents(spark, rows), min_length
        ) == brute_force.substring_dedup(rows, min_length)


def test_prefix_doubling_is_correct_without_anchors(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choice(["a" * 20, "a" * 19 + "b"]) for _ in range(5)))
        for n in range(60)
    ]
    full_docs = documents(spark, rows).select(
        lit(0).alias("anchor"), "doc_id", lit(0).alias("place"), "text"
    )

    with Scratch(spark, "test") as scratch:
        actual = find_repeated_windows(
            full_docs.withColumnRenamed("text", "content"), 100, scratch
        ).collect()

    assert sorted(map(tuple, actual)) == [
        (n, 0, 100) for n, spans, _ in brute_force.substring_dedup(rows) if spans
    ]


def test_handles_duplicate_and_null_ids(spark):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    rows = [(None, other_text), (1, text), (1, text), (2, other_text), (2, text)]

    unchanged_rows = [(doc_id, [], content.encode()) for doc_id, content in rows[:4]]
    assert run_substring_dedup(documents(spark, rows)) == sort_by_id(
        [*unchanged_rows, (2, [(0, len(text))], b"")]
    )


def test_handles_empty_input_and_rejects_too_small_min_length(spark):
    assert run_substring_dedup(documents(spark, [])) == []
    with pytest.raises(ValueError, match="min_length"):
        remove_repeated_substrings(documents(spark, []), 3)
