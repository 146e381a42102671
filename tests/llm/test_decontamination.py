"""Tests for the suffix automaton and the contamination scan against brute-force n-gram matching."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    sort_by_id,
    generate_text,
    with_conflicting_columns,
)
from tripcast.llm.decontamination import find_contamination
from tripcast.llm.suffix_automaton import UNKNOWN_TOKEN, SuffixAutomaton

QUESTION = " ".join(f"q{n}" for n in range(30))
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def question_excerpt(start: int, n_words: int) -> str:
    return " ".join(QUESTION.split()[start : start + n_words])


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=9), max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
    st.integers(1, 5),
)
def test_automaton_finds_all_occurrences_and_source_sequences(
    sequences, stream, window
):
    automaton = SuffixAutomaton(sequences, window)
    vocab = {token for sequence in sequences for token in sequence}

    occurrences = automaton.occurrences(
        token if token in vocab else UNKNOWN_TOKEN for token in stream
    )

    assert {
        (start, end, sequence_id)
        for start, end, state in occurrences
        for sequence_id in automaton.owners(state)
    } == {
        (start, start + size, sequence_id)
        for sequence_id, sequence in enumerate(sequences)
        if (size := min(window, len(sequence)))
        for offset in range(len(sequence) - size + 1)
        for start in range(len(stream))
        if stream[start : start + size] == sequence[offset : offset + size]
    }


@pytest.mark.parametrize(
    "bytes_per_automaton", [2**21, 80], ids=["one automaton", "several"]
)
def test_hits_item_ids_and_coverage_threshold_match_brute_force(
    spark, bytes_per_automaton
):
    items = [
        (10, QUESTION),
        (9, question_excerpt(5, 14)),
        *[(2, "Über café?")] * 2,
        (2, "q3"),
    ]
    items += [(None, "no id"), (4, "?"), (5, None)]
    texts = [
        question_excerpt(10, 12),
        question_excerpt(6, 13).upper().replace(" ", "_,\n"),
        f"{question_excerpt(10, 13)} {generate_text(0, 247)}",
        f"{question_excerpt(10, 13)} {generate_text(0, 248)}",
        f"{generate_text(1, 40_000)} {QUESTION}",
        "über café, Über CAFé and no-id",
        question_excerpt(4, 7),
        question_excerpt(11, 7),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, QUESTION)]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_hit", "item_ids", "contaminated"
    )

    result_df = find_contamination(
        docs, benchmark(spark, items), bytes_per_automaton=bytes_per_automaton
    )

    actual = collect_sorted_rows(result_df, *COLUMNS)
    assert actual == sort_by_id(brute_force.contamination(rows, items))
    assert {row[0] for row in actual if row[-1]} == {None, 1, 2, 5}


def test_removes_hit_spans_from_text(spark):
    docs = documents(
        spark,
        [
            (1, f"Señor: {question_excerpt(0, 14)}; and ({question_excerpt(15, 13)})."),
            (2, "clean"),
        ],
    )

    actual = collect_sorted_rows(
        find_contamination(docs, benchmark(spark, [(1, QUESTION)])),
        "doc_id",
        "hit_spans",
        "cleaned",
    )

    assert actual == [(1, [(1, 15), (16, 29)], "Señor: ; and ()."), (2, [], None)]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    rows = [(1, QUESTION)]

    result_df = find_contamination(documents(spark, rows), benchmark(spark, []))

    assert collect_sorted_rows(result_df, *COLUMNS) == [(1, 30, 0, [], False)]
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).count() == 0
