"""Tests for the cuckoo filters and for the incremental line index, which must match a full recomputation."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    sort_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import SimulatedCrash, get_physical_plan, stopping
from tripcast.llm import cuckoo
from tripcast.llm.line_dedup import LineIndex
from tripcast.sources.tables import Table

FOOTER = "All rights are reserved by the made-up company."
SHARED_LINES = [generate_text(n, 12) for n in range(60)]
# Each line of `SHARED_LINES` appears in up to three consecutive documents.
OVERLAPPING_DOCS = [(n, "\n".join(SHARED_LINES[3 * n : 3 * n + 9])) for n in range(18)]


def random_keys(seed: int, count: int) -> np.ndarray:
    return np.frombuffer(
        np.random.default_rng(seed).bytes(16 * count), cuckoo.KEY_DTYPE
    )


def run_line_dedup(index: LineIndex, docs) -> list[tuple]:
    return collect_sorted_rows(
        index.drop_common_lines(docs), "doc_id", "n_lines", "n_dropped", "kept"
    )


def test_filter_has_no_false_negatives_few_false_positives_and_supports_removal():
    table = cuckoo.create_filter(2**10)
    keys = random_keys(0, 3_600)

    assert cuckoo.insert_keys(table, keys)
    cuckoo.remove_keys(table, keys[:600])

    filters = cuckoo.ShardedFilters({0: table.tobytes()}, 1)
    assert (
        filters.may_hold(keys[600:]).all() and filters.may_hold(keys[:600]).sum() <= 2
    )
    assert filters.may_hold(random_keys(1, 100_000)).mean() < 3e-4
    assert not cuckoo.insert_keys(table, random_keys(2, 2_000))


def test_shard_without_filter_matches_all_its_keys():
    keys = random_keys(0, 100)

    matches = cuckoo.ShardedFilters({1: cuckoo.create_filter(4).tobytes()}, 3).may_hold(
        keys
    )

    assert list(matches) == list(keys["shard"] % 3 != 1)


def test_normalization_thresholds_retention_and_edge_cases_match_brute_force(
    spark, output
):
    variants = [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        f"{FOOTER}\nown\n{FOOTER}\n",
        f" {FOOTER}",
        FOOTER,
    ]
    rows = [
        *enumerate([*variants, f"{FOOTER}\n" * 5_000, *EDGE_CASE_TEXTS]),
        *(
            (20 + n, f"{'é' * 39}\n{'é' * 40}\n{('Ü' if n else 'ü') * 40}")
            for n in range(5)
        ),
        *[(30, SHARED_LINES[0])] * 5,
        *[(None, f"{FOOTER}\n{SHARED_LINES[0]}")] * 5,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "_drops", "keeper")
    index = LineIndex(spark, output)

    index.insert(docs)

    actual = run_line_dedup(index, docs)
    assert actual == sort_by_id(brute_force.line_dedup(rows))
    assert {doc_id: n for doc_id, _, n, _ in actual if n} == {
        0: 1,
        1: 1,
        2: 2,
        4: 1,
        20: 1,
        21: 1,
        22: 1,
        23: 1,
    }


def test_incremental_inserts_and_deletes_match_full_recomputation(spark, output):
    index = LineIndex(spark, output, min_documents=3, buckets_per_shard=4)
    index.insert(documents(spark, OVERLAPPING_DOCS[:5]))
    index.insert(documents(spark, OVERLAPPING_DOCS[3:]))
    assert run_line_dedup(
        index, documents(spark, OVERLAPPING_DOCS)
    ) == brute_force.line_dedup(OVERLAPPING_DOCS, min_documents=3)

    index.delete(documents(spark, [(4, None), (17, None), (99, None)]))

    remaining = OVERLAPPING_DOCS[:4] + OVERLAPPING_DOCS[5:17]
    assert run_line_dedup(index, documents(spark, remaining)) == brute_force.line_dedup(
        remaining, min_documents=3
    )
    shards = Table(spark, f"{output}/filters").read().collect()
    n_occupied_slots = sum(
        np.count_nonzero(cuckoo.deserialize_filter(shard.content)) for shard in shards
    )
    assert (
        n_occupied_slots == index.reference_counts().filter("n_docs >= 3").count() == 36
    )


def test_deleting_canonical_document_reassigns_line_after_crash_and_retry(
    spark, output
):
    rows = [(n, FOOTER) for n in range(6)]
    index = LineIndex(spark, output, broadcast_bytes=0)
    index.insert(documents(spark, rows))

    with stopping(Table, "replace", after=0), pytest.raises(SimulatedCrash):
        index.delete(documents(spark, rows[5:]))
    index.delete(documents(spark, rows[5:]))

    assert [text for *_, text in run_line_dedup(index, documents(spark, rows[:5]))] == [
        "",
        "",
        "",
        "",
        FOOTER,
    ]


def test_empty_index_drops_nothing_and_rejects_changed_settings(spark, output):
    index = LineIndex(spark, output)
    index.insert(documents(spark, []))

    assert run_line_dedup(index, documents(spark, [(1, FOOTER)])) == [(1, 1, 0, FOOTER)]
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, output, min_length=10)


@pytest.mark.parametrize(("room_for_keys", "shuffled"), [(2**12, False), (2**6, True)])
def test_shuffles_texts_only_when_common_keys_exceed_broadcast_limit(
    spark, output, room_for_keys, shuffled
):
    rows = [
        *OVERLAPPING_DOCS,
        OVERLAPPING_DOCS[2],
        (3, SHARED_LINES[40]),
        (None, SHARED_LINES[20]),
        (50, None),
    ]
    broadcast_limit = (
        cuckoo.create_filter(LineIndex.buckets_per_shard).nbytes + room_for_keys
    )
    docs = documents(spark, rows).localCheckpoint()
    index = LineIndex(spark, output, 40, 3, broadcast_bytes=broadcast_limit)

    index.insert(docs)

    assert ("Exchange" in get_physical_plan(index.drop_common_lines(docs))) == shuffled
    assert run_line_dedup(
        index, with_conflicting_columns(docs, "_drops")
    ) == sort_by_id(brute_force.line_dedup(rows, min_documents=3))


def test_filter_false_positives_do_not_drop_rare_lines(spark, output, monkeypatch):
    index = LineIndex(spark, output, min_documents=3)
    index.insert(documents(spark, OVERLAPPING_DOCS))
    monkeypatch.setattr(
        LineIndex, "_load_filters", lambda _: cuckoo.ShardedFilters({}, 1)
    )

    assert run_line_dedup(
        index, documents(spark, OVERLAPPING_DOCS)
    ) == brute_force.line_dedup(OVERLAPPING_DOCS, min_documents=3)
