"""Tests for SimHash fingerprints, the trie join and connected components against brute-force pairwise comparison."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tests.support import get_physical_plan
from tripcast.llm import hamming_trie
from tripcast.llm.components import connected_components, union_sets
from tripcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tripcast.operators.small import create_local_df
from tripcast.sources.scratch import Scratch

ORIGINAL_TEXT = generate_text("original", 1_500)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(n, 50) for n in range(10)),
            ORIGINAL_TEXT.upper(),
        ],
        10,
    ),
    *((100 + n, f"{ORIGINAL_TEXT} {generate_text(n, n)}") for n in range(12)),
    *[(-3, "said twice")] * 2,
    (-3, "another text under the same id"),
    (None, ORIGINAL_TEXT),
    (None, "no id anywhere"),
]


def generate_fingerprint_clusters(seed: int, n_bits: int, size: int) -> set[int]:
    """Generate fingerprints by flipping up to four of the lowest `n_bits` per step. Some are too far apart to match."""
    rng, values = random.Random(seed), [2**64 - 1]
    for _ in range(size):
        values.append(
            rng.choice(values)
            ^ sum({1 << rng.randrange(n_bits) for _ in range(rng.randint(1, 4))})
        )
    return set(values)


@given(st.text(" \t\n\x0b\x1c\xa0aAÉb", max_size=30), st.integers(1, 4))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text, shingle_size):
    assert fingerprint(text.encode(), shingle_size) % 2**64 == brute_force.simhash(
        text, shingle_size
    )


def test_fingerprint_does_not_truncate_long_text():
    text = "a b c " * 20_000 + "z " * 70_000

    assert fingerprint(text.encode(), 3) == fingerprint(b"z z z", 3)


@settings(deadline=None, max_examples=40)
@given(st.integers(), st.integers(4, 60), st.integers(0, 3))
def test_trie_traversal_finds_exactly_the_pairs_within_max_distance(
    seed, n_bits, max_distance
):
    leaves = sorted(generate_fingerprint_clusters(seed, n_bits, 60))
    root = np.array([[0], [len(leaves)]] * 2)

    pair_batches = hamming_trie._find_close_leaf_pairs(
        np.array(leaves, np.uint64), root, 4, max_distance
    )

    actual = [pair for a, b in pair_batches for pair in zip(a, b)]
    all_pairs = ((a, b) for a in range(len(leaves)) for b in range(a, len(leaves)))
    assert sorted(actual) == [
        (a, b)
        for a, b in all_pairs
        if (leaves[a] ^ leaves[b]).bit_count() <= max_distance
    ]


def test_splitting_oversized_subtrees_preserves_components(spark):
    rng = random.Random(0)
    values = {rng.getrandbits(12) << 52 | rng.getrandbits(3) for _ in range(400)}
    fingerprints_df = create_local_df(
        spark, ([value - (value >> 63 << 64)] for value in values), "fingerprint long"
    )

    with Scratch(spark, "test") as scratch:
        actual = connected_components(
            hamming_trie.find_near_duplicate_edges(
                fingerprints_df, 2, scratch, subtree_size=24
            ),
            scratch,
        ).collect()

    groups = defaultdict(set)
    for node, component in actual:
        groups[component].add(node % 2**64)
    assert set(map(frozenset, groups.values())) == {
        group for group in brute_force.groups(values, 2) if len(group) > 1
    }


def test_connects_chain_and_star_graphs_across_many_blocks(spark):
    edges = [*((n, n + 1) for n in range(150)), *((-1, -n) for n in range(2, 80))]
    random.Random(0).shuffle(edges)

    with Scratch(spark, "test") as scratch:
        components = dict(
            connected_components(
                create_local_df(spark, edges, "a long, b long"), scratch, 50
            ).collect()
        )

    assert len(components) == 230 and components[0] != components[-1]
    assert all(
        component == components[0 if node >= 0 else -1]
        for node, component in components.items()
    )


def test_union_sets_uses_smallest_member_as_root():
    roots = np.arange(7)

    union_sets(roots, np.array([6, 4, 5, 2]), np.array([4, 1, 6, 3]))

    assert roots.tolist() == [0, 1, 2, 2, 1, 1, 1]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_near_duplicate_groups_match_brute_force(spark, rows):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "member")
    )

    actual = sort_by_id(
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in groups_df.collect()
    )
    assert actual == sort_by_id(brute_force.simhash_groups(rows))


def test_keeps_exactly_one_row_per_group(spark):
    docs = with_conflicting_columns(documents(spark, ROWS), "_member", "first")

    deduped_df = drop_near_duplicates(docs)

    expected_groups = brute_force.simhash_groups(ROWS)
    assert (
        len(
            {
                value
                for doc_id, value, component_id in expected_groups
                if component_id == 28
            }
        )
        > 1
    )
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_by_id(
        [(-3,), *{(component_id,) for *_, component_id in expected_groups}]
    )


def test_drop_near_duplicates_shuffles_texts_only_once(spark):
    with in_small_pieces(spark, 100):
        plan = get_physical_plan(drop_near_duplicates(documents(spark, ROWS[:4])))

    assert (
        plan.count("Exchange hashpartitioning") == 2
        and plan.count("SortMergeJoin") == 1
    )
